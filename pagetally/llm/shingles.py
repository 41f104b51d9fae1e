"""Hashes of words and word shingles, computed for whole Arrow batches with numpy.

Words are maximal runs of bytes other than ASCII white space, with A-Z folded to
lower case. A word's hash is a polynomial in its bytes modulo 2**64, read off a
running sum over the batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray  # the rows' bytes, as they are
    starts: np.ndarray  # per word, its first byte in data
    ends: np.ndarray  # per word, the byte after its last
    rows: np.ndarray  # words of row first+i: rows[i] to rows[i+1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def split_words(texts: pa.Array, separates: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of all texts (null: none), about SLICE_BYTES of text at a time.

    ``separates`` says of each of the 256 bytes whether it separates words.
    """
    # Only a batch with nulls has to be copied.
    texts = (pc.fill_null(texts, "") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        bounds = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        space = separates[part]
        begins, finishes = ~space, ~space
        begins[1:] &= space[:-1]
        finishes[:-1] &= space[1:]
        full = bounds[:-1][np.diff(bounds) > 0]
        begins[full] = ~space[full]
        full = bounds[1:][np.diff(bounds) > 0] - 1
        finishes[full] = ~space[full]
        starts = np.flatnonzero(begins)
        yield Words(first, last, part, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))
        first = last


def word_hashes(words: Words, counted: np.ndarray | None = None) -> np.ndarray:
    """One hash per word over its lower-cased bytes, or over those that ``counted`` marks."""
    data = FOLD[words.data].astype(np.uint64) + np.uint64(1)
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    if counted is None:
        np.cumsum(data * up[: len(data)], out=total[1:])
        shift = words.starts
    else:
        seen = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(counted, out=seen[1:])
        np.cumsum(np.where(counted, data * up[seen[:-1]], np.uint64(0)), out=total[1:])
        shift = seen[words.starts]
    return mixed((total[words.ends] - total[words.starts]) * down[shift])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence is one run."""
    if len(words) == 0:
        return words
    length = min(size, len(words))
    factors = mixed(np.arange(1, length + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    n = len(words) - length + 1
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total += words[i : i + n] * factors[i]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles."""
    for words in split_words(texts):
        hashes = word_hashes(words)
        for a, b in zip(words.rows[:-1], words.rows[1:]):
            yield np.unique(shingle_hashes(hashes[a:b], size))
