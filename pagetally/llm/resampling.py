"""Drawing documents whose words are distributed like those of a target corpus.

Words and word pairs are counted in buckets of their checksum, in all documents
and in the target. A document's weight is the mean log ratio of the two shares
over its features; a random number with a Gumbel distribution, fixed by the
doc_id, turns the highest sums into a sample drawn by weight.

Checksums are computed for whole slices of text: the distinct features of one
length form a matrix of bytes, and one step per column updates them all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.shingles import FOLD, Words, split_words
from pagetally.llm.tables import documents, kept
from pagetally.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Longer features are too rare for a matrix of their own; they are hashed one by one.
LONGEST = 512

#: Words are made of ASCII letters and digits and of everything outside ASCII.
SEPARATES = np.ones(256, dtype=bool)
SEPARATES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: The CRC-32 of every byte, from the reversed polynomial.
CRC_STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_STEPS = np.where(CRC_STEPS & 1, (CRC_STEPS >> 1) ^ np.uint32(0xEDB88320), CRC_STEPS >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch of ``data``, all stretches of one length at a time."""
    found = np.empty(len(starts), dtype=np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    for group in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > LONGEST:
            found[group] = [zlib.crc32(data[s : s + length]) for s in starts[group]]
            continue
        matrix = data[starts[group] + np.arange(length)[:, None]]
        crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix:
            crc = CRC_STEPS[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        found[group] = crc ^ np.uint32(0xFFFFFFFF)
    return found


def feature_buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word, the bucket of every word with its follower, and whether it has one in its row."""
    n = len(words.starts)
    lengths = words.ends - words.starts
    # All words in lower case, one space after each: a pair of words is one stretch, too.
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    letters = np.ones(int(ends[-1]) + 1 if n else 0, dtype=bool)
    letters[ends] = False
    data = np.full(len(letters), 0x20, dtype=np.uint8)
    data[letters] = FOLD[words.data[~SEPARATES[words.data]]]

    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    codes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, bounds, pa.py_buffer(data)]).dictionary_encode().indices.to_numpy().astype(np.int64)
    paired = np.ones(n, dtype=bool)
    paired[words.rows[1:][words.rows[1:] > 0] - 1] = False
    first = np.flatnonzero(paired)

    _, word_at, word_of = np.unique(codes, return_index=True, return_inverse=True)
    _, pair_at, pair_of = np.unique(codes[first] * n + codes[first + 1], return_index=True, return_inverse=True)
    pair_at = first[pair_at]
    found = checksums(data, np.append(starts[word_at], starts[pair_at]), np.append(lengths[word_at], ends[pair_at + 1] - starts[pair_at])) % BUCKETS
    pairs = np.zeros(n, dtype=np.uint16)
    pairs[first] = found[len(word_at) :][pair_of]
    return found[: len(word_at)][word_of].astype(np.uint16), pairs, paired


def with_features(docs: DataFrame) -> DataFrame:
    """doc_id, words, and the buckets of all features of the text (16 bits each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], SEPARATES):
                singles, pairs, paired = feature_buckets(words)
                spans = list(zip(words.rows[:-1], words.rows[1:]))
                features = [singles[a:b].tobytes() + pairs[a:b][paired[a:b]].tobytes() for a, b in spans]
                ids = batch["doc_id"][words.first : words.last]
                yield pa.record_batch([ids, pa.array(np.diff(words.rows), pa.int64()), pa.array(features, pa.binary())], ["doc_id", "words", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, words long, features binary")


def joined(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows in one array, and where each row's begin and end."""
    features = features.cast(pa.large_binary())
    _, offsets, data = features.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[features.offset : features.offset + len(features) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]].view(np.uint16), (bounds - bounds[0]) // 2


def bucket_counts(featured: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each of the BUCKETS buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(joined(batch["features"])[0], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = featured.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts.collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the floored log ratio (in thousandths) of its smoothed shares in target and source."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float(b + 1) * s / (float(a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], dtype=np.int64)


def with_weights(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, words, n_features and weight: the floored mean gain of the features (none: 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = joined(batch["features"])
            upto = np.append(0, np.cumsum(gains[buckets]))
            n = np.diff(bounds)
            weight = (upto[bounds[1:]] - upto[bounds[:-1]]) // np.maximum(n, 1)
            yield pa.record_batch([batch["doc_id"], batch["words"], pa.array(n), pa.array(weight)], ["doc_id", "words", "n_features", "weight"])

    return featured.mapInArrow(run, "doc_id long, words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """A random number, in floored thousandths, that only the doc_id and ``seed`` decide."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score, rank.

    Features are the words of a text and all pairs of neighbouring words, with
    repeats. ``target`` has a text column with the corpus to resemble. Of the
    documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, those with the highest score; they are ranked from 1, ties to the
    smaller doc_id, and all others have no rank. Null texts have no features and
    weight 0, as do empty ones. Rows that repeat a doc_id share its random number
    and are drawn one by one; a missing doc_id counts as the smallest. An empty
    target makes rare words count most. Other columns are ignored.
    """
    featured = kept(with_features(docs), "features")
    gains = bucket_gains(bucket_counts(featured), bucket_counts(with_features(target.select(F.lit(0).alias("doc_id"), "text"))))
    scored = with_weights(featured, gains).withColumn("eligible", F.col("words") >= least_words).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))

    # A document's rank is the number of rows in earlier partitions and of rows before it in its own.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = kept(ordered.withColumn("part", F.shiftright("place", 33)), "ordered")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("candidates"))
    # One row per partition: small enough to send everywhere.
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"), F.sum("candidates").over(everything).alias("candidates"))
    placed = ordered.join(F.broadcast(offsets), "part").withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    drawn = F.col("eligible") & (F.col("rank") * 100 <= F.col("candidates") * percent)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampled(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
