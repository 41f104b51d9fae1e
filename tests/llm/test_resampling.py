"""Importance resampling against a plain Python version, on rows made up for the tests."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from pagetally.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + pairs]


def plain(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    scored = []
    for doc_id, text in rows:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        luck = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((words >= 20, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 2**32)))))
    scored.sort(key=lambda r: (not r[0], -r[4], r[1] is not None, r[1] or 0, r[2:4]))
    drawn = 25 * sum(r[0] for r in scored) // 100
    return sorted(((*r[1:], i + 1 if i < drawn else None) for i, r in enumerate(scored)), key=repr)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_draws_what_the_plain_version_draws(spark):
    topics = ["river Bank water Fish boat", "stock bank Market price share", "naïve Straße 日本語 çа va 42"]
    rows = [(i, " ".join(f"{topics[i % 3]}, {topics[(i * 7) % 3]}-{i % 11}." for _ in range(1 + i % 5))) for i in range(300)]
    target = [topics[0] + " near the river", None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = found(resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string")))
    assert got == plain(rows, target)
    assert sum(r[4] is not None for r in got) > 40


def test_odd_and_empty_tables(spark, odd_documents):
    target = spark.createDataFrame([("quick brown fox",)], "text string")
    clashing = odd_documents.withColumns({c: F.lit("x") for c in ("words", "features", "weight", "rank", "place", "eligible")})
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    assert found(resampling.resampled(clashing, target)) == plain(rows, ["quick brown fox"])
    assert found(resampling.resampled(odd_documents, target.limit(0))) == plain(rows, [])
    assert resampling.resampled(odd_documents.limit(0), target).collect() == []


def test_checksums_of_all_lengths():
    data = np.frombuffer("añ".encode() * 2000, dtype=np.uint8)
    starts = np.array([0, 5, 1, 0, 3, 9, 100])
    lengths = np.array([1, 0, 7, 7, 2000, 512, 513])
    assert resampling.checksums(data, starts, lengths).tolist() == [zlib.crc32(data[s : s + n]) for s, n in zip(starts, lengths)]
