"""Text quality scores from compression against good and bad examples.

Two zstandard dictionaries are trained, one from texts labelled good and one
from texts labelled bad. A text that resembles the good examples compresses
better with the first. The difference of the two compressed sizes per byte,
with the text's plain compression ratio beside it (repetitive text compresses
well with either dictionary), becomes a probability by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.tables import documents, kept
from pagetally.sources.tables import read_table

#: Labelled documents used for each class: half of them for the dictionary, half to calibrate.
LABELLED_ROWS = 6000
#: Pieces of text, and characters in each, that a dictionary is trained from.
PIECES = 3000
PIECE_CHARS = 2000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


def dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary for text like ``pieces``; too little text to train on is used as it is."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY_BYTES:]


def with_measures(df: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``df`` (key long, text) as key, difference and ratio: compressed sizes per byte of text."""

    def compressor(content: bytes | None) -> zstandard.ZstdCompressor:
        if not content:
            return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, like_good, like_bad = compressor(None), compressor(good), compressor(bad)
        for batch in batches:
            found = np.zeros((len(batch), 2))
            for i, text in enumerate(batch["text"]):
                raw = (text.as_py() or "").encode()
                sizes = [len(c.compress(raw)) / (len(raw) + 1) for c in (like_bad, like_good, plain)]
                found[i] = sizes[0] - sizes[1], sizes[2]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found[:, 0]), pa.array(found[:, 1])], names=["key", "difference", "ratio"])

    return df.mapInArrow(run, "key long, difference double, ratio double")


def calibration(measures: np.ndarray, labels: np.ndarray) -> list[float]:
    """Intercept and weights of a logistic regression, slightly regularised, by Newton's method."""
    x = np.column_stack([np.ones(len(measures)), measures])
    # Unit variance for the penalty; weights are returned for the raw measures.
    scale = np.concatenate([[1.0], x[:, 1:].std(axis=0) + 1e-9])
    x = x / scale
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * w), -4, 4)
    return [float(v) for v in w / scale]


def quality_scores(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (0 or 1).

    ``labels`` marks documents as good (quality 1) or bad (0). Rows whose
    ``crc32`` of the doc_id as text leaves remainder 2 modulo 4 are held out and
    never learned from. The fit sees ``labelled_rows`` documents of each class
    at most, chosen by a hash of the doc_id; every document is scored, over its
    whole text. A null text counts as empty, a null doc_id as not held out. If
    one class has no labelled document, every score is the share of label 1 in
    the sample (0.5 without any). Other columns are ignored.
    """
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    usable = labels.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where(remainder != 2)
    order = F.xxhash64("doc_id")
    classes = [usable.where(F.col("quality") == q).orderBy(order, "doc_id").limit(labelled_rows) for q in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The sample has 2 * labelled_rows short rows at most.
    sample = kept(texts.join(F.broadcast(classes[0].union(classes[1])), "doc_id"), "labelled")
    for_dictionary = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0

    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = sample.where(for_dictionary).select("doc_id", "quality", "text", F.explode(starts).alias("at"))
    pieces = pieces.select("doc_id", "quality", "at", F.substring("text", F.col("at"), F.lit(PIECE_CHARS)).alias("piece"))
    dictionaries = {}
    for quality in (0, 1):
        chosen = pieces.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at").limit(PIECES)
        dictionaries[quality] = dictionary([r.piece.encode() for r in chosen.select("piece").collect()] or [b""])

    measured = with_measures(sample.where(~for_dictionary).select(F.col("quality").cast("long").alias("key"), "text"), dictionaries[1], dictionaries[0]).toPandas()
    known = measured["key"].to_numpy(dtype=float)
    if 0 < known.sum() < len(known):
        intercept, by_difference, by_ratio = calibration(measured[["difference", "ratio"]].to_numpy(), known)
        # The sample may hold the classes in other shares than the labels do.
        counts = {r["quality"]: r["count"] for r in usable.where("quality in (0, 1)").groupBy("quality").count().collect()}
        intercept += float(np.log(counts[1] / counts[0]) - np.log(known.sum() / (len(known) - known.sum())))
    else:
        share = min(max(known.mean() if len(known) else 0.5, 1e-6), 1 - 1e-6)
        intercept, by_difference, by_ratio = float(np.log(share / (1 - share))), 0.0, 0.0

    scored = with_measures(texts.select(F.col("doc_id").alias("key"), "text"), dictionaries[1], dictionaries[0])
    score = 1 / (1 + F.exp(-(F.lit(intercept) + by_difference * F.col("difference") + by_ratio * F.col("ratio"))))
    scored = scored.select(F.col("key").alias("doc_id"), score.alias("score"))
    return scored.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return quality_scores(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects."""
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
