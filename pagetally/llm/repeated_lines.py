"""Dropping lines that repeat across many documents, such as menus and notices.

Long lines are counted by a hash of their text, trimmed and in lower case. A line
found in many documents stays in one of them only. Counting and matching move
hashes and positions; texts are moved once at most, to take out their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.tables import documents, join_counted, kept

#: Shorter lines, in code points, are never dropped; nor are lines in fewer documents.
LEAST_CHARS = 40
LEAST_DOCUMENTS = 5

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The pieces between line feeds; null: one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """doc_id, text_hash, place (from 0) and a hash of 128 bits, in two halves, of every long line."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= least_chars)
    key = F.translate("line", UPPER, LOWER)
    return trimmed.select("doc_id", "text_hash", "place", F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))


def dropped_places(lines: DataFrame, least_documents: int) -> DataFrame:
    """The rows of ``long_lines`` that repeat a line of another document which keeps it."""
    holders = lines.groupBy("high", "low").agg(F.count_distinct(F.struct("doc_id")).alias("holders"), F.max("doc_id").alias("keeper"), F.count("*").alias("n"))
    holders = kept(holders.where(F.col("holders") >= least_documents).select("high", "low", "keeper", "n"), "repeated-lines")
    return join_counted(lines, holders, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))


def without_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, n_dropped, kept_text.

    Lines are the pieces of a text between line feeds; a null or empty text is
    one empty line. Two lines are the same if they agree without white space at
    their ends and with A-Z in lower case. A line of at least ``least_chars``
    characters that ``least_documents`` documents hold is dropped from all of
    them but the one with the largest doc_id, which keeps all its copies.
    ``kept_text`` joins the other lines as they were. Rows that repeat a doc_id
    count as one document; rows without one count together as one more, which
    keeps a line only if no other has it. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lines = kept(long_lines(docs, least_chars), "long-lines")
    # Rows that are equal in doc_id and text lose the same lines.
    dropped = dropped_places(lines, least_documents).groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).agg(F.collect_set("place").alias("dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.xxhash64("text") == F.col("dropped_hash"))
    # A generated column is computed once, though each step of the lambda below reads it.
    cut = docs.join(kept(dropped, "dropped-lines"), same, "left").select("doc_id", "text", "dropped", F.explode(F.array(lines_of(F.col("text")))).alias("lines"))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept_text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.transform(staying, lambda place: F.get("lines", place)), "\n"))
    return cut.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), kept_text.alias("kept_text"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them repeat elsewhere and go, and a digest of the text that stays."""
    found = without_repeated_lines(documents(spark, data_dir))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
