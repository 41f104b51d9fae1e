"""Contiguous shards of nearly equal bytes from prefix sums over all documents.

Documents are ordered by range partitions on their id. Each partition reports
its total; sums over those few totals give every partition its offset, and a
running sum inside the partition gives every document its place in the whole.
Shards are cut at equal targets. Sums and cuts use sizes only; documents that
are to be stored in order are moved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.tables import documents, free_name, kept

SHARDS = 40
#: Bytes that a stored document takes besides its text.
OVERHEAD = 16


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def with_shards(sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``sized`` with shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard).

    ``sized`` has doc_id, size (positive) and text_crc32, which only breaks ties
    between rows that repeat a doc_id; rows that are equal in everything may
    swap slots. Null ids come first. No shard differs from the equal share by
    more than its largest document; with fewer documents than shards, some
    shards stay empty.
    """
    order = ["doc_id", "text_crc32", "size", "tie"]
    # A number per row lets ranges cut through a group of equal rows.
    ordered = sized.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    # The written table fixes the order: a place is the partition's number, then 33 bits for the row in it.
    ordered = kept(ordered.drop("tie").withColumn("place", F.monotonically_increasing_id()), "ordered").withColumn("part", F.shiftright("place", 33))
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"))
    offsets = totals.select("part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("offset"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition: small enough to send everywhere.
    upto = ordered.select("part", "place", "size").withColumn("upto", F.sum("size").over(inside)).join(F.broadcast(offsets), "part")
    middle = F.col("offset") + F.col("upto") - F.col("size") / 2
    cut = upto.withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    # Where each shard lies in each partition: at most one row per partition and one per shard.
    spans = cut.groupBy("part", "shard").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    rows = F.col("last") - F.col("first") + 1
    spans = kept(spans.withColumn("before", F.sum(rows).over(Window.partitionBy("shard").orderBy("part")) - rows), "spans")
    placed = ordered.join(F.broadcast(spans), "part").where("place between first and last")
    return placed.select(*sized.columns, "shard", (F.col("before") + F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with sizes near equal."""
    return shards_of(documents(spark, data_dir))


def shards_of(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes (null: none) plus OVERHEAD, ``text_crc32``
    the checksum of its bytes (null text: null). The shards follow the law
    ``bytes``: sizes near equal. They are cut anew if their number changes, so
    ``grown_shard`` is null. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    sized = docs.select("doc_id", text_bytes(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_shards(sized, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with size, shard and slot per row, copies of a document in neighbouring slots.

    Columns of ``docs`` stay as they are; a new one whose name is taken gets a mark
    (``shard_``). Texts may be null or empty, and ids may be null or repeated.
    """
    text = F.col("text").cast("string")
    # The document travels as one value, so that none of its columns is taken for a column of the sums.
    numbered = docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), text_bytes(text).alias("size"), F.struct(*docs.columns).alias("own"))
    return with_shards(numbered, shards).select("own.*", *(F.col(c).alias(free_name(docs, c)) for c in ("size", "shard", "slot")))
