"""Comparing two formulations of one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one surplus row are emitted in chunks of at most this many, so the
# arrays the generator expands stay small however often a row repeats.
_COPIES_PER_CHUNK = 4096


def _copies(n: Column) -> list[Column]:
    """Two generator steps that turn each row into ``n`` identical rows."""
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / _COPIES_PER_CHUNK) - 1)).alias("_chunk")
    in_chunk = F.least(F.lit(_COPIES_PER_CHUNK).cast("long"), n - F.col("_chunk") * _COPIES_PER_CHUNK)
    return [chunks, F.explode(F.array_repeat(F.lit(0), in_chunk.cast("int"))).alias("_copy")]


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows on which two bags differ, tagged with the side that holds them.

    Matching is one to one on all columns, nulls equal to nulls: a row present
    twice on the left and once on the right is listed once for the left.
    Identical inputs give no rows.

    Both sides are read once: their rows are tagged +1 (left) and -1 (right)
    and summed per distinct row in one aggregate with a partial step on every
    map task, so a row repeated many times shrinks to one counter per task
    before the shuffle. A non-zero sum is the number of unmatched copies.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).cast("long").alias("_net")).unionByName(
        right.select(*cols, F.lit(-1).cast("long").alias("_net"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("_net").alias("_net")).where(F.col("_net") != 0)
    sided = net.select(
        F.when(F.col("_net") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        *cols,
        F.abs("_net").alias("_n"),
    )
    first, second = _copies(F.col("_n"))
    chunked = sided.select("*", first)
    return chunked.select("*", second).select("side", *cols)
