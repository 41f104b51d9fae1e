"""Ranks and running sums over a whole table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.session import fresh_path

ROWS_IN_PART = (1 << 33) - 1


def ranked_until(rows: DataFrame, order: list[Column], amount: str, percent: int) -> DataFrame:
    """The first rows under ``order`` whose ``amount`` adds up to ``percent`` of the whole, with rank and running.

    ``order`` must be a total order and ``amount`` a positive decimal(38,0). The
    row that reaches the share is the last. Rows are put in order by ranges and
    written below the shared folder; the totals of these parts, one row each, say
    where every part begins, and parts beyond the share are not read again.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "ordered")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered.withColumn("part", F.shiftright("place", 33)).write.parquet(path)
    ordered = spark.read.parquet(path)

    total = lambda c: F.sum(c).cast("decimal(38,0)")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), total(amount).alias("amount"))
    upto, whole = Window.orderBy("part"), Window.partitionBy()
    parts = parts.select("part", (F.sum("n").over(upto) - F.col("n")).alias("rows_before"), (F.sum("amount").over(upto) - F.col("amount")).alias("before"), F.sum("amount").over(whole).alias("whole"))
    needed = ordered.join(F.broadcast(parts), "part").where(F.col("before") * 100 < F.col("whole") * percent)
    running = (F.col("before") + F.sum(amount).over(Window.partitionBy("part").orderBy("place"))).cast("decimal(38,0)")
    found = needed.withColumn("rank", F.col("rows_before") + F.col("place").bitwiseAND(F.lit(ROWS_IN_PART)) + 1).withColumn("running", running)
    return found.where((F.col("running") - F.col(amount)) * 100 < F.col("whole") * percent).select(*rows.columns, "rank", "running")
