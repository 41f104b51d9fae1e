"""What readers suddenly look for, and how many requests to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.operators.aggregates import exact_sum
from pagetally.operators.ranking import top_k_per_group
from pagetally.schema import FILE_NAME, HITS, PROJECT, TITLE

SECONDS_PER_HOUR = 3600


def hourly_totals(records: DataFrame, dumps: DataFrame, by: list[str]) -> DataFrame:
    """Hits per hour and ``by``: hour_start, ``by``, page_hits. Records of dumps that are not listed are left out."""
    per_dump = records.groupBy(FILE_NAME, *by).agg(exact_sum(HITS).alias(HITS))
    return per_dump.join(dumps.select(FILE_NAME, "hour_start"), FILE_NAME).groupBy("hour_start", *by).agg(F.sum(HITS).cast("decimal(38,0)").alias(HITS))


def hours_before(by: list[str], hours: int):
    """The rows of the same ``by`` exactly 1, 2, ... ``hours`` hours earlier."""
    time = F.unix_seconds("hour_start")
    return Window.partitionBy(*by, F.pmod(time, F.lit(SECONDS_PER_HOUR))).orderBy(time).rangeBetween(-hours * SECONDS_PER_HOUR, -1)


def trending_pages(records: DataFrame, dumps: DataFrame, k: int = 10, hours: int = 6) -> DataFrame:
    """Per hour and project, the ``k`` pages whose hits rose most above their usual level.

    The usual level is a page's mean over those of the ``hours`` hours before
    in which the log has any record; 0 for an hour in which only the page has
    none. Hours without any such hour before them are left out. Pages are
    compared by whole numbers (rise times number of hours), so nothing is rounded.
    """
    pages = hourly_totals(records, dumps, [PROJECT, TITLE])
    # One row per hour of the log: a single task numbers them.
    logged = records.select(FILE_NAME).distinct().join(dumps.select(FILE_NAME, "hour_start"), FILE_NAME).select("hour_start").distinct()
    compared = logged.select("hour_start", F.count("*").over(hours_before([], hours)).alias("hours")).where("hours > 0")
    before = F.coalesce(F.sum(HITS).over(hours_before([PROJECT, TITLE], hours)), F.lit(0)).cast("decimal(38,0)")
    risen = pages.withColumn("before", before).join(compared, "hour_start")
    risen = risen.withColumn("rise", F.col(HITS) * F.col("hours") - F.col("before")).where("rise > 0")
    best = top_k_per_group(risen, ["hour_start", PROJECT], [F.desc("rise"), F.asc(TITLE)], k)
    usual = F.col("before").cast("double") / F.col("hours")
    return best.select("hour_start", PROJECT, F.col("rank").cast("int").alias("rank"), TITLE, HITS, usual.alias("usual_hits"))


def hits_forecast(records: DataFrame, dumps: DataFrame, hours: int = 6) -> DataFrame:
    """Expected hits of every project in each of the last ``hours`` hours of the log, from the hours before them.

    The forecast is the project's median over the earlier hours in which the log
    has any record (0 where the project has none): no other constant comes
    nearer to them in total, and single bursts don't move it. A project needs a
    record in an earlier hour. Negative medians count as 0.
    """
    last = dumps.select("hour_start").distinct().orderBy(F.desc("hour_start")).limit(hours)
    # One row: the hours to forecast.
    last = last.agg(F.sort_array(F.collect_list("hour_start")).alias("wanted"))
    earlier = dumps.join(F.broadcast(last), F.col("hour_start") < F.col("wanted")[0])
    totals = hourly_totals(records, earlier, [PROJECT]).groupBy(PROJECT).agg(F.collect_list(HITS).alias("hits"))
    logged = records.select(FILE_NAME).distinct().join(earlier, FILE_NAME).groupBy("wanted").agg(F.count_distinct("hour_start").alias("hours"))
    known = totals.join(F.broadcast(logged))
    padded = F.sort_array(F.concat("hits", F.array_repeat(F.lit(0).cast("decimal(38,0)"), (F.col("hours") - F.size("hits")).cast("int"))))
    known = known.withColumn("hits", padded)
    middle = (F.get("hits", F.floor((F.col("hours") - 1) / 2).cast("int")).cast("double") + F.get("hits", F.floor(F.col("hours") / 2).cast("int")).cast("double")) / 2
    return known.select(F.explode("wanted").alias("hour_start"), PROJECT, F.greatest(middle, F.lit(0.0)).alias("forecast_hits"))
