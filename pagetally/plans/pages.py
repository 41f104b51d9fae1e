"""Totals per page: one daily table from hourly dumps, titles under one spelling, and what a cache should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.operators.aggregates import exact_sum
from pagetally.operators.prefix import ranked_until
from pagetally.schema import FILE_NAME, HITS, PROJECT, SIZE, TITLE

SECONDS_PER_DAY = 86_400
#: What decoders put in place of bytes that are not UTF-8.
UNREADABLE = "�"


def utc_day(time: str) -> Column:
    """The UTC day of a column of timestamps, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def page_totals(records: DataFrame) -> DataFrame:
    """Exact hits per page: project_code, page_title, total_hits. Rows with a null in any of the three are left out."""
    whole = records.where(F.col(PROJECT).isNotNull() & F.col(TITLE).isNotNull() & F.col(HITS).isNotNull())
    return whole.groupBy(PROJECT, TITLE).agg(exact_sum(HITS).alias("total_hits"))


def daily_page_totals(records: DataFrame, dumps: DataFrame) -> DataFrame:
    """Hits, size and number of dumps per UTC day and page.

    The day is that of the record's dump; null for a dump that is not listed.
    """
    per_dump = records.groupBy(FILE_NAME, PROJECT, TITLE).agg(exact_sum(HITS).alias("hits"), exact_sum(SIZE).alias("size"))
    dated = per_dump.join(dumps.select(FILE_NAME, utc_day("hour_start").alias("day")), FILE_NAME, "left")
    total = lambda name: F.sum(name).cast("decimal(38,0)").alias(f"total_{name}")
    return dated.groupBy("day", PROJECT, TITLE).agg(total("hits"), total("size"), F.count("*").alias("dump_count"))


def plain_title(title: Column) -> Column:
    """Percent-encoded bytes as characters, decoded once; a title that is not whole UTF-8 stays as it is."""
    decoded = F.try_url_decode(F.replace(title, F.lit("+"), F.lit("%2B")))
    # A character for unreadable bytes that the title did not hold itself shows that some were not UTF-8.
    unreadable = F.regexp_count(title, F.lit(f"(?i){UNREADABLE}|%EF%BF%BD"))
    readable = F.regexp_count(decoded, F.lit(UNREADABLE)) == unreadable
    encoded = title.contains("%") & ~title.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(encoded, F.when(readable, decoded).otherwise(title)).otherwise(title)


def merge_title_spellings(records: DataFrame) -> DataFrame:
    """Total hits per project and plain title, with the number of spellings that were logged."""
    spellings = page_totals(records).withColumnRenamed("total_hits", "hits")
    merged = spellings.groupBy(PROJECT, plain_title(F.col(TITLE)).alias(TITLE))
    return merged.agg(F.sum("hits").cast("decimal(38,0)").alias("total_hits"), F.count("*").alias("spelling_count"))


def cache_plan(records: DataFrame, percent: int = 80) -> DataFrame:
    """The fewest pages that together serve ``percent`` of all hits, most viewed first.

    Ties go to the smallest project code, then title. Pages whose hits add up to
    0 or less are left out everywhere.
    """
    viewed = page_totals(records).where("total_hits > 0")
    plan = ranked_until(viewed, [F.desc("total_hits"), F.asc(PROJECT), F.asc(TITLE)], "total_hits", percent)
    return plan.select("rank", PROJECT, TITLE, "total_hits", F.col("running").alias("running_hits"))
