"""Questions asked per hourly dump.

Every valid record belongs to the dump named in its line's file_name, also when
the line arrived late among lines of a later hour. The per-dump aggregates are
small (dumps x projects at most), and the list of dumps is joined to them only
after aggregation, so the join never sees raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.text import is_image_title
from pagetally.operators.aggregates import exact_sum, project_hits, safe_mean, term_counts
from pagetally.operators.filters import is_other_project
from pagetally.operators.ranking import top_k_per_group
from pagetally.schema import FILE_NAME, HITS, PROJECT, SIZE, TITLE

SECONDS_PER_HOUR = 3600


def hourly_project_hits(records: DataFrame) -> DataFrame:
    """Total hits per (file_name, project_code) with at least one record."""
    return project_hits(records, by=[FILE_NAME])


def top_projects_per_file(records: DataFrame, k: int = 5) -> DataFrame:
    """Per dump, the k projects with the most hits, ranked 1..k, ties by code."""
    totals = hourly_project_hits(records)
    ranked = top_k_per_group(totals, [FILE_NAME], [F.desc("total_hits"), F.asc(PROJECT)], k)
    return ranked.select(FILE_NAME, F.col("rank").cast("int").alias("rank"), PROJECT, "total_hits")


def hourly_summary(records: DataFrame, dumps: DataFrame) -> DataFrame:
    """One row per dump: record count, hits, size statistics and image counts.

    Dumps without any valid record are listed with zeros.
    """
    image = F.coalesce(is_image_title(TITLE), F.lit(False))
    per_file = records.groupBy(FILE_NAME).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(HITS).alias("_hits"),
        F.min(SIZE).alias("_min"),
        F.max(SIZE).alias("_max"),
        exact_sum(SIZE).alias("_sum"),
        F.count(SIZE).alias("_sizes"),
        F.count_if(image).alias("_images"),
        F.count_if(image & is_other_project()).alias("_other_images"),
    )
    joined = dumps.select(FILE_NAME, "hour_start").join(per_file, FILE_NAME, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        FILE_NAME,
        "hour_start",
        F.coalesce("_lines", zero).alias("valid_lines"),
        F.coalesce("_hits", zero).alias("total_hits"),
        F.coalesce("_min", zero).alias("min_size"),
        F.coalesce("_max", zero).alias("max_size"),
        safe_mean(F.col("_sum"), F.col("_sizes")).alias("avg_size"),
        F.coalesce("_images", zero).alias("image_title_count"),
        F.coalesce("_other_images", zero).alias("non_english_image_count"),
    )


def top_terms_per_file(records: DataFrame, k: int = 10) -> DataFrame:
    """Per dump, the k most frequent title terms, ranked 1..k, ties by term."""
    counts = term_counts(records.where(F.col(FILE_NAME).isNotNull()), by=[FILE_NAME])
    ranked = top_k_per_group(counts, [FILE_NAME], [F.desc("count"), F.asc("term")], k)
    return ranked.select(FILE_NAME, F.col("rank").cast("int").alias("rank"), "term", "count")


def hourly_trend(records: DataFrame, dumps: DataFrame) -> DataFrame:
    """Per project and hour with records: its hits, the hits of the hour before, and the change.

    The hour before is every dump whose hour_start is exactly one hour earlier
    (their hits added up); a project without records then has 0 there.

    Totals are aggregated first, so the records are read once and the window
    over each project's hours only meets (dump, project) totals, one row per
    hour with records, however hot the project.
    """
    totals = hourly_project_hits(records).join(dumps.select(FILE_NAME, "hour_start"), FILE_NAME)
    hour_before = (
        Window.partitionBy(PROJECT)
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-SECONDS_PER_HOUR, -SECONDS_PER_HOUR)
    )
    previous = F.coalesce(F.sum("total_hits").over(hour_before), F.lit(0).cast("bigint"))
    return totals.select(
        PROJECT,
        FILE_NAME,
        "hour_start",
        "total_hits",
        previous.alias("previous_hits"),
        (F.col("total_hits") - previous).alias("change"),
    )
