"""The five fixed questions about page records, plus their per-group variants.

Each takes a DataFrame of page records (project_code, page_title, page_hits,
page_size; any column may be null) and returns a lazy DataFrame. Ties are
always broken by a stated key, so results do not depend on row order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import is_image_title
from pagetally.operators.aggregates import argmax_per_group, global_stats, project_hits, term_counts
from pagetally.operators.filters import filter_image_suffix, is_other_project
from pagetally.operators.ranking import rows_tied_at_top, top_k_per_group
from pagetally.schema import HITS, PROJECT, TITLE

TOP_TERMS_K = 10
TOP_PROJECTS_K = 5


def page_size_stats(records: DataFrame) -> DataFrame:
    """Q1: smallest, largest and mean page_size; 0, 0, 0.0 without any size."""
    return global_stats(records).select("min_size", "max_size", "avg_size")


def image_counts(records: DataFrame) -> DataFrame:
    """Q2: image-title rows, and how many of them lie outside project en."""
    images = filter_image_suffix(records)
    return images.agg(
        F.count(F.lit(1)).alias("image_title_count"),
        F.count_if(is_other_project()).alias("non_english_image_count"),
    )


def top_terms(records: DataFrame, k: int = TOP_TERMS_K) -> DataFrame:
    """Q3: the k most frequent normalised title terms, ties by term ascending."""
    counts = term_counts(records)
    return counts.orderBy(F.desc("count"), F.asc("term")).limit(k)


def top_projects(records: DataFrame, k: int = TOP_PROJECTS_K) -> DataFrame:
    """Q4: the k projects with the most total hits, ties by code ascending."""
    totals = project_hits(records)
    return totals.orderBy(F.desc("total_hits"), F.asc(PROJECT)).limit(k)


def top_title_per_project(records: DataFrame) -> DataFrame:
    """Q5: per project, the single row with the most hits (ties to the smallest
    title), ordered by project_code."""
    return argmax_per_group(records).orderBy(PROJECT)


def top_titles_with_ties(records: DataFrame) -> DataFrame:
    """Q5 with ties: every row tied for the most hits in its project, four columns."""
    return rows_tied_at_top(records)


def top_terms_per_project(records: DataFrame, k: int = TOP_TERMS_K) -> DataFrame:
    """The k most frequent terms of each project, ranked 1..k, ties by term."""
    counts = term_counts(records.where(F.col(PROJECT).isNotNull()), by=[PROJECT])
    ranked = top_k_per_group(counts, [PROJECT], [F.desc("count"), F.asc("term")], k)
    return ranked.select(PROJECT, F.col("rank").cast("int").alias("rank"), "term", "count")


def top_k_titles_per_project(records: DataFrame, k: int = 3) -> DataFrame:
    """The k rows with the most hits in each project, ties by title ascending."""
    kept = records.where(
        F.col(PROJECT).isNotNull() & F.col(TITLE).isNotNull() & F.col(HITS).isNotNull()
    )
    ranked = top_k_per_group(kept, [PROJECT], [F.desc(HITS), F.asc(TITLE)], k)
    return ranked.select(PROJECT, F.col("rank").cast("int").alias("rank"), TITLE, HITS)
