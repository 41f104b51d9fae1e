"""Aggregations over page records.

All of them are declared as Spark aggregates, so each runs as a partial
aggregate before the shuffle and a final one after it: a project or term that
holds a third of all rows reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pagetally.functions.text import is_image_title, title_terms
from pagetally.operators.filters import is_other_project
from pagetally.operators.ranking import top_k_per_group
from pagetally.schema import HITS, PROJECT, SIZE, TITLE

# Exact integer sums of page sizes never overflow or round in this type.
EXACT_SUM = DecimalType(38, 0)


def exact_sum(column: Column | str) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.sum(c.cast(EXACT_SUM))


def safe_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, 0.0 when ``count`` is zero or null."""
    return F.coalesce(F.try_divide(total.cast("double"), count), F.lit(0.0))


def global_stats(records: DataFrame) -> DataFrame:
    """Min, max, exact sum, count and mean of page_size in one row; zeros when empty."""
    stats = records.agg(
        F.min(SIZE).alias("min_size"),
        F.max(SIZE).alias("max_size"),
        exact_sum(SIZE).alias("sum_size"),
        F.count(SIZE).alias("size_count"),
    )
    return stats.select(
        F.coalesce("min_size", F.lit(0)).cast("bigint").alias("min_size"),
        F.coalesce("max_size", F.lit(0)).cast("bigint").alias("max_size"),
        F.coalesce("sum_size", F.lit(0).cast(EXACT_SUM)).alias("sum_size"),
        F.col("size_count"),
        safe_mean(F.col("sum_size"), F.col("size_count")).alias("avg_size"),
    )


def count_rows(records: DataFrame) -> DataFrame:
    """The number of rows, as one row with ``row_count``."""
    return records.agg(F.count(F.lit(1)).alias("row_count"))


def conditional_count(records: DataFrame, predicate: Column | None = None) -> DataFrame:
    """All rows and, in the same pass, the rows outside the home project."""
    predicate = is_other_project() if predicate is None else predicate
    return records.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("non_english_count"),
    )


def explode_terms(records: DataFrame) -> DataFrame:
    """One row per term occurrence: project_code, page_title, term."""
    return records.select(PROJECT, TITLE, F.explode(title_terms(TITLE)).alias("term"))


def term_counts(records: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of every normalised title term, optionally per ``by`` columns."""
    by = by or []
    terms = records.select(*by, F.explode(title_terms(TITLE)).alias("term"))
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("count"))


def project_hits(records: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total hits per exact project code (optionally within ``by`` columns).

    Rows with a null code or null hits are ignored.
    """
    by = by or []
    kept = records.where(F.col(PROJECT).isNotNull() & F.col(HITS).isNotNull())
    return kept.groupBy(*by, PROJECT).agg(F.sum(HITS).alias("total_hits"))


def best_row_key() -> Column:
    """Sort key whose minimum is the row with the most hits, then the smallest title.

    ``~hits`` reverses the order of hits without the overflow ``-hits`` has at
    the smallest 64-bit value. Null when the row cannot compete, so ``min``
    skips it.
    """
    return F.when(
        F.col(PROJECT).isNotNull() & F.col(TITLE).isNotNull() & F.col(HITS).isNotNull(),
        F.struct(F.bitwise_not(HITS).alias("neg_hits"), F.col(TITLE).alias("title")),
    )


def language_edition(project: Column | str) -> Column:
    """The part of a project code before its first dot: en for en, en.m and en.m.d."""
    c = F.col(project) if isinstance(project, str) else project
    return F.substring_index(c, ".", 1)


def edition_hits(records: DataFrame) -> DataFrame:
    """Total hits per language edition, adding up its site variants.

    Editions are compared exactly like codes (EN and en stay apart); also
    reports how many distinct project codes each edition spans.
    """
    kept = records.where(F.col(PROJECT).isNotNull() & F.col(HITS).isNotNull())
    per_code = kept.groupBy(PROJECT).agg(F.sum(HITS).alias("_hits"))
    return per_code.groupBy(language_edition(PROJECT).alias("edition")).agg(
        F.sum("_hits").alias("total_hits"), F.count(F.lit(1)).alias("project_codes")
    )


def argmax_per_group(records: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per project, the largest page_hits and the smallest title with that many hits.

    Rows are compared singly. A row-number window filtered to the first row is
    planned with a partial ``WindowGroupLimit`` on every map task, so a hot
    project reaches the shuffle as one row per task; it measured faster than
    the sort-based ``min(struct)`` aggregate that streams use
    (``best_row_key``).
    """
    by = by or []
    kept = records.where(F.col(PROJECT).isNotNull() & F.col(TITLE).isNotNull() & F.col(HITS).isNotNull())
    best = top_k_per_group(kept, [*by, PROJECT], [F.desc(HITS), F.asc(TITLE)], 1, rank_name="_position")
    return best.select(*by, PROJECT, TITLE, HITS)


def mean_size_per_project(records: DataFrame) -> DataFrame:
    """Mean page_size per non-null project code; 0.0 where all sizes are null."""
    per = records.where(F.col(PROJECT).isNotNull()).groupBy(PROJECT).agg(
        exact_sum(SIZE).alias("_sum"), F.count(SIZE).alias("_n")
    )
    return per.select(PROJECT, safe_mean(F.col("_sum"), F.col("_n")).alias("avg_size"))


def observed_write(records: DataFrame, path: str, name: str = "page_metrics") -> dict:
    """Write ``records`` to ``path`` as Parquet and gather metrics during that write.

    The metrics ride along the write as an observation, so no second pass over
    the data is made. Returns row_count, size_count, min_size, max_size,
    sum_size and image_count.
    """
    observation = Observation(name)
    observed = records.observe(
        observation,
        F.count(F.lit(1)).alias("row_count"),
        F.count(SIZE).alias("size_count"),
        F.min(SIZE).alias("min_size"),
        F.max(SIZE).alias("max_size"),
        F.coalesce(exact_sum(SIZE), F.lit(0).cast(EXACT_SUM)).alias("sum_size"),
        F.count_if(F.coalesce(is_image_title(TITLE), F.lit(False))).alias("image_count"),
    )
    observed.write.mode("errorifexists").parquet(path)
    return observation.get
