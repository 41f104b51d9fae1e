"""Ordering, ranking and top-k over page records.

Hot groups are the main risk here: one project, or one (project, hits) pair, or
one group of identical rows may hold a third of all rows. None of these
operators sends a whole group to one task:

* per-group top-k uses a ranking window filtered right above it, which Spark
  plans with a partial ``WindowGroupLimit`` on every map task before the
  shuffle;
* ranking every row joins the rows to a small per-(project, hits) rank table
  instead of sorting each project in one task;
* the global sort carries a per-row tie-breaker, so range partitioning can split
  even a group of identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.schema import HITS, PROJECT, RECORD_COLUMNS, SIZE, TITLE

_SEQ = "_row_seq"


def rank_in_project(records: DataFrame) -> DataFrame:
    """Every row with hits_rank: 1 + rows of its project with strictly more hits.

    Null codes form one group; null hits rank after all non-null hits. Ranks are
    computed on the per-(project, hits) counts, which are small, then joined
    back to the rows; adaptive execution broadcasts the rank table when its
    measured size allows and otherwise splits hot keys of the join.
    """
    counts = records.groupBy(PROJECT, HITS).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.partitionBy(PROJECT).orderBy(F.desc_nulls_last(HITS)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        F.col(PROJECT).alias("_p"),
        F.col(HITS).alias("_h"),
        (F.coalesce(F.sum("_rows").over(ahead), F.lit(0)) + 1).cast("int").alias("hits_rank"),
    )
    joined = records.join(
        ranks,
        F.col(PROJECT).eqNullSafe(F.col("_p")) & F.col(HITS).eqNullSafe(F.col("_h")),
        "inner",
    )
    return joined.select(*RECORD_COLUMNS, "hits_rank")


def first_per_group(records: DataFrame) -> DataFrame:
    """One whole row per non-null project code: the most hits, then the smallest
    title, then the smallest size, with nulls last at every step.

    One aggregate with a partial step per map task, so hot projects shrink to a
    row per task before the shuffle.
    """
    key = F.struct(
        F.col(HITS).isNull().alias("hits_null"),
        F.bitwise_not(HITS).alias("neg_hits"),
        F.col(TITLE).isNull().alias("title_null"),
        F.col(TITLE).alias("title"),
        F.col(SIZE).isNull().alias("size_null"),
        F.col(SIZE).alias("size"),
    )
    best = records.where(F.col(PROJECT).isNotNull()).groupBy(PROJECT).agg(F.min(key).alias("_b"))
    return best.select(
        PROJECT,
        F.col("_b.title").alias(TITLE),
        F.bitwise_not(F.col("_b.neg_hits")).alias(HITS),
        F.col("_b.size").alias(SIZE),
    )


def top_k(records: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the most hits, ranked 1..k.

    Ties go to project_code, page_title and page_size ascending, nulls first.
    Spark plans the ordered limit as a per-partition top-k and a final merge of
    k rows per partition; only those k rows are numbered.
    """
    order = [
        F.desc(HITS),
        F.asc_nulls_first(PROJECT),
        F.asc_nulls_first(TITLE),
        F.asc_nulls_first(SIZE),
    ]
    best = records.where(F.col(HITS).isNotNull()).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *RECORD_COLUMNS)


def sort_by_project(records: DataFrame) -> DataFrame:
    """All rows by project_code ascending (nulls first), then hits descending (nulls last).

    A per-row sequence number is the last sort key, so the range partitioner
    can split any group of equal keys, identical rows included.
    """
    seq = records.withColumn(_SEQ, F.monotonically_increasing_id())
    ordered = seq.orderBy(F.asc_nulls_first(PROJECT), F.desc_nulls_last(HITS), F.col(_SEQ))
    return ordered.select(*RECORD_COLUMNS)


def top_k_per_group(
    rows: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k without gaps.

    ``order`` must be a total order on the rows that matter; the filter sits
    directly above the window so Spark limits every map task to k rows per
    group before the shuffle.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = rows.withColumn(rank_name, F.row_number().over(window))
    return ranked.where(F.col(rank_name) <= k)


def rows_tied_at_top(records: DataFrame) -> DataFrame:
    """Every row whose hits equal the largest hits of its project, ties all kept.

    The per-project maximum is a partial aggregate; the rows are then matched
    against it in a join that adaptive execution broadcasts when the measured
    maxima are small, so the rows themselves are never shuffled by project.
    """
    kept = records.where(F.col(PROJECT).isNotNull() & F.col(HITS).isNotNull())
    best = kept.groupBy(PROJECT).agg(F.max(HITS).alias("_max"))
    best = best.select(F.col(PROJECT).alias("_p"), "_max")
    matched = kept.join(
        best, (F.col(PROJECT) == F.col("_p")) & (F.col(HITS) == F.col("_max")), "inner"
    )
    return matched.select(*RECORD_COLUMNS)


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, to look at the table; the whole table when it is smaller."""
    return records.limit(n)
