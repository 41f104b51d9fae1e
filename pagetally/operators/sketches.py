"""Frequent terms in memory far below the vocabulary size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tracked_items(error: float) -> int:
    """Items that ``approx_top_k`` must track for counts within ``error`` times N.

    Its summary has a power of two of slots, at least 4/3 of the tracked items,
    and errs by at most 3.5 / slots.
    """
    return math.floor(0.75 * 2 ** math.ceil(math.log2(3.5 / error)))


def approx_top_terms(terms: DataFrame, k: int = 10, error: float = 0.001) -> DataFrame:
    """The k most frequent terms with counts within ``error`` times N of the truth.

    Ranked by estimated count descending, then term ascending; all terms if
    there are fewer than k. A summary of a large vocabulary may report fewer than
    k terms, if hardly any stands out. Other terms then fill the list with the
    estimate 1: the summary saw each of them less than ``error`` times N times.
    """
    tracked = tracked_items(error)
    # All frequent items the summary can report, so that ties at the end are cut in term order.
    summary = F.expr(f"approx_top_k(term, {tracked}, {tracked})")
    # One term from each of 2k hash buckets, kept in the same pass: k at least are not among fewer than k reported ones.
    bucket = F.pmod(F.xxhash64("term"), F.lit(2 * k))
    others = F.array_compact(F.array(*(F.min(F.when(bucket == i, F.col("term"))) for i in range(2 * k))))
    found = terms.agg(summary.alias("top"), others.alias("others"))
    unreported = F.array_except("others", F.col("top.item"))
    filled = F.concat(F.transform("top", lambda t: F.struct(t["item"].alias("term"), t["count"].alias("count"))), F.transform(unreported, lambda t: F.struct(t.alias("term"), F.lit(1).cast("long").alias("count"))))
    listed = found.select(F.inline(F.when(F.size("top") < k, filled).otherwise(F.slice(filled, 1, F.size("top")))))
    order = [F.desc("count"), F.asc("term")]
    best = listed.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "count")
