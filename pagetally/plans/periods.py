"""Answering questions about any period from small summaries of the hourly dumps.

A summary holds the hits of one project in one dump, a sketch of its different
titles and a sketch of its page sizes. Sketches of any set of hours can be
merged, so a period is answered without reading the logs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.operators.aggregates import exact_sum
from pagetally.schema import FILE_NAME, HITS, PROJECT, SIZE, TITLE

#: 2**14 registers: counts of titles err by 0.8% (standard error).
TITLE_REGISTERS = 14
#: Ranks of page sizes err by less than 0.4% with 99% confidence.
SIZE_ITEMS = 800


def dump_summaries(records: DataFrame, dumps: DataFrame) -> DataFrame:
    """One row per listed dump and project: hour_start, file_name, project_code, total_hits, titles, sizes."""
    summaries = records.groupBy(FILE_NAME, PROJECT).agg(
        exact_sum(HITS).alias("total_hits"),
        F.hll_sketch_agg(TITLE, TITLE_REGISTERS).alias("titles"),
        F.kll_sketch_agg_bigint(SIZE, F.lit(SIZE_ITEMS)).alias("sizes"),
    )
    return summaries.join(dumps.select(FILE_NAME, "hour_start"), FILE_NAME)


def day_periods(hour_start: Column, parts: int = 4) -> Column:
    """The UTC day that an hour belongs to and the one of its ``parts`` equal parts, as (period_start, period_end)."""
    day = 86_400

    def period(seconds: int) -> Column:
        start = F.floor(F.unix_seconds(hour_start) / seconds) * seconds
        return F.struct(F.timestamp_seconds(start).alias("period_start"), F.timestamp_seconds(start + seconds).alias("period_end"))

    return F.array(period(day), period(day // parts))


def period_report(summaries: DataFrame, periods: Column) -> DataFrame:
    """Per period and project: exact total hits, number of different titles and median page size, both nearly right.

    ``periods`` lists the periods that a summary's ``hour_start`` falls into, as
    structs of period_start and period_end. Only the rows of ``dump_summaries``
    are read.
    """
    merged = summaries.select(F.inline(periods), PROJECT, "total_hits", "titles", "sizes").groupBy("period_start", "period_end", PROJECT).agg(
        F.sum("total_hits").cast("decimal(38,0)").alias("total_hits"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("distinct_titles"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("sizes"), F.lit(0.5)).alias("median_size"),
    )
    return merged.select("period_start", "period_end", PROJECT, "total_hits", "distinct_titles", "median_size")
