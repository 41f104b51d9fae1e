"""Reports answered from stored summaries, against exact numbers."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from pagetally import jobs
from pagetally.plans import periods
from pagetally.sources import logs
from pagetally.sources.tables import read_dump_files, read_log_lines


def test_day_and_quarters_are_nearly_exact(spark, small_dir):
    dated = logs.load_records(read_log_lines(spark, small_dir)).join(read_dump_files(spark, small_dir), "file_name")
    exact = dated.select(F.inline(periods.day_periods(F.col("hour_start"))), "project_code", "page_title", "page_hits", "page_size").groupBy("period_start", "period_end", "project_code")
    exact = exact.agg(F.sum("page_hits").alias("hits"), F.count_distinct("page_title").alias("titles"), F.sort_array(F.collect_list("page_size")).alias("sizes"))
    exact = {tuple(r)[:3]: r for r in exact.collect()}
    got = {tuple(r)[:3]: r for r in jobs.period_report(spark, small_dir).collect()}
    assert got.keys() == exact.keys() and len({k[:2] for k in got}) == 5
    for key, row in got.items():
        want = exact[key]
        assert row.total_hits == want.hits and abs(row.distinct_titles - want.titles) <= max(1, 0.05 * want.titles)
        n = len(want.sizes)
        assert row.median_size in want.sizes
        assert sum(s <= row.median_size for s in want.sizes) >= 0.48 * n and sum(s >= row.median_size for s in want.sizes) >= 0.48 * n


def test_summaries_of_many_titles_merge(spark):
    # 60,000 different titles, half of them in both dumps; the sizes are 0 to 59,999.
    rows = spark.range(90_000).select(
        F.when(F.col("id") < 60_000, "a").otherwise("b").alias("file_name"), F.lit("en").alias("project_code"),
        F.concat(F.lit("T"), F.col("id") % 60_000).alias("page_title"), F.lit(2**62).alias("page_hits"), (F.col("id") % 60_000).alias("page_size"),
    )
    dumps = spark.sql("select * from values ('a', timestamp'2016-01-01 05:00'), ('b', timestamp'2016-01-01 06:00') as t(file_name, hour_start)")
    found = {(r.period_start.hour, r.period_end.hour): r for r in periods.period_report(periods.dump_summaries(rows, dumps), periods.day_periods(F.col("hour_start"))).collect()}
    day = found[0, 0]
    assert day.total_hits == 90_000 * 2**62 and abs(day.distinct_titles - 60_000) < 3000
    assert abs(day.median_size - median([*range(60_000), *range(30_000)])) < 0.02 * 60_000
    assert found.keys() == {(0, 0), (0, 6), (6, 12)} and abs(found[6, 12].distinct_titles - 30_000) < 1500
