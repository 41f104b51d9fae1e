"""Repaired records, trending pages and forecasts. All log lines are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from helpers import as_bag, rows_of

from pagetally.plans import repairs, trends


def dumps(spark, hours):
    return spark.createDataFrame([(f"h{h}", datetime(2016, 1, 1, h)) for h in hours], "file_name string, hour_start timestamp")


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, value string")


def test_raised_hits_are_lowered_and_repeated_lines_counted(spark):
    raised = 2**32
    rows = [("a", "en X 1 2"), ("a", "en X 1 2"), ("b", "en X 1 2"), ("a", "en  X 1 2"), ("a", f"en Y {raised + 7} 0"), ("a", f"en Z {2 * raised} 0"), ("a", f"en V {raised} 0"), ("a", "en W -3 0"), ("a", "broken")]
    want = [("a", "en", "X", 1, 2, False, 2), ("b", "en", "X", 1, 2, False, 1), ("a", "en", "X", 1, 2, False, 1), ("a", "en", "Y", 7, 0, True, 1)]
    want += [("a", "en", "Z", 2 * raised, 0, False, 1), ("a", "en", "V", 0, 0, True, 1), ("a", "en", "W", -3, 0, False, 1)]
    assert as_bag(rows_of(repairs.repaired_records(lines(spark, rows)))) == as_bag(want)


def test_trends_compare_with_logged_hours_only(spark):
    rows = [("h0", "en A 10 0"), ("h2", "en A 40 0"), ("h2", "en B 3 0"), ("h2", "de C 1 0"), ("h3", "en A 25 0"), ("h3", "en B 3 0"), ("h10", "en A 99 0"), ("lost", "en A 9 0")]
    records = repairs.repaired_records(lines(spark, rows))
    got = {(r.hour_start.hour, r.project_code, r.rank): (r.page_title, int(r.page_hits), r.usual_hits) for r in trends.trending_pages(records, dumps(spark, range(12))).collect()}
    # Nothing was logged at 1 o'clock; A is back at its usual level at 3, and 10 o'clock has no hours to compare.
    assert got == {(2, "en", 1): ("A", 40, 10.0), (2, "en", 2): ("B", 3, 0.0), (2, "de", 1): ("C", 1, 0.0), (3, "en", 1): ("B", 3, 1.5)}


def test_forecast_is_the_median_of_earlier_hours(spark):
    rows = [(f"h{h}", f"en A {hits} 0") for h, hits in enumerate([10, 30, 20, 1000])] + [("h1", "de A 8 0"), ("h2", "fr A -5 0"), ("h3", "fr A -5 0"), ("h0", "fr A -6 0"), ("h7", "ja A 9 0")]
    for more in ([], [("h9", "en A 77777 0"), ("h4", "de A 5 0")]):
        got = trends.hits_forecast(repairs.repaired_records(lines(spark, rows + more)), dumps(spark, range(10))).collect()
        assert {(r.project_code, r.forecast_hits) for r in got} == {("en", 25.0), ("de", 0.0), ("fr", 0.0)}
        assert {r.hour_start.hour for r in got} == {4, 5, 6, 7, 8, 9}
    assert trends.hits_forecast(repairs.repaired_records(lines(spark, rows)), dumps(spark, range(4))).collect() == []
