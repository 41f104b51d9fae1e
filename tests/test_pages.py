"""Daily totals per page and titles under one spelling, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import as_bag, duckdb_rows, rows_of

from pagetally import jobs
from pagetally.plans import pages
from pagetally.schema import RECORD_SCHEMA


def test_daily_totals(spark):
    records = spark.createDataFrame(
        [("a", "en", "X", 2, 5), ("a", "en", "X", 2, 5), ("b", "en", "X", 2**62, 1), ("c", "en", "X", -1, 0), ("lost", "en", "X", 1, 1), ("a", "en", "x", 1, 1)],
        "file_name string, project_code string, page_title string, page_hits long, page_size long",
    )
    utc = lambda day, hour: dt.datetime(2016, 1, day, hour, tzinfo=dt.timezone.utc)
    dumps = spark.createDataFrame([("a", utc(1, 0)), ("b", utc(1, 23)), ("c", utc(2, 0))], "file_name string, hour_start timestamp")
    first, second = dt.date(2016, 1, 1), dt.date(2016, 1, 2)
    want = [(first, "en", "X", 2**62 + 4, 11, 2), (second, "en", "X", -1, 0, 1), (None, "en", "X", 1, 1, 1), (first, "en", "x", 1, 1, 1)]
    assert as_bag(rows_of(pages.daily_page_totals(records, dumps))) == as_bag([(d, p, t, Decimal(h), Decimal(s), n) for d, p, t, h, s, n in want])


def test_daily_table_matches_sql(spark, small_dir):
    assert as_bag(rows_of(jobs.daily_page_totals(spark, small_dir))) == as_bag(duckdb_rows(small_dir, jobs.DAILY_PAGE_TOTALS_SQL))


def test_titles_are_decoded_once_and_only_when_whole(spark):
    plain = {
        "Caf%C3%A9": "Café", "Caf%c3%a9": "Café", "Café": "Café", "%2541": "%41", "A+B%20C": "A+B C", "100%": "100%", "%C3x%41": "%C3x%41", "%zz%41": "%zz%41",
        "%EF%BF%BD": "�", "%ef%bf%bd%FF": "%ef%bf%bd%FF", "�%41": "�A", "%ED%A0%80": "%ED%A0%80", "%F0%9F%98%80": "\U0001f600", "%C0%AF": "%C0%AF", "": "", "%": "%", "%2B+": "++",
    }
    rows = [("en", title, 3, None) for title in plain] + [("en", "Café", 1, 1), ("de", "Café", 1, 1), ("en", None, 1, 1), (None, "A", 1, 1), ("en", "A", None, 1)]
    got = {(r.project_code, r.page_title): (int(r.total_hits), r.spelling_count) for r in pages.merge_title_spellings(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert got == {("en", title): (3, 1) for title in plain.values()} | {("en", "Café"): (10, 3), ("de", "Café"): (1, 1)}
