"""Namespaces, skew and dump quality on rows with known answers, and the report on log files."""

from __future__ import annotations

import gzip
import os
from decimal import Decimal

from helpers import as_bag, rows_of

from pagetally import jobs
from pagetally.operators.filters import filter_title_regex
from pagetally.plans import inspection
from pagetally.schema import RECORD_SCHEMA


def test_namespaces(spark):
    rows = [("en", "file:A", 1, 1), ("en", "File:B", None, 1), ("en", "Talk:A", 2, 1), ("en", "File%3AA", 3, 1), (None, "File:C", 1, 1), ("de", None, 1, 1)]
    got = inspection.namespace_counts(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert as_bag(rows_of(got)) == as_bag([("en", "File", 2, Decimal(1)), ("en", "main", 2, Decimal(5))])


def test_busiest_groups(spark):
    rows = [("en", "A", 2, 1), ("en", "B", 2, 1), ("de", "A", 6, 1), (None, "A", None, 1)]
    got = {r.key_kind: tuple(r)[1:] for r in inspection.skew_report(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert got == {
        "project": ("en", None, None, 2, Decimal(4), 0.5, 0.4),
        "title": (None, "A", None, 3, Decimal(8), 0.75, 0.8),
        "project_hits": ("en", None, 2, 2, Decimal(4), 0.5, 0.4),
    }
    assert inspection.skew_report(spark.createDataFrame([], RECORD_SCHEMA)).count() == 0


def test_dump_quality(spark):
    lines = [("d1", "en A 1 1"), ("d1", "en A 1 1"), ("d1", "en A"), ("d1", ""), ("d1", "en A x 1"), ("d3", "en A 1 1 5")]
    dumps = spark.createDataFrame([("d1", None), ("d2", None)], "file_name string, hour_start timestamp")
    got = inspection.dump_quality(spark.createDataFrame(lines, "file_name string, value string"), dumps)
    assert as_bag(rows_of(got)) == as_bag([("d1", None, 5, 2, 2, 1, 1), ("d2", None, 0, 0, 0, 0, 0), ("d3", None, 1, 1, 0, 0, 0)])


def test_report_on_compressed_log_files(spark, scratch):
    folder, saved = os.path.join(scratch, "logs"), os.path.join(scratch, "saved")
    os.mkdir(folder)
    for name, text in (("a.gz", "en A_b.jpg 5 10\nbroken\n"), ("b.gz", "de C 7 20\n")):
        with gzip.open(os.path.join(folder, name), "wt") as f:
            f.write(text)
    plain = as_bag(rows_of(jobs.log_file_report(spark, folder)))
    assert as_bag(rows_of(jobs.log_file_report(spark, folder, saved))) == plain
    assert as_bag(rows_of(spark.read.parquet(saved).select("query", "title", "result_json"))) == plain
    found = {query: (title, result) for query, title, result in plain}
    assert len(found) == 5 and all(title for title, _ in found.values())
    assert found["Q2_images"][1] == '{"image_title_count":1,"non_english_image_count":0}'


def test_pattern_ignores_the_case_of_all_letters(spark):
    rows = spark.createDataFrame([("ru", "Москва", 1, 1), ("ru", "Омск", 1, 1)], RECORD_SCHEMA)
    assert [r.page_title for r in filter_title_regex(rows, "москва").collect()] == ["Москва"]
