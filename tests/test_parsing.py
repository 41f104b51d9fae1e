"""Parsing raw log lines: fields, integers, malformed lines and text files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pagetally.sources import logs
from pagetally.sources.tables import read_log_lines

# The thirteen-line edge log: odd spacing, a tab, extra fields, a quote, a
# signed count, an underscore group, and four lines that must be dropped.
EDGE_LINES = [
    "en Main_Page 10 100",
    "en File:Cat.JPG 10 5000000000",
    "en.m Main_Page 7 300",
    "de Datei:Hund.png 4 0",
    "de  Caf%C3%A9__2016\t3   50",
    "EN logo.gif 1 20 extra",
    "fr photo.jpeg 2 30",
    'fr "Quoted_page 2 40',
    "ja 日本語 +5 6_0",
    "en Too_short 3",
    "en Bad_hits x 10",
    "en Bad_size 1 1.5",
    "",
]

EDGE_RECORDS = [
    ("en", "Main_Page", 10, 100),
    ("en", "File:Cat.JPG", 10, 5000000000),
    ("en.m", "Main_Page", 7, 300),
    ("de", "Datei:Hund.png", 4, 0),
    ("de", "Caf%C3%A9__2016", 3, 50),
    ("EN", "logo.gif", 1, 20),
    ("fr", "photo.jpeg", 2, 30),
    ("fr", '"Quoted_page', 2, 40),
    ("ja", "日本語", 5, 60),
]


def lines_df(spark, values, file_name="pagecounts-20160101-000000"):
    return spark.createDataFrame([(file_name, v) for v in values], "file_name string, value string")


def test_edge_log_keeps_nine_records(spark):
    records = logs.load_records(lines_df(spark, EDGE_LINES))
    got = sorted(tuple(r)[1:] for r in records.collect())
    assert got == sorted(EDGE_RECORDS)


def test_parse_keeps_one_row_per_line_with_nulls(spark):
    parsed = logs.parse_records(lines_df(spark, EDGE_LINES)).collect()
    assert len(parsed) == len(EDGE_LINES)
    by_line = {line: row for line, row in zip(EDGE_LINES, parsed)}
    assert tuple(by_line["en Too_short 3"])[1:] == ("en", "Too_short", 3, None)
    assert tuple(by_line["en Bad_hits x 10"])[1:] == ("en", "Bad_hits", None, 10)
    assert tuple(by_line[""])[1:] == (None, None, None, None)


def test_rejected_lines_complement_records(spark):
    df = lines_df(spark, EDGE_LINES + EDGE_LINES[:2])
    kept = logs.load_records(df).count()
    rejected = sorted(r.value for r in logs.rejected_lines(df).collect())
    assert kept + len(rejected) == len(EDGE_LINES) + 2
    assert rejected == sorted(["en Too_short 3", "en Bad_hits x 10", "en Bad_size 1 1.5", ""])


@pytest.mark.parametrize(
    "text, value",
    [
        ("7", 7),
        ("+7", 7),
        ("-3", -3),
        ("007", 7),
        ("12_345", 12345),
        ("1_2_3", 123),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None),
        ("1.5", None),
        ("1e3", None),
        ("0x10", None),
        ("1,000", None),
        ("NaN", None),
        ("-", None),
        ("+", None),
        ("_1", None),
        ("1_", None),
        ("1__0", None),
        ("10%", None),
        ("١٢", None),
        ("５", None),
        ("²", None),
        ("\x017", None),
    ],
)
def test_count_field_integers(spark, text, value):
    df = lines_df(spark, [f"en Page {text} 1"])
    rows = logs.count_fields(df).collect()
    assert [(r.hits_text, r.hits_value) for r in rows] == [(text, value)]


@pytest.mark.parametrize(
    "text, value",
    [("７", 7), ("+１_２", 12), ("-١٢", -12), ("1٢３", 123), ("𝟙𝟘", 10), ("12_345", 12345), ("²", None), ("Ⅷ", None), ("五", None), ("١_", None), ("１.５", None), ("９２２３３７２０３６８５４７７５８０８", None)],
)
def test_records_take_decimal_digits_of_any_script(spark, text, value):
    rows = logs.parse_records(lines_df(spark, [f"en Page {text} 1", f"en Page 1 {text}"])).collect()
    assert [(r.page_hits, r.page_size) for r in rows] == [(value, 1), (1, value)]


def test_count_fields_skips_short_lines(spark):
    df = lines_df(spark, ["en Page", "", "en Page 5"])
    assert [(r.hits_text, r.hits_value) for r in logs.count_fields(df).collect()] == [("5", 5)]


SEPARATORS = [chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85,
                               0xA0, 0x1680, 0x2000, 0x2005, 0x200A, 0x2028, 0x2029, 0x202F,
                               0x205F, 0x3000]]


@pytest.mark.parametrize("sep", SEPARATORS)
def test_every_white_space_separates(spark, sep):
    df = lines_df(spark, [f"{sep}en{sep}{sep}Page{sep}3{sep}4{sep}"])
    assert [tuple(r)[1:] for r in logs.load_records(df).collect()] == [("en", "Page", 3, 4)]


@pytest.mark.parametrize("joiner", ["​", "­", "﻿"])
def test_non_separators_stay_inside_fields(spark, joiner):
    df = lines_df(spark, [f"en Pa{joiner}ge 3 4"])
    assert [r.page_title for r in logs.load_records(df).collect()] == [f"Pa{joiner}ge"]


def test_quotes_and_backslashes_are_plain(spark):
    df = lines_df(spark, ['fr "a\\b\\ 1 2', "de x\\ 3 4"])
    got = sorted(r.page_title for r in logs.load_records(df).collect())
    assert got == ['"a\\b\\', "x\\"]


def test_read_log_text_round_trip(spark, scratch):
    # Dump files as a shipper would drop them; made up for the test.
    lines = ["en A 1 2", "", "  \tx\r", "fr\u0085B 3 4", "\x0c", "de C 5 6"]
    for name in ("pagecounts-20160101-000000", "pagecounts-20160101-010000"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    df = logs.read_log_text(spark, scratch)
    got = sorted((r.file_name, r.value) for r in df.collect())
    expected = sorted(
        (name, line)
        for name in ("pagecounts-20160101-000000", "pagecounts-20160101-010000")
        for line in lines
    )
    assert got == expected


def test_raw_log_is_parsed_where_it_is_read(spark, small_dir):
    plan = logs.load_records(read_log_lines(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_count_with_thousands_of_groups_is_one_malformed_line(spark):
    # A made-up count, longer than any real one: it parses to null and harms no other line.
    lines = lines_df(spark, ["en A 0" + "_1" * 50_000 + " 1", "en B 7 1"])
    assert [r.page_title for r in logs.load_records(lines).collect()] == ["B"]


def test_parse_plan_splits_each_line_once(spark):
    plan = logs.load_records(lines_df(spark, EDGE_LINES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert "regexp_extract_all" not in plan


def test_parse_is_jvm_only(spark):
    plan = logs.load_records(lines_df(spark, EDGE_LINES))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ArrowEval" not in plan


def test_parse_many_fields_and_long_titles(spark):
    title = "T" * 4000
    df = lines_df(spark, [f"en {title} 1 2 3 4 5 6"])
    assert [(r.page_title, r.page_hits, r.page_size) for r in logs.load_records(df).collect()] == [
        (title, 1, 2)
    ]


def test_file_name_is_kept(spark):
    df = lines_df(spark, ["en A 1 2"], file_name="pagecounts-20160101-050000")
    assert logs.load_records(df).select(F.col("file_name")).first()[0] == "pagecounts-20160101-050000"
