"""Written tables, layouts by project, exports and observed writes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import as_bag, rows_of
from pagetally.operators import aggregates, setops
from pagetally.plans import reports
from pagetally.schema import RECORD_SCHEMA
from pagetally.sources import delimited, layout
from pagetally.sources.tables import read_pageviews

ODD_CODES = ["en", "EN", "en ", "en.m", "1", "007", "a=b", "a/b", "%", None]


def test_layout_round_trip_keeps_codes_exact(spark, scratch):
    rows = [(c, f"t{i}", i, i * 10) for i, c in enumerate(ODD_CODES)] * 2
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    path = os.path.join(scratch, "layout")
    layout.write_by_project(df, path)
    back = layout.read_by_project(spark, path)
    assert back.schema == RECORD_SCHEMA
    assert as_bag(rows_of(back)) == as_bag(rows)
    for code in ODD_CODES:
        one = layout.read_project(spark, path, code)
        assert as_bag(rows_of(one)) == as_bag([r for r in rows if r[0] == code])


def test_reading_one_project_prunes_folders(spark, scratch, small_dir):
    path = os.path.join(scratch, "layout")
    layout.write_by_project(read_pageviews(spark, small_dir), path)
    plan = layout.read_project(spark, path, "en")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(project_folder" in plan


def test_delimited_round_trip_is_verbatim(spark, scratch):
    # An export as another tool would write it; made up for the test.
    lines = ['en "Quoted 1 5000000000', "de a\\b,c's 2 -3", "fr x 3 4", "fr x 3 4"]
    with open(os.path.join(scratch, "export.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = delimited.read_delimited(spark, scratch)
    assert df.schema == RECORD_SCHEMA
    assert as_bag(rows_of(df)) == as_bag(
        [("en", '"Quoted', 1, 5000000000), ("de", "a\\b,c's", 2, -3), ("fr", "x", 3, 4), ("fr", "x", 3, 4)]
    )
    fixed = delimited.read_delimited(spark, scratch, schema=RECORD_SCHEMA)
    assert as_bag(rows_of(fixed)) == as_bag(rows_of(df))


def test_results_table_round_trip(spark, scratch, small_dir):
    answers = reports.answer_questions(read_pageviews(spark, small_dir))
    back = reports.write_results_table(answers, os.path.join(scratch, "results"))
    folders = sorted(n for n in os.listdir(os.path.join(scratch, "results")) if n.startswith("query="))
    assert folders == [
        "query=Q1_page_size", "query=Q2_images", "query=Q3_terms", "query=Q4_projects", "query=Q5_top_title",
    ]
    assert {r.query: json.loads(r.result_json) for r in back.collect()} == {
        r.query: json.loads(r.result_json) for r in answers.collect()
    }


def test_observed_write_matches_second_pass(spark, scratch, small_dir):
    pv = read_pageviews(spark, small_dir)
    metrics = aggregates.observed_write(pv, os.path.join(scratch, "observed"))
    check = pv.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("page_size").alias("size_count"),
        F.min("page_size").alias("min_size"),
        F.max("page_size").alias("max_size"),
        F.sum(F.col("page_size").cast("decimal(38,0)")).alias("sum_size"),
    ).first()
    for name in ("row_count", "size_count", "min_size", "max_size", "sum_size"):
        assert metrics[name] == check[name]
    assert metrics["image_count"] == pv.where(F.lower(F.substring("page_title", -4, 4)).isin(".jpg", ".png", ".gif")).count()
    assert spark.read.parquet(os.path.join(scratch, "observed")).count() == check.row_count


def test_kept_releases_after_use(spark, small_dir):
    pv = read_pageviews(spark, small_dir)
    with layout.kept(pv) as held:
        assert held.is_cached
        first = as_bag(rows_of(held))
        assert as_bag(rows_of(held)) == first
    assert not held.is_cached


def test_kept_leaves_records_that_others_hold(spark, small_dir):
    pv = read_pageviews(spark, small_dir).persist()
    with layout.kept(read_pageviews(spark, small_dir)) as held:
        held.count()
    assert pv.is_cached and pv.storageLevel.useMemory
    pv.unpersist()


def test_empty_and_null_codes_stay_apart(spark, scratch):
    path = os.path.join(scratch, "layout")
    rows = [("", "A", 1, 1), (None, "B", 2, 2), ("en", "C", 3, 3)]
    layout.write_by_project(spark.createDataFrame(rows, RECORD_SCHEMA), path)
    assert as_bag(rows_of(layout.read_by_project(spark, path))) == as_bag(rows)
    assert rows_of(layout.read_project(spark, path, "")) == [rows[0]]
    assert rows_of(layout.read_project(spark, path, None)) == [rows[1]]


@pytest.mark.parametrize("title", ["007", "1e3", "TRUE", "2016-01-01"])
def test_titles_of_an_export_stay_text(spark, scratch, title):
    spark.createDataFrame([(f"en {title} 5 99999999999",)], "value string").write.text(os.path.join(scratch, "export"))
    assert rows_of(delimited.read_delimited(spark, os.path.join(scratch, "export"))) == [("en", title, 5, 99999999999)]


def test_empty_export_has_the_four_columns(spark, scratch):
    spark.createDataFrame([], "value string").write.text(os.path.join(scratch, "export"))
    got = delimited.read_delimited(spark, os.path.join(scratch, "export"))
    assert got.schema == RECORD_SCHEMA and got.count() == 0


def test_reconcile_matches_one_to_one(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "project_code string, total_hits long")
    right = spark.createDataFrame([("a", 1), ("b", 5), (None, 3)], "project_code string, total_hits long")
    got = sorted(tuple(r) for r in setops.reconcile(left, right).collect())
    assert got == [("left", "a", 1), ("left", "b", 2), ("right", "b", 5)]
    assert setops.reconcile(left, left).count() == 0


def _nulls_first(row: tuple) -> tuple:
    """Sort key for rows that may hold nulls."""
    return tuple((v is not None, v) for v in row)


def test_reconcile_agrees_with_except_all_on_many_copies(spark):
    # Row counts cross the chunk size of the copy step; nulls sit in both columns.
    left_rows = [("a", 1)] * 9000 + [("b", 2)] * 3 + [(None, None)] * 2 + [("c", 7)]
    right_rows = [("a", 1)] * 10 + [("b", 2)] * 5 + [(None, None)] + [("d", 8)] * 4097
    schema = "project_code string, total_hits long"
    left = spark.createDataFrame(left_rows, schema).repartition(3)
    right = spark.createDataFrame(right_rows, schema).repartition(2)
    expected = left.exceptAll(right).selectExpr("'left' AS side", "*").unionByName(
        right.exceptAll(left).selectExpr("'right' AS side", "*")
    )
    got = setops.reconcile(left, right)
    assert got.columns == ["side", "project_code", "total_hits"]
    assert sorted(map(tuple, got.collect()), key=_nulls_first) == sorted(
        map(tuple, expected.collect()), key=_nulls_first
    )
    assert got.count() == 8990 + 1 + 1 + 2 + 4097


def test_clustered_layout_round_trip_and_skipping(spark, scratch, small_dir):
    pv = read_pageviews(spark, small_dir)
    path = os.path.join(scratch, "clustered")
    layout.write_clustered_by_project(pv, path)
    back = layout.read_clustered(spark, path)
    assert as_bag(rows_of(back)) == as_bag(rows_of(pv))
    ranges = (
        spark.read.parquet(path)
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("project_code").alias("lo"), F.max("project_code").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for before, after in zip(ranges, ranges[1:]):
        assert before.hi <= after.lo
    one = back.where(F.col("project_code") == "en")
    assert "PushedFilters: [IsNotNull(project_code), EqualTo(project_code,en)]" in (
        one._jdf.queryExecution().executedPlan().toString()
    )
    assert as_bag(rows_of(one)) == as_bag(rows_of(pv.where(F.col("project_code") == "en")))
