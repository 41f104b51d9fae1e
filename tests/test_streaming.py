"""Streaming jobs over a folder where line batches arrive, stopped and resumed."""

from __future__ import annotations

import os

from helpers import as_bag, rows_of
from pagetally.operators import aggregates
from pagetally.plans import questions
from pagetally.sources import logs
from pagetally.streaming import line_stream
from test_parsing import EDGE_LINES, lines_df


def deliver(spark, folder, values, name):
    lines_df(spark, values, name).coalesce(1).write.mode("append").parquet(folder)


def run_two_sittings(spark, scratch, start):
    source = os.path.join(scratch, "arrivals")
    checkpoint = os.path.join(scratch, "checkpoint")
    deliver(spark, source, EDGE_LINES[:7], "pagecounts-20160101-010000")
    start(line_stream.read_line_stream(spark, source, 1), checkpoint).awaitTermination()
    deliver(spark, source, EDGE_LINES[7:], "pagecounts-20160101-000000")
    deliver(spark, source, EDGE_LINES[:3], "pagecounts-20160101-000000")
    start(line_stream.read_line_stream(spark, source, 1), checkpoint).awaitTermination()


def all_lines(spark):
    return (
        lines_df(spark, EDGE_LINES[:7], "pagecounts-20160101-010000")
        .unionByName(lines_df(spark, EDGE_LINES[7:], "pagecounts-20160101-000000"))
        .unionByName(lines_df(spark, EDGE_LINES[:3], "pagecounts-20160101-000000"))
    )


def test_loading_stream_appends_each_line_once(spark, scratch):
    sink = os.path.join(scratch, "sink")
    run_two_sittings(spark, scratch, lambda lines, cp: line_stream.start_loading(lines, sink, cp))
    expected = logs.load_records(all_lines(spark))
    assert as_bag(rows_of(line_stream.read_loaded_records(spark, sink))) == as_bag(rows_of(expected))
    assert as_bag(rows_of(line_stream.read_quarantine(spark, sink))) == as_bag(
        rows_of(logs.rejected_lines(all_lines(spark)))
    )


def test_running_hourly_totals_include_late_lines(spark, scratch):
    log = os.path.join(scratch, "log")
    run_two_sittings(
        spark,
        scratch,
        lambda lines, cp: line_stream.start_update_log(line_stream.hourly_project_hits_updates(lines), log, cp),
    )
    got = line_stream.read_latest(spark, log, line_stream.HOURLY_PROJECT_HITS_SCHEMA, ["file_name", "project_code"])
    expected = aggregates.project_hits(logs.load_records(all_lines(spark)), by=["file_name"])
    assert as_bag(rows_of(got)) == as_bag(rows_of(expected))


def test_results_go_on_from_a_snapshot(spark, scratch):
    log, source = os.path.join(scratch, "log"), os.path.join(scratch, "arrivals")
    keys = ["project_code"]

    def arrive(values):
        deliver(spark, source, values, "pagecounts-20160101-010000")
        updates = line_stream.project_hits_updates(line_stream.read_line_stream(spark, source, 1))
        line_stream.start_update_log(updates, log, os.path.join(scratch, "checkpoint")).awaitTermination()

    def hits():
        return dict(rows_of(line_stream.read_latest(spark, log, line_stream.PROJECT_HITS_SCHEMA, keys)))

    arrive(["en A 1 0", "de A 5 0"])
    arrive(["en A 2 0"])
    for _ in range(2):
        line_stream.write_snapshot(spark, log, line_stream.PROJECT_HITS_SCHEMA, keys)
        assert hits() == {"en": 3, "de": 5}
    arrive(["en A 4 0", "fr A 1 0"])
    assert hits() == {"en": 7, "de": 5, "fr": 1}
    # Files of batches before the snapshot are no longer read.
    plan = line_stream.read_latest(spark, log, line_stream.PROJECT_HITS_SCHEMA, keys)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


def test_running_top_title_and_sizes(spark, scratch):
    log = os.path.join(scratch, "log")
    run_two_sittings(
        spark, scratch,
        lambda lines, cp: line_stream.start_update_log(line_stream.top_title_updates(lines), log, cp),
    )
    got = line_stream.read_latest(spark, log, line_stream.TOP_TITLE_SCHEMA, ["project_code"])
    records = logs.load_records(all_lines(spark)).drop("file_name")
    assert as_bag(rows_of(got)) == as_bag(rows_of(questions.top_title_per_project(records)))


def test_running_page_size_before_any_record(spark, scratch):
    log = os.path.join(scratch, "log")
    source = os.path.join(scratch, "arrivals")
    deliver(spark, source, ["", "bad line"], "pagecounts-20160101-000000")
    line_stream.start_update_log(
        line_stream.page_size_updates(line_stream.read_line_stream(spark, source)), log,
        os.path.join(scratch, "cp"),
    ).awaitTermination()
    assert tuple(line_stream.page_size_result(spark, log).first()) == (0, 0, 0.0)
    assert tuple(line_stream.image_count_result(spark, log).first()) == (0, 0)


def test_loading_an_empty_log_gives_no_records(spark, scratch):
    source, sink = os.path.join(scratch, "arrivals"), os.path.join(scratch, "sink")
    spark.createDataFrame([], "file_name string, value string").write.parquet(source)
    line_stream.start_loading(line_stream.read_line_stream(spark, source), sink, os.path.join(scratch, "cp")).awaitTermination()
    assert line_stream.read_loaded_records(spark, sink).count() == 0


def test_state_setting_comes_back(spark):
    before = spark.conf.get(line_stream.STATE_STORE_KEY)
    with line_stream.rocksdb_state(spark):
        assert spark.conf.get(line_stream.STATE_STORE_KEY).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(line_stream.STATE_STORE_KEY) == before
