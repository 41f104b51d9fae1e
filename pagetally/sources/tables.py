"""Reading the Parquet tables a data folder holds.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads declare only the table; Catalyst prunes columns and pushes filters into
the Parquet scan from the queries built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGEVIEWS = "pageviews"
PAGECOUNT_LINES = "pagecount_lines"
DUMP_FILES = "dump_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed page records: project_code, page_title, page_hits, page_size.

    Read as stored: the questions over records are cheap next to a shuffle, so
    spreading a thinly split table costs more than it saves.
    """
    return read_table(spark, data_dir, PAGEVIEWS)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines with the dump they came from: file_name, value.

    The log is read as it lies: each split is parsed where it is read, and no
    raw line is shuffled.
    """
    return read_table(spark, data_dir, PAGECOUNT_LINES)


def read_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly dump: file_name, hour_start."""
    return read_table(spark, data_dir, DUMP_FILES)
