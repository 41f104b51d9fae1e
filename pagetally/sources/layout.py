"""Materialising page records: reuse in memory, layouts by project, observed writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagetally.schema import PROJECT, RECORD_COLUMNS, RECORD_SCHEMA

_SEQ = "_row_seq"
_FOLDER = "project_folder"


@contextmanager
def kept(records: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``records`` materialised for several questions, then release them.

    Blocks spill to disk instead of failing when memory runs short; a lost
    executor's blocks are rebuilt from the lineage. Records that somebody else
    already holds stay held.
    """
    held_before = records.storageLevel != StorageLevel.NONE
    held = records if held_before else records.persist(level)
    try:
        yield held
    finally:
        if not held_before:
            held.unpersist()


def write_by_project(records: DataFrame, path: str) -> None:
    """Write records into one sub-folder per project code.

    The ``rebalance`` hint shuffles rows by project code and lets adaptive
    execution split partitions larger than the advisory size and merge small
    ones: a hot project is written by several tasks, small projects share one,
    and no sampling pass over the data is needed. Folders are named after the
    code with a mark before it, so the empty code has a folder of its own; the
    files hold the code itself. Null codes go to Spark's default partition folder.
    """
    laid = records.hint("rebalance", PROJECT).withColumn(_FOLDER, _folder(F.col(PROJECT)))
    laid.write.mode("errorifexists").partitionBy(_FOLDER).parquet(path)


def read_by_project(spark: SparkSession, path: str) -> DataFrame:
    """Read a layout written by ``write_by_project``; codes come back as exact strings."""
    return _laid_out(spark, path).select(*RECORD_COLUMNS)


def _folder(code: Column) -> Column:
    return F.concat(F.lit("code-"), code)


def _laid_out(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*RECORD_SCHEMA.fields, StructField(_FOLDER, StringType())])).parquet(path)


def read_project(spark: SparkSession, path: str, project_code: str | None) -> DataFrame:
    """Rows of one project from a layout; only that project's folder is listed and read."""
    folder = F.col(_FOLDER)
    wanted = folder.isNull() if project_code is None else folder == _folder(F.lit(project_code))
    return _laid_out(spark, path).where(wanted).select(*RECORD_COLUMNS)


def write_clustered_by_project(records: DataFrame, path: str) -> None:
    """Write records clustered by project code into a few large files.

    Rows are range-partitioned on (project_code, row sequence) and sorted by
    project within each file, so every file and row group covers a narrow,
    ordered range of codes. A read of one project skips the other files and row
    groups through their Parquet min/max statistics, without one folder (and at
    least one file) per project; a hot project still spans several files.
    """
    seq = records.withColumn(_SEQ, F.monotonically_increasing_id())
    laid = seq.repartitionByRange(F.asc_nulls_first(PROJECT), F.col(_SEQ))
    laid = laid.sortWithinPartitions(F.asc_nulls_first(PROJECT), F.col(_SEQ)).drop(_SEQ)
    laid.write.mode("errorifexists").parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read a layout written by ``write_clustered_by_project``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
