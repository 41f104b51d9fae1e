"""A stored table of page records in which whole hourly dumps can be replaced.

The table has one partition per dump. Loading republished dumps overwrites their
partitions and no other (Spark's dynamic partition overwrite). A load that
breaks off can be repeated; one load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.schema import FILE_NAME, LOADED_COLUMNS, LOADED_SCHEMA, PROJECT
from pagetally.sources.logs import load_records

_FOLDER = "dump_folder"


def _laid_out(records: DataFrame):
    """A writer of one partition per dump, large dumps in several files."""
    # With a mark before it, an empty or numeric name is a folder name like any other.
    return records.withColumn(_FOLDER, F.concat(F.lit("dump-"), FILE_NAME)).hint("rebalance", _FOLDER).write.partitionBy(_FOLDER)


def create_store(lines: DataFrame, path: str) -> None:
    """A new store with the valid records of ``lines``; ``path`` must not hold one yet."""
    _laid_out(load_records(lines)).parquet(path)


def replace_dumps(lines: DataFrame, dumps: DataFrame, path: str) -> None:
    """Put the valid records of ``lines`` in place of all stored records of ``dumps``.

    ``dumps`` names the republished dumps in ``file_name``; one without valid lines is
    left without records. Lines of dumps that it does not name are ignored.
    """
    records = load_records(lines.join(dumps, FILE_NAME, "left_semi")).select(LOADED_COLUMNS)
    # One row without a record per dump: so even a dump without lines has a partition to overwrite the old one.
    named = dumps.select(FILE_NAME).distinct()
    _laid_out(records.unionByName(named, allowMissingColumns=True)).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored records: file_name and the four record columns."""
    return spark.read.schema(LOADED_SCHEMA).parquet(path).where(F.col(PROJECT).isNotNull()).select(LOADED_COLUMNS)
