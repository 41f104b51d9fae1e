"""Reading the training-data tables and keeping intermediate results.

Intermediate tables are written below the cluster's shared folder and read
again: a lost executor then costs a re-read, not a recomputation, and a table
that several steps use is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.session import fresh_path
from pagetally.sources.tables import read_table


#: Of all rows, one in so many shares a key for the key to be common.
COMMON = 10_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with a mark after it for as long as ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``keys``, which has one row per key and in ``n`` how many rows have it.

    A key that many rows share would bring them all into one task. More than one
    in COMMON of all rows share a key only for COMMON keys at most, so these
    are sent to the rows instead; all others meet in a join by key. Both tables
    are read more than once and should be stored.
    """
    limit = rows.count() / COMMON
    common, others = keys.where(F.col("n") > limit), keys.where(F.col("n") <= limit)
    rest = rows.join(F.broadcast(common.select(on)), on, "left_anti").join(others, on)
    return rows.join(F.broadcast(common), on).unionByName(rest)


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
