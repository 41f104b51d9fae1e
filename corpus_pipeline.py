"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
its result is written and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.llm import contamination, mixture, near_duplicates, quality, sharding
from pagetally.llm.tables import documents, kept
from pagetally.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a benchmark question."""
    return contamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents left out or repeated so that sources meet their target weights."""
    return mixture.mixed_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With size, shard and slot: contiguous shards of nearly equal bytes."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
