"""Hot groups: a project with a third of all rows, and a third made of copies of one row.

The operators must give whole, correct results and spread such groups over
several tasks instead of sending each to one.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from pagetally.operators import ranking
from pagetally.plans import questions
from pagetally.schema import RECORD_SCHEMA
from pagetally.sources import layout

ROWS = 3000


@pytest.fixture()
def skewed(spark):
    base = spark.range(ROWS).select(
        F.when(F.col("id") < ROWS // 3, F.lit("en"))
        .otherwise(F.concat(F.lit("p"), (F.col("id") % 50).cast("string")))
        .alias("project_code"),
        F.concat(F.lit("T_"), F.col("id").cast("string")).alias("page_title"),
        (F.col("id") % 17).alias("page_hits"),
        F.col("id").alias("page_size"),
    )
    copies = spark.range(ROWS // 2).select(
        F.lit("de").alias("project_code"), F.lit("Hot").alias("page_title"),
        F.lit(9).cast("long").alias("page_hits"), F.lit(1).cast("long").alias("page_size"),
    )
    return spark.createDataFrame(base.unionByName(copies).repartition(6).collect(), RECORD_SCHEMA).repartition(6)


@contextmanager
def fixed_partitions(spark, n=8, advisory="64MB"):
    keys = [
        "spark.sql.adaptive.coalescePartitions.enabled",
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], str(n))
    spark.conf.set(keys[2], advisory)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_sort_spreads_hot_groups(spark, skewed):
    with fixed_partitions(spark):
        ordered = ranking.sort_by_project(skewed)
        assert largest_share(ordered) < 0.3
        rows = [(r.project_code, r.page_hits) for r in ordered.collect()]
    assert len(rows) == skewed.count()
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1]))


def test_layout_splits_the_hot_project(spark, skewed, scratch):
    path = os.path.join(scratch, "layout")
    # Partitions are split by shuffled bytes; identical rows compress to very
    # little, so a tiny advisory size stands in for a large log here.
    with fixed_partitions(spark, advisory="1k"):
        layout.write_by_project(skewed, path)
    files = [f for f in os.listdir(os.path.join(path, "project_folder=code-en")) if f.endswith(".parquet")]
    copies = [f for f in os.listdir(os.path.join(path, "project_folder=code-de")) if f.endswith(".parquet")]
    assert len(files) >= 2 and len(copies) >= 2
    assert layout.read_by_project(spark, path).count() == skewed.count()


def test_answers_whole_under_skew(spark, skewed):
    best = {r.project_code: (r.page_title, r.page_hits) for r in questions.top_title_per_project(skewed).collect()}
    assert best["de"] == ("Hot", 9)
    en_hits = max(i % 17 for i in range(ROWS // 3))
    assert best["en"] == (min(f"T_{i}" for i in range(ROWS // 3) if i % 17 == en_hits), en_hits)
    ties = questions.top_titles_with_ties(skewed)
    assert ties.where(F.col("project_code") == "de").count() == ROWS // 2
    ranked = ranking.rank_in_project(skewed)
    assert ranked.count() == skewed.count()
    assert ranked.where((F.col("project_code") == "de") & (F.col("hits_rank") == 1)).count() == ROWS // 2
    top = {r.project_code: r.total_hits for r in questions.top_projects(skewed).collect()}
    assert top["de"] == 9 * (ROWS // 2)
