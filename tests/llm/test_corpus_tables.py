"""Quality scores, mixing and sharding: laws that must hold on any rows."""

import os
import zlib

from pagetally.llm import mixture, quality, sharding


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert ((scored.score >= 0) & (scored.score <= 1)).all()
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert (scored[scored.quality == 1].predicted == 1).mean() > 0.97


def test_scores_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (3, 0), (7, None), (None, 1), (8, 0), (5, 1), (9, 1)], "doc_id long, quality int")
    got = quality.quality_scores(odd_documents, labels).collect()
    assert len(got) == 12 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    assert {r.score for r in quality.quality_scores(odd_documents, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(odd_documents.limit(0), labels).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 20 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mixed(docs).toPandas().fillna({"source": "~"})
    got["taken"] = got["size"] * got["copies"]
    per = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert abs(per.target.sum() - 1.5 * got["size"].sum()) < 1e-6 * got["size"].sum()
    assert (per.target <= 2 * per["size"] + 1e-6).all() and ((per.taken - per.target).abs() <= 7).all()
    assert per.loc["a"].target == 2 * per.loc["a"]["size"]
    assert sorted(mixture.mixed(docs.repartition(7)).collect(), key=repr) == sorted(mixture.mixed(docs).collect(), key=repr)


def test_mix_of_odd_rows(spark, odd_documents):
    got = mixture.mixed(odd_documents).collect()
    assert len(got) == 12 and all(0 <= r.copies <= 2 for r in got)
    assert mixture.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixture.mixed(odd_documents.limit(0)).count() == 0


def test_shards_are_contiguous_and_balanced(spark, odd_documents):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('é', cast(id % 50 as int)) as text", "1 as part", "2 as shard_size")
    got = sharding.shards_of(docs, 9).toPandas().sort_values("doc_id")
    sizes = got.groupby("shard")["size"].sum()
    assert got.shard.is_monotonic_increasing and len(sizes) == 9
    assert (sizes - sizes.mean()).abs().max() <= got["size"].max()
    assert all(list(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    odd = sharding.shards_of(odd_documents).toPandas()
    assert len(odd) == 12 and all(sorted(g.slot) == list(range(len(g))) for _, g in odd.groupby("shard"))
    whole = sharding.sharded_documents(odd_documents)
    assert whole.columns == [*odd_documents.columns, "size_", "shard", "slot"]
    assert sorted(map(repr, whole.select(odd_documents.columns).collect())) == sorted(map(repr, odd_documents.collect()))
    clashing = docs.selectExpr("*", *(f"'x' as {c}" for c in ("total", "offset", "before", "upto", "rank", "shard", "slot")))
    placed = sharding.sharded_documents(clashing, 9).toPandas()
    assert (placed[["total", "offset", "before", "upto", "rank", "shard", "slot"]] == "x").all(axis=None)
    assert dict(zip(placed.doc_id, placed.shard_)) == dict(zip(got.doc_id, got.shard))
    assert sharding.shards_of(odd_documents.limit(0)).count() == 0


def test_repeated_rows_spread_over_shards(spark):
    docs = spark.range(4000).selectExpr("if(id % 4 = 0, id, null) as doc_id", "'the same text' as text")
    got = sharding.sharded_documents(docs, 8).toPandas()
    assert (got.groupby("shard").slot.agg(["count", "min", "max", "nunique"]) == [500, 0, 499, 500]).all(axis=None)
