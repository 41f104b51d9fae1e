"""The corpus pipeline over a whole small data folder, with columns named like its own."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_documents_and_their_columns(spark, small_dir, tmp_path):
    names = ["total", "part", "shard", "given", "found_id", "component"]
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    documents.selectExpr("*", *(f"'x' as {c}" for c in names)).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*documents.columns, *names, "size", "shard_", "slot"]
    rows = got.collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert 50 < len({r.doc_id for r in rows}) < len(texts)
    assert all(r.text == texts[r.doc_id] and all(r[c] == "x" for c in names) for r in rows)
    # Exact copies are gone; the mix may repeat a document.
    assert len({r.text for r in rows}) == len({r.doc_id for r in rows})
