"""Replacing republished dumps in a stored table; all lines are made up for the test."""

from __future__ import annotations

import glob
import os

import pytest
from helpers import as_bag, rows_of

from pagetally.sources import dump_store

LINES = "file_name string, value string"


def files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_only_named_dumps_are_replaced(spark, tmp_path):
    path = str(tmp_path / "store")
    dump_store.create_store(spark.createDataFrame([("a", "en X 1 2"), ("a", "en X 1 2"), ("b", "en Y 3 4"), ("c", "en Z 5 6"), ("d", "bad")], LINES), path)
    before = files(path)
    new = spark.createDataFrame([("b", "de Y 7 8"), ("b", "de  Y 7 8"), ("b", "bad line"), ("a", "en not-named 1 1"), ("new", "fr N 1 1")], LINES)
    dumps = spark.createDataFrame([("b",), ("c",), ("new",), ("b",)], "file_name string")
    want = [("a", "en", "X", 1, 2), ("a", "en", "X", 1, 2), ("b", "de", "Y", 7, 8), ("b", "de", "Y", 7, 8), ("new", "fr", "N", 1, 1)]
    for _ in range(2):
        dump_store.replace_dumps(new, dumps, path)
        assert as_bag(rows_of(dump_store.read_store(spark, path))) == as_bag(want)
    kept = {f: t for f, t in before.items() if "dump-a" in f}
    assert kept and kept.items() <= files(path).items()


def test_a_store_is_not_created_twice(spark, tmp_path):
    path = str(tmp_path / "store")
    lines = spark.createDataFrame([("a", "en X 1 2"), ("", "en Y 1 2"), ("7", "en Z 1 2")], LINES)
    dump_store.create_store(lines, path)
    assert as_bag(rows_of(dump_store.read_store(spark, path))) == as_bag([("a", "en", "X", 1, 2), ("", "en", "Y", 1, 2), ("7", "en", "Z", 1, 2)])
    with pytest.raises(Exception, match="(?i)exists"):
        dump_store.create_store(lines, path)


def test_an_empty_store_takes_dumps(spark, tmp_path):
    path = str(tmp_path / "store")
    dump_store.create_store(spark.createDataFrame([], LINES), path)
    assert rows_of(dump_store.read_store(spark, path)) == []
    dump_store.replace_dumps(spark.createDataFrame([("a", "en X 1 2")], LINES), spark.createDataFrame([("a",)], "file_name string"), path)
    assert rows_of(dump_store.read_store(spark, path)) == [("a", "en", "X", 1, 2)]
