"""Approximate top terms: whole answers, counts within the stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagetally.operators import aggregates, sketches
from pagetally.sources.tables import read_pageviews


@pytest.mark.parametrize("vocabulary", [5000, 50_000, 300_000])
def test_ten_terms_even_if_all_are_equally_frequent(spark, vocabulary):
    terms = spark.range(vocabulary).select(F.format_string("t%05d", "id").alias("term"))
    got = sketches.approx_top_terms(terms, error=0.001).collect()
    assert [r.rank for r in got] == list(range(1, 11)) and len({r.term for r in got}) == 10
    assert all(abs(r["count"] - 1) <= 0.001 * vocabulary for r in got)


def test_counts_are_within_the_error(spark, small_dir):
    terms = aggregates.explode_terms(read_pageviews(spark, small_dir))
    true = {r.term: r["count"] for r in terms.groupBy("term").count().collect()}
    got = sketches.approx_top_terms(terms, k=10, error=0.001).collect()
    slack = 0.001 * sum(true.values())
    tenth = sorted(true.values(), reverse=True)[9]
    assert len(got) == 10
    assert all(abs(r["count"] - true[r.term]) <= slack and true[r.term] >= tenth - 2 * slack for r in got)


def test_fewer_terms_than_asked_for(spark):
    terms = spark.createDataFrame([("b",), ("a",), ("b",)], "term string")
    assert [tuple(r) for r in sketches.approx_top_terms(terms).collect()] == [(1, "b", 2), (2, "a", 1)]
