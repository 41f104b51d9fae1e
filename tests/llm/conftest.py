"""Rows that every operator on documents must take: made up for the tests."""

import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven old men watch from their porch in silence and wonder why nobody ever called them".split()


@pytest.fixture()
def odd_documents(spark):
    """Nulls everywhere, blank, short and very long texts, repeated rows, and columns named like the operators' own."""
    long = " ".join(f"w{i % 9973}" for i in range(60_000))
    rows = [(1, " ".join(WORDS), "a"), (2, " ".join(WORDS), None), (3, " ".join(WORDS[:-1]), "a"), (4, None, "a"), (5, "", "b"), (6, " \n\t", None), (7, "two words", "b"), (8, long, "b"), (9, "é" * 5000, "ß"), (7, "two words", "b"), (None, " ".join(WORDS), "a"), (10, None, None)]
    columns = "doc_id long, text string, source string, node long, component long, part int, size string, key string, copies int, mark string"
    return spark.createDataFrame([(*row, 1, 1, 1, "x", "x", 1, "x") for row in rows], columns)
