"""Repeated lines against a plain Python version, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from pagetally.llm import repeated_lines, tables

BLANKS = " \t\n\x0b\x0c\r"
NOTICE = "This site uses cookies to keep you signed in and happy."


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(rows: list[tuple], chars: int, documents: int) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= chars:
                holders[key(line)].add(doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(holders[key(x)]) < documents or doc_id == max(holders[key(x)], key=lambda i: (i is not None, i or 0))]
        found.append((doc_id, len(lines), len(lines) - len(stays), "\n".join(stays)))
    return sorted(found, key=repr)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_lines_stay_in_the_last_document(spark):
    own = "A line that only document {} holds, long enough to be looked at."
    rows = [(i, f"{own.format(i)}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\n\nMenu\n{own.format(i)}") for i in range(8)]
    # Its copies of the notice all stay; a sharp s is no pair of letters and a dotted I no i.
    rows += [(20, f"{NOTICE}\n{NOTICE}\r\nend"), (21, None), (22, ""), (23, "\n\n"), (24, "Menu"), (None, NOTICE)]
    rows += [(30 + i, "STRAẞE " * 6 + "İ" * (i % 2)) for i in range(8)]
    # The same document twice counts once.
    rows += [(50, "Four documents hold this line, one of them two times over."), (50, "Four documents hold this line, one of them two times over.")]
    rows += [(50 + i, "Four documents hold this line, one of them two times over.") for i in range(1, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = found(repeated_lines.without_repeated_lines(docs))
    assert got == plain(rows, 40, 5)
    assert sum(r[2] for r in got) == 9


def test_short_lines_and_thresholds(spark):
    rows = [(i, "same\nother\nlonger line") for i in range(3)] + [(9, "longer line"), (10, "x" * 100_000 + "\nother")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(repeated_lines.without_repeated_lines(docs, least_chars=5, least_documents=4)) == plain(rows, 5, 4)


def test_a_common_line_is_matched_where_it_lies(spark, monkeypatch):
    # With so few lines, one in three occurrences makes a line common.
    monkeypatch.setattr(tables, "COMMON", 3)
    rows = [(i, f"{NOTICE}\n{'Five of the documents end with this other line.' if i < 5 else i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(repeated_lines.without_repeated_lines(docs)) == plain(rows, 40, 5)


def test_odd_and_empty_tables(spark, odd_documents):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    clashing = odd_documents.withColumns({c: F.lit("x") for c in ("text_hash", "place", "lines", "dropped", "keeper", "high")})
    assert found(repeated_lines.without_repeated_lines(clashing, 5, 2)) == plain(rows, 5, 2)
    assert repeated_lines.without_repeated_lines(odd_documents.limit(0)).collect() == []
