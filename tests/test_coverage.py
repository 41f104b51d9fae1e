"""Viewing spells, shared titles and totals at every level. All records are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from helpers import as_bag, rows_of

from pagetally.plans import coverage
from pagetally.schema import LOADED_SCHEMA


def dumps(spark, hours):
    return spark.createDataFrame([(f"h{h}", datetime(2016, 1, 1 + h // 24, h % 24)) for h in hours], "file_name string, hour_start timestamp")


def records(spark, rows):
    return spark.createDataFrame(rows, LOADED_SCHEMA)


def test_spells_go_on_over_hours_without_a_log(spark):
    seen = {"A": [1, 2, 4, 23, 24], "B": [2, 23], "C": [5]}
    rows = [(f"h{h}", "en", title, 3, 0) for title, hours in seen.items() for h in hours]
    # Twice in an hour, no hits, hits that cancel out, another project, and a dump that is not listed.
    rows += [("h1", "en", "A", 4, 0), ("h5", "en", "A", 0, 0), ("h4", "en", "B", 5, 0), ("h4", "en", "B", -5, 0), ("h2", "de", "A", 1, 0), ("lost", "en", "B", 9, 0)]
    at = lambda h: datetime(2016, 1, 1 + h // 24, h % 24)
    # Logged hours are 1, 2, 4, 5, 23 and 24.
    want = [("en", "A", 1, 4, 3, 13), ("en", "A", 23, 24, 2, 6), ("en", "B", 2, 2, 1, 3), ("en", "B", 23, 23, 1, 3), ("en", "C", 5, 5, 1, 3), ("de", "A", 2, 2, 1, 1)]
    got = coverage.viewing_spells(records(spark, rows), dumps(spark, range(30)))
    assert as_bag(rows_of(got)) == as_bag([(p, t, at(a), at(b), n, Decimal(hits)) for p, t, a, b, n, hits in want])
    assert coverage.viewing_spells(records(spark, []), dumps(spark, range(3))).count() == 0


def test_titles_shared_with_the_home_project(spark):
    rows = [("h1", "en", "A"), ("h2", "en", "A"), ("h2", "en", "B"), ("h1", "de", "B"), ("h2", "de", "B"), ("h2", "de", "C"), ("h3", "fr", "D"), ("h3", None, "A")]
    sets = coverage.title_sets(records(spark, [(*row, 1, 1) for row in rows]))
    assert as_bag(rows_of(coverage.title_overlap(sets))) == as_bag([("de", 2, 1, 1, 1), ("fr", 1, 0, 1, 2)])
    assert as_bag(rows_of(coverage.title_overlap(sets.where("file_name = 'h1'")))) == as_bag([("de", 1, 0, 1, 1)])
    assert as_bag(rows_of(coverage.title_overlap(sets, "ja"))) == as_bag([("de", 2, 0, 2, 0), ("en", 2, 0, 2, 0), ("fr", 1, 0, 1, 0)])
    assert coverage.title_overlap(sets.limit(0)).count() == 0


def test_overlap_of_large_projects_is_nearly_right(spark):
    titles = spark.range(300_000).selectExpr("'h1' as file_name", "explode(filter(array(if(id < 200000, 'en', null), if(id >= 100000, 'de', null)), x -> x is not null)) as project_code", "concat('T', id) as page_title")
    (row,) = coverage.title_overlap(coverage.title_sets(titles)).collect()
    assert abs(row.titles - 200_000) < 10_000
    assert all(abs(n - 100_000) < 10_000 for n in (row.shared_titles, row.own_titles, row.missing_titles))


def test_every_level_adds_up(spark):
    rows = [("h1", "en", "File:A", 5, 0), ("h2", "en.m", "A", 2, 0), ("h25", "en", "A", 1, 0), ("lost", "de", "A", 9, 0)]
    got = rows_of(coverage.hits_by_level(records(spark, rows), dumps(spark, range(30))))
    first, second = date(2016, 1, 1), date(2016, 1, 2)
    assert {r[:3]: r[4:] for r in got if r[3] == 0} == {(first, "en", "File"): (1, 5), (first, "en", "main"): (1, 2), (second, "en", "main"): (1, 1), (None, "de", "main"): (1, 9)}
    # The day of a dump that is not listed is null, which is not the total of all days.
    assert {r[0]: r[4:] for r in got if r[3] == 3} == {first: (2, 7), second: (1, 1), None: (1, 9)}
    assert {r[1]: r[4:] for r in got if r[3] == 5} == {"en": (3, 8), "de": (1, 9)}
    assert [r for r in got if r[3] == 7] == [(None, None, None, 7, 4, 17)]
    assert len(got) == 4 + 3 + 4 + 3 + 3 + 2 + 2 + 1
    assert coverage.hits_by_level(records(spark, []), dumps(spark, [1])).count() == 0
