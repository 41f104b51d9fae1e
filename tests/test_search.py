"""Titles suggested for what readers type. All titles and requests are made up for the tests."""

from __future__ import annotations

import random

from helpers import rows_of

from pagetally.plans import pages, search

PAGES = "project_code string, page_title string, page_hits long, page_size long"


def slip(a: str, b: str) -> bool:
    """One character missing, added or replaced, or two neighbours swapped."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] in (b[i + 1 :], b[i:]) or a[i:] == b[i + 1 :] or (a[i : i + 2] == b[i : i + 2][::-1] and len(a[i : i + 2]) == 2 and a[i + 2 :] == b[i + 2 :])


def test_corrections_equal_a_comparison_with_every_page(spark):
    draw = random.Random(3)
    titles = ["".join(draw.choices("abÄ日𝟙", k=draw.randrange(0, 6))) for _ in range(150)] + ["Long_title_" * 300]
    records = [(draw.choice(["en", "de"]), t, draw.randrange(5), 1) for t in titles] + [("en", None, 1, 1), (None, "ab", 1, 1), ("en", "abab", None, 1)]
    typed = {(p, "".join(draw.choices("abÄ日𝟙", k=draw.randrange(0, 6)))) for p in ["en", "de"] for _ in range(80)}
    typed |= {(records[150][0], "Long_title_" * 200 + "Logn_title_" + "Long_title_" * 99), ("en", "nothing like it")}
    totals: dict[tuple, int] = {}
    for project, title, hits, _ in records:
        if None not in (project, title, hits):
            totals[project, title] = totals.get((project, title), 0) + hits
    want = []
    for project, text in typed - totals.keys():
        near = sorted((-hits, title) for (p, title), hits in totals.items() if p == project and slip(text, title))
        if near:
            want.append((project, text, near[0][1], -near[0][0], len(near)))
    requests = spark.createDataFrame([*typed, *typed, ("en", None)], "project_code string, typed_title string")
    got = rows_of(search.title_corrections(requests, spark.createDataFrame(records, PAGES)))
    assert sorted(got) == sorted(want) and len(got) > 50


def test_slips_in_titles_of_any_length_share_one_of_few_keys(spark):
    draw = random.Random(5)
    pairs = []
    for length in [*range(1, 9), *range(60, 70), 95, 96, 127, 128, 129, 1000, 3999]:
        text = "".join(draw.choices("abcdefgh", k=length))
        for i in {0, 1, length // 3, length // 2, length - 2, length - 1} & set(range(length)):
            pairs += [(text, text[:i] + text[i + 1 :]), (text, text[:i] + "x" + text[i:]), (text, text[:i] + "x" + text[i + 1 :]), (text, text[:i] + text[i : i + 2][::-1] + text[i + 2 :])]
        pairs.append((text, text + "x"))
    keys = spark.createDataFrame(pairs, "a string, b string").select(search.slip_keys("a").alias("x"), search.slip_keys("b").alias("y"))
    assert keys.where("not arrays_overlap(x, y)").count() == 0
    assert keys.where("size(x) > 140 or size(y) > 140").count() == 0


def test_suggestions_share_prefixes_across_case(spark):
    records = [("en", "Apple", 5, 1), ("en", "apple", 4, 1), ("en", "APPLE", 5, 1), ("en", "Apple", 1, 1), ("en", "Äpfel", 9, 1), ("en", "", 9, 1), ("en", None, 9, 1)]
    got = rows_of(search.title_suggestions(spark.createDataFrame(records, PAGES), k=2, longest=3))
    english = [("Apple", 6), ("APPLE", 5)]
    want = [("en", "app"[:n], i + 1, title, hits) for n in (1, 2, 3) for i, (title, hits) in enumerate(english)]
    assert sorted(got) == sorted(want + [("en", "Äpf"[:n], 1, "Äpfel", 9) for n in (1, 2, 3)])


def test_cache_plan_stops_when_the_share_is_reached(spark):
    records = [("en", "A", 50, 1), ("de", "B", 20, 1), ("en", "C", 10, 1), ("en", "B", 10, 1), ("fr", "D", 10, 1), ("fr", "Gone", -5, 1), ("fr", "Zero", 0, 1)]
    frame = spark.createDataFrame(records, PAGES)
    plan = rows_of(pages.cache_plan(frame).orderBy("rank"))
    assert plan == [(1, "en", "A", 50, 50), (2, "de", "B", 20, 70), (3, "en", "B", 10, 80)]
    assert pages.cache_plan(frame, percent=100).count() == 5 and pages.cache_plan(frame.limit(0)).count() == 0


def test_related_terms_count_titles_once(spark):
    titles = ["New_York", "New_York", "new_york_City", "York_Minster", "New_New_Jersey", "Jersey", "Old_Town", "___", "", None]
    frame = spark.createDataFrame([(p, t, 1, 1) for t in titles for p in ("en", "de")], PAGES)
    assert sorted(rows_of(search.related_terms(frame))) == [("new", 1, "york", 2, 0.5), ("york", 1, "new", 2, 0.5)]
    once = rows_of(search.related_terms(frame, k=1, least=1))
    assert ("jersey", 1, "new", 1, 0.25) in once and ("old", 1, "town", 1, 1.0) in once and len(once) == 7
    assert search.related_terms(frame.limit(0)).count() == 0


def test_related_terms_of_a_very_long_title(spark):
    frame = spark.createDataFrame([("en", "_".join(f"w{i}" for i in range(600)) + end, 1, 1) for end in ("", "_x")], PAGES)
    got = search.related_terms(frame, k=2)
    assert got.count() == 1200 and got.where("likeness <> 1").count() == 0
