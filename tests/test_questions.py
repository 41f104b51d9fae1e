"""The five questions and their building blocks on small inputs built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagetally.functions import text
from pagetally.operators import aggregates, filters, ranking
from pagetally.plans import questions, reports
from pagetally.schema import RECORD_SCHEMA
from pagetally.sources import logs
from test_parsing import EDGE_LINES, lines_df


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture()
def edge(spark):
    return logs.load_records(lines_df(spark, EDGE_LINES)).drop("file_name")


@pytest.fixture()
def empty(spark):
    return records(spark, [])


def test_q1_edge(edge):
    assert tuple(questions.page_size_stats(edge).first()) == pytest.approx((0, 5000000000, 555555622.2222222))


def test_q2_edge(edge):
    assert tuple(questions.image_counts(edge).first()) == (3, 2)


def test_q3_edge(edge):
    got = [tuple(r) for r in questions.top_terms(edge).collect()]
    assert got == [
        ("page", 3),
        ("main", 2),
        ("2016", 1),
        ("cafc3a9", 1),
        ("dateihundpng", 1),
        ("filecatjpg", 1),
        ("logogif", 1),
        ("photojpeg", 1),
        ("quoted", 1),
    ]


def test_q4_edge(edge):
    got = [tuple(r) for r in questions.top_projects(edge).collect()]
    assert got == [("en", 20), ("de", 7), ("en.m", 7), ("ja", 5), ("fr", 4)]


def test_q5_edge(edge):
    got = [tuple(r) for r in questions.top_title_per_project(edge).collect()]
    assert got == [
        ("EN", "logo.gif", 1),
        ("de", "Datei:Hund.png", 4),
        ("en", "File:Cat.JPG", 10),
        ("en.m", "Main_Page", 7),
        ("fr", '"Quoted_page', 2),
        ("ja", "日本語", 5),
    ]


def test_q5_ties_edge(edge):
    got = sorted(tuple(r)[:3] for r in questions.top_titles_with_ties(edge).collect())
    assert got == sorted(
        [
            ("EN", "logo.gif", 1),
            ("de", "Datei:Hund.png", 4),
            ("en", "File:Cat.JPG", 10),
            ("en", "Main_Page", 10),
            ("en.m", "Main_Page", 7),
            ("fr", '"Quoted_page', 2),
            ("fr", "photo.jpeg", 2),
            ("ja", "日本語", 5),
        ]
    )


def test_empty_input(empty):
    assert tuple(questions.page_size_stats(empty).first()) == (0, 0, 0.0)
    assert tuple(questions.image_counts(empty).first()) == (0, 0)
    assert questions.top_terms(empty).count() == 0
    assert questions.top_projects(empty).count() == 0
    assert questions.top_title_per_project(empty).count() == 0
    assert questions.top_titles_with_ties(empty).count() == 0
    stats = aggregates.global_stats(empty).first()
    assert (stats.min_size, stats.max_size, int(stats.sum_size), stats.size_count, stats.avg_size) == (0, 0, 0, 0, 0.0)


def test_nulls_are_skipped(spark):
    df = records(
        spark,
        [
            ("en", "A", None, 5),
            ("en", "B", 2, None),
            ("en", None, 9, 1),
            (None, "C.png", 4, 7),
            ("de", "D", -9223372036854775808, 3),
        ],
    )
    assert [tuple(r) for r in questions.top_title_per_project(df).collect()] == [
        ("de", "D", -9223372036854775808),
        ("en", "B", 2),
    ]
    assert tuple(questions.image_counts(df).first()) == (1, 0)
    assert tuple(questions.page_size_stats(df).first()) == (1, 7, 4.0)
    assert sorted(tuple(r) for r in questions.top_projects(df).collect()) == [
        ("de", -9223372036854775808),
        ("en", 11),
    ]


def test_mean_is_exact_for_huge_sizes(spark):
    big = 9223372036854775807
    df = records(spark, [("en", "A", 1, big), ("en", "B", 1, big), ("en", "C", 1, big)])
    stats = aggregates.global_stats(df).first()
    assert int(stats.sum_size) == 3 * big
    assert stats.avg_size == pytest.approx(float(big))


@pytest.mark.parametrize(
    "title, terms",
    [
        ("Main_Page", ["main", "page"]),
        ("File:Cat.JPG", ["filecatjpg"]),
        ("Caf%C3%A9__2016", ["cafc3a9", "2016"]),
        ("日本語", []),
        ("___", []),
        ("a_a_A", ["a", "a", "a"]),
        ("Kelvin_İstanbul", ["kelvin", "istanbul"]),
        ("Ünïcode_(x)", ["ncode", "x"]),
    ],
)
def test_title_terms(spark, title, terms):
    df = spark.createDataFrame([(title,)], "page_title string")
    assert df.select(text.title_terms("page_title")).first()[0] == terms


def test_lower_split_strip(spark):
    df = spark.createDataFrame([("A__B",), ("_",), ("",), ("Kİ",), (None,)], "page_title string")
    rows = df.select(
        text.lower_title("page_title"), text.split_title("page_title"), text.strip_non_alnum("page_title")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("a__b", ["A", "", "B"], "ab"),
        ("_", ["", ""], ""),
        ("", [""], ""),
        ("ki̇", ["Kİ"], "ki"),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    "title, image",
    [
        ("a.jpg", True), ("A.JPG", True), ("x.Png", True), ("y.gIf", True), (".png", True),
        ("a.jpeg", False), ("a.svg", False), ("a.jpg_x", False), ("a.jpg.txt", False),
        ("ajpg", False), ("png", False), ("a.jpg\n", False),
    ],
)
def test_image_suffix_filter_and_regex_agree(spark, title, image):
    df = records(spark, [("en", title, 1, 1)])
    assert filters.filter_image_suffix(df).count() == int(image)
    assert filters.filter_title_regex(df).count() == int(image)


def test_other_projects_exact(spark):
    df = records(spark, [(c, "t", 1, 1) for c in ["en", "EN", "En", "en ", "en.m", None]])
    assert sorted(r.project_code for r in filters.filter_other_projects(df).collect()) == sorted(
        ["EN", "En", "en ", "en.m"]
    )
    assert tuple(aggregates.conditional_count(df).first()) == (6, 4)


def test_results_do_not_depend_on_partitioning(spark, edge):
    shuffled_a = edge.repartition(1)
    shuffled_b = edge.repartition(7, F.rand(3))
    for q in (questions.top_terms, questions.top_projects, questions.top_title_per_project):
        assert q(shuffled_a).collect() == q(shuffled_b).collect()


def test_term_counts_add_up(edge):
    exploded = aggregates.explode_terms(edge).count()
    total = aggregates.term_counts(edge).agg(F.sum("count")).first()[0]
    assert exploded == total


def test_rank_in_project(spark):
    df = records(
        spark,
        [("a", "x", 5, 1), ("a", "y", 5, 1), ("a", "z", 3, 1), ("a", "w", None, 1), ("a", "v", None, 1),
         (None, "n", 1, 1), (None, "m", 2, 1), ("b", "q", 1, 1)],
    )
    got = sorted((r.project_code or "", r.page_title, r.hits_rank) for r in ranking.rank_in_project(df).collect())
    assert got == sorted(
        [("a", "x", 1), ("a", "y", 1), ("a", "z", 3), ("a", "w", 4), ("a", "v", 4),
         ("", "n", 2), ("", "m", 1), ("b", "q", 1)]
    )


def test_first_per_group_nulls_last(spark):
    df = records(
        spark,
        [("a", None, 5, 1), ("a", "b", 5, None), ("a", "b", 5, 2), ("a", "c", None, 0), (None, "z", 9, 9)],
    )
    assert [tuple(r) for r in ranking.first_per_group(df).collect()] == [("a", "b", 5, 2)]


def test_top_k_order_and_rank(spark):
    df = records(spark, [("b", "t", 3, 1), ("a", "t", 3, 1), (None, "t", 3, 1), ("a", "s", 9, 1), ("a", "t", None, 5)])
    got = [tuple(r) for r in ranking.top_k(df, k=3).collect()]
    assert got == [(1, "a", "s", 9, 1), (2, None, "t", 3, 1), (3, "a", "t", 3, 1)]


def test_sort_by_project_order(spark):
    df = records(spark, [("b", "t", 1, 1), ("a", "t", None, 1), ("a", "u", 7, 1), (None, "v", 2, 1), ("a", "w", 7, 1)])
    got = [(r.project_code, r.page_hits) for r in ranking.sort_by_project(df).collect()]
    assert got == [(None, 2), ("a", 7), ("a", 7), ("a", None), ("b", 1)]


def test_top_k_titles_per_project(spark):
    df = records(spark, [("a", "x", 5, 1), ("a", "x", 5, 1), ("a", "b", 1, 1), ("a", "c", 1, 1), ("b", "z", 1, 1)])
    got = [tuple(r) for r in questions.top_k_titles_per_project(df, k=3).orderBy("project_code", "rank").collect()]
    assert got == [("a", 1, "x", 5), ("a", 2, "x", 5), ("a", 3, "b", 1), ("b", 1, "z", 1)]


def test_top_terms_per_project(spark):
    df = records(spark, [("a", "x_y_x", 1, 1), ("a", "y", 1, 1), ("b", "q", 1, 1), (None, "n", 1, 1)])
    got = [tuple(r) for r in questions.top_terms_per_project(df).orderBy("project_code", "rank").collect()]
    assert got == [("a", 1, "x", 2), ("a", 2, "y", 2), ("b", 1, "q", 1)]


def test_answers_json(edge):
    answers = {r.query: json.loads(r.result_json) for r in reports.answer_questions(edge).collect()}
    assert answers["Q1_page_size"] == {"min_size": 0, "max_size": 5000000000, "avg_size": pytest.approx(555555622.2222222)}
    assert answers["Q2_images"] == {"image_title_count": 3, "non_english_image_count": 2}
    assert answers["Q3_terms"][:2] == [{"term": "page", "count": 3}, {"term": "main", "count": 2}]
    assert [p["project_code"] for p in answers["Q4_projects"]] == ["en", "de", "en.m", "ja", "fr"]
    assert [p["project_code"] for p in answers["Q5_top_title"]] == ["EN", "de", "en", "en.m", "fr", "ja"]


def test_answers_json_on_empty(empty):
    answers = {r.query: json.loads(r.result_json) for r in reports.answer_questions(empty).collect()}
    assert answers == {
        "Q1_page_size": {"min_size": 0, "max_size": 0, "avg_size": 0.0},
        "Q2_images": {"image_title_count": 0, "non_english_image_count": 0},
        "Q3_terms": [],
        "Q4_projects": [],
        "Q5_top_title": [],
    }


def test_answers_per_group_match_separate_runs(spark):
    df = logs.load_records(
        lines_df(spark, EDGE_LINES[:5], "f1").unionByName(lines_df(spark, EDGE_LINES[5:], "f2"))
    )
    groups = spark.createDataFrame([("f1",), ("f2",), ("f3",)], "file_name string")
    per = {(r.file_name, r.query): json.loads(r.result_json)
           for r in reports.answer_questions_per_group(df, groups).collect()}
    assert len(per) == 15
    for name in ("f1", "f2"):
        alone = {r.query: json.loads(r.result_json)
                 for r in reports.answer_questions(df.where(F.col("file_name") == name)).collect()}
        for query, value in alone.items():
            assert per[(name, query)] == value
    assert per[("f3", "Q1_page_size")] == {"min_size": 0, "max_size": 0, "avg_size": 0.0}
    assert per[("f3", "Q3_terms")] == []


def test_question_plans_stay_in_the_jvm(edge):
    for q in (questions.page_size_stats, questions.image_counts, questions.top_terms,
              questions.top_projects, questions.top_title_per_project):
        plan = q(edge)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_top_k_uses_ordered_limit(edge):
    for q in (questions.top_terms, questions.top_projects):
        plan = q(edge)._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_shuffle(spark, edge):
    plan = questions.top_k_titles_per_project(edge)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hourly_trend_adds_up_dumps_of_the_same_hour(spark):
    from datetime import datetime, timezone

    from pagetally.plans import hourly

    loaded = spark.createDataFrame(
        [("a", "en", "A", 5, 1), ("b", "en", "B", 7, 1), ("c", "en", "C", 4, 1), ("c", "de", "D", 1, 1)],
        "file_name string, project_code string, page_title string, page_hits long, page_size long",
    )
    hour = datetime(2016, 1, 1, 0, tzinfo=timezone.utc)
    dumps = spark.createDataFrame(
        [("a", hour), ("b", hour), ("c", hour.replace(hour=1))], "file_name string, hour_start timestamp"
    )
    got = sorted(
        (r.project_code, r.file_name, r.total_hits, r.previous_hits, r.change)
        for r in hourly.hourly_trend(loaded, dumps).collect()
    )
    assert got == [
        ("de", "c", 1, 0, 1),
        ("en", "a", 5, 0, 5),
        ("en", "b", 7, 0, 7),
        ("en", "c", 4, 12, -8),
    ]


def test_hourly_trend_fills_missing_hours_with_zero(spark):
    from datetime import datetime, timezone

    from pagetally.plans import hourly

    loaded = spark.createDataFrame(
        [("h0", "en", "A", 5, 1), ("h1", "en", "B", 7, 1), ("h1", "en", "C", 1, 1), ("h3", "en", "D", 2, 1),
         ("h1", "de", "E", 4, 1)],
        "file_name string, project_code string, page_title string, page_hits long, page_size long",
    )
    dumps = spark.createDataFrame(
        [(f"h{i}", datetime(2016, 1, 1, i, tzinfo=timezone.utc)) for i in range(4)],
        "file_name string, hour_start timestamp",
    )
    got = sorted(
        (r.project_code, r.file_name, r.total_hits, r.previous_hits, r.change)
        for r in hourly.hourly_trend(loaded, dumps).collect()
    )
    assert got == [
        ("de", "h1", 4, 0, 4),
        ("en", "h0", 5, 0, 5),
        ("en", "h1", 8, 5, 3),
        ("en", "h3", 2, 0, 2),
    ]


def test_edition_hits(spark):
    df = records(spark, [("en", "a", 1, 1), ("en.m", "b", 2, 1), ("en.m.d", "c", 3, 1), ("EN", "d", 4, 1),
                         ("media.m", "e", 5, 1), (None, "f", 6, 1), ("de", "g", None, 1)])
    got = sorted(tuple(r) for r in aggregates.edition_hits(df).collect())
    assert got == [("EN", 4, 1), ("en", 6, 3), ("media", 5, 1)]
