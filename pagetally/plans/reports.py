"""The results table: the five questions answered together, one row each.

Each answer is packed as JSON text in ``result_json``: Q1 and Q2 as an object,
Q3-Q5 as an array of objects in the question's row order. Arrays are built with
``sort_array`` over a sort key carried inside each element, so their order never
depends on how ``collect_list`` met the rows.

The same plan answers the questions for the whole log or separately for every
hourly dump; per dump the questions become grouped aggregates and per-group
top-k windows, all in one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import is_image_title
from pagetally.operators.aggregates import argmax_per_group, exact_sum, project_hits, safe_mean, term_counts
from pagetally.operators.filters import is_other_project
from pagetally.operators.ranking import rows_tied_at_top, top_k_per_group
from pagetally.plans.questions import TOP_PROJECTS_K, TOP_TERMS_K, top_projects, top_terms
from pagetally.schema import FILE_NAME, HITS, PROJECT, RECORD_COLUMNS, SIZE, TITLE
from pagetally.sources.layout import kept
from pagetally.sources.logs import load_records

# Names and titles of the five questions, in report order.
QUESTIONS = [
    ("Q1_page_size", "Q1: Min, max, and average page size"),
    ("Q2_images", "Q2: Image page titles and non-English count"),
    ("Q3_terms", "Q3: Top 10 terms in page titles"),
    ("Q4_projects", "Q4: Top 5 projects by total page hits"),
    ("Q5_top_title", "Q5: Top page title per project by hits"),
]
TIES_QUESTION = "Q5T_top_titles"


def _stats_columns() -> list[Column]:
    image = F.coalesce(is_image_title(TITLE), F.lit(False))
    return [
        F.min(SIZE).alias("_min"),
        F.max(SIZE).alias("_max"),
        exact_sum(SIZE).alias("_sum"),
        F.count(SIZE).alias("_n"),
        F.count_if(image).alias("_images"),
        F.count_if(image & is_other_project()).alias("_other_images"),
    ]


def _size_fields() -> list[Column]:
    """Q1 columns over the aggregate columns of ``_stats_columns``."""
    return [
        F.coalesce("_min", F.lit(0)).cast("bigint").alias("min_size"),
        F.coalesce("_max", F.lit(0)).cast("bigint").alias("max_size"),
        safe_mean(F.col("_sum"), F.col("_n")).alias("avg_size"),
    ]


def _image_fields() -> list[Column]:
    """Q2 columns over the aggregate columns of ``_stats_columns``."""
    return [
        F.coalesce("_images", F.lit(0)).cast("bigint").alias("image_title_count"),
        F.coalesce("_other_images", F.lit(0)).cast("bigint").alias("non_english_image_count"),
    ]


def _object_json(df: DataFrame) -> Column:
    """One JSON object of all columns of a one-row answer."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def _sorted_json_array(
    sort_key: Column, fields: list[tuple[str, Column]], present: Column | None = None
) -> Column:
    """Aggregate: a JSON array of objects with ``fields``, ordered by ``sort_key``.

    Rows where ``present`` is false add nothing; that is how a left join marks a
    group without any element, which then gets an empty array.
    """
    element = F.struct(sort_key.alias("_k"), *[c.alias(n) for n, c in fields])
    if present is not None:
        element = F.when(present, element)
    ordered = F.sort_array(F.collect_list(element))
    names = [n for n, _ in fields]
    return F.to_json(F.transform(ordered, lambda e: F.struct(*[e[n].alias(n) for n in names])))


def _terms_array(present: Column | None = None) -> Column:
    return _sorted_json_array(
        F.struct(F.bitwise_not("count"), F.col("term")),
        [("term", F.col("term")), ("count", F.col("count"))],
        present,
    )


def _projects_array(present: Column | None = None) -> Column:
    return _sorted_json_array(
        F.struct(F.bitwise_not("total_hits"), F.col(PROJECT)),
        [(PROJECT, F.col(PROJECT)), ("total_hits", F.col("total_hits"))],
        present,
    )


def _top_titles_array(present: Column | None = None) -> Column:
    return _sorted_json_array(
        F.col(PROJECT),
        [(PROJECT, F.col(PROJECT)), (TITLE, F.col(TITLE)), (HITS, F.col(HITS))],
        present,
    )


def _ties_array() -> Column:
    return _sorted_json_array(
        F.struct(F.col(PROJECT), F.col(TITLE), F.col(SIZE)),
        [(PROJECT, F.col(PROJECT)), (TITLE, F.col(TITLE)), (HITS, F.col(HITS)), (SIZE, F.col(SIZE))],
    )


def _row(df: DataFrame, query: str, json: Column, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.lit(query).alias("query"), json.alias("result_json"))


def answers_from_parts(
    sizes: DataFrame, images: DataFrame, terms: DataFrame, projects: DataFrame, best: DataFrame
) -> DataFrame:
    """Five result rows from the computed answers of the five questions.

    ``sizes`` and ``images`` are the one-row answers of Q1 and Q2; ``terms``
    and ``projects`` the top-k rows of Q3 and Q4; ``best`` one row per project.
    """
    return (
        _row(sizes, "Q1_page_size", _object_json(sizes), [])
        .unionByName(_row(images, "Q2_images", _object_json(images), []))
        .unionByName(_list_rows(terms, projects, best))
    )


def _size_and_image_rows(stats: DataFrame, keep: list[str]) -> DataFrame:
    """The answers of Q1 and Q2 from each row of ``stats``, read once."""
    both = [("Q1_page_size", _size_fields()), ("Q2_images", _image_fields())]
    rows = [F.struct(F.lit(name).alias("query"), F.to_json(F.struct(*fields)).alias("result_json")) for name, fields in both]
    return stats.select(*keep, F.inline(F.array(*rows)))


def _list_rows(terms: DataFrame, projects: DataFrame, best: DataFrame) -> DataFrame:
    return (
        _row(terms.agg(_terms_array().alias("j")), "Q3_terms", F.col("j"), [])
        .unionByName(_row(projects.agg(_projects_array().alias("j")), "Q4_projects", F.col("j"), []))
        .unionByName(_row(best.agg(_top_titles_array().alias("j")), "Q5_top_title", F.col("j"), []))
    )


def answer_questions(records: DataFrame) -> DataFrame:
    """The five questions over all ``records`` as rows of (query, result_json).

    Q1 and Q2 come from the one row of one aggregate.
    """
    return _size_and_image_rows(records.agg(*_stats_columns()), []).unionByName(
        _list_rows(top_terms(records), top_projects(records), argmax_per_group(records))
    )


def answer_questions_with_ties(records: DataFrame) -> DataFrame:
    """The five questions plus every row tied at the top of its project (Q5T)."""
    ties = rows_tied_at_top(records).agg(_ties_array().alias("j"))
    return answer_questions(records).unionByName(_row(ties, TIES_QUESTION, F.col("j"), []))


def with_titles(answers: DataFrame) -> DataFrame:
    """Adds the human-readable title of each question after its name."""
    title = F.lit(None).cast("string")
    for query, text in QUESTIONS:
        title = F.when(F.col("query") == query, F.lit(text)).otherwise(title)
    cols = [c for c in answers.columns if c not in ("query", "result_json")]
    return answers.select(*cols, "query", title.alias("title"), "result_json")


def answer_questions_per_group(records: DataFrame, groups: DataFrame, key: str = FILE_NAME) -> DataFrame:
    """The five questions answered separately within every row of ``groups``.

    ``groups`` lists the groups (e.g. all hourly dumps) by ``key``; a group
    without records gets Q1 {0, 0, 0.0}, Q2 {0, 0} and empty arrays. Every
    step is a grouped aggregate or a per-group top-k, so a hot group is reduced
    on the map side like any other.
    """
    stats = records.groupBy(key).agg(*_stats_columns())
    terms = top_k_per_group(
        term_counts(records, by=[key]), [key], [F.desc("count"), F.asc("term")], TOP_TERMS_K
    )
    projects = top_k_per_group(
        project_hits(records, by=[key]), [key], [F.desc("total_hits"), F.asc(PROJECT)], TOP_PROJECTS_K
    )
    best = argmax_per_group(records, by=[key])

    keys = groups.select(key).distinct()
    q1 = keys.join(stats, key, "left")

    def array_row(part: DataFrame, query: str, build, marker: str) -> DataFrame:
        joined = keys.join(part, key, "left").groupBy(key)
        arrays = joined.agg(build(F.col(marker).isNotNull()).alias("j"))
        return _row(arrays, query, F.col("j"), [key])

    return (
        _size_and_image_rows(q1, [key])
        .unionByName(array_row(terms, "Q3_terms", _terms_array, "term"))
        .unionByName(array_row(projects, "Q4_projects", _projects_array, PROJECT))
        .unionByName(array_row(best, "Q5_top_title", _top_titles_array, PROJECT))
    )


def write_results_table(results: DataFrame, path: str) -> DataFrame:
    """Write a results table split by ``query`` and return it read back."""
    results.write.mode("errorifexists").partitionBy("query").parquet(path)
    spark = results.sparkSession
    back = spark.read.schema(results.schema).parquet(path)
    return back.select(*results.columns)


def main_report(lines: DataFrame, output_path: str | None = None) -> DataFrame:
    """The main job: raw log lines in, the five answers with titles out.

    Lines are parsed once; the valid records are kept materialised while the
    five questions read them and released afterwards. With ``output_path`` the
    results table is written there and returned read back; without it the
    write is skipped and the answers are returned from a checkpoint in the
    shared checkpoint folder, so they outlive the released records.
    """
    with kept(load_records(lines).select(*RECORD_COLUMNS)) as records:
        answers = with_titles(answer_questions(records))
        if output_path:
            return write_results_table(answers, output_path)
        return answers.checkpoint(eager=True)
