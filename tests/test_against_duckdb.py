"""Every job that has a DuckDB statement returns the same bag of rows."""

from __future__ import annotations

import pytest

from helpers import as_bag, duckdb_rows, rows_of
from pagetally import jobs

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), name)
    for name in dir(jobs)
    if name.endswith("_SQL") and not name.startswith(("DUCKDB", "_"))
)


@pytest.mark.parametrize("job_name, sql_name", PAIRS)
def test_job_matches_duckdb(spark, small_dir, job_name, sql_name):
    job = getattr(jobs, job_name)
    got = rows_of(job(spark, small_dir))
    expected = duckdb_rows(small_dir, getattr(jobs, sql_name))
    assert as_bag(got) == as_bag(expected)


def test_ordered_results_match_duckdb_order(spark, small_dir):
    for job, sql in [
        (jobs.top_terms, jobs.TOP_TERMS_SQL),
        (jobs.top_projects, jobs.TOP_PROJECTS_SQL),
        (jobs.top_title_per_project, jobs.TOP_TITLE_PER_PROJECT_SQL),
        (jobs.top_k, jobs.TOP_K_SQL),
    ]:
        got = [tuple(r) for r in job(spark, small_dir).collect()]
        assert got == [tuple(r) for r in duckdb_rows(small_dir, sql)]


def test_sort_by_project_is_ordered(spark, small_dir):
    rows = jobs.sort_by_project(spark, small_dir).collect()
    keys = [((r.project_code is not None, r.project_code or ""), (r.page_hits is None, -(r.page_hits or 0))) for r in rows]
    assert keys == sorted(keys)
