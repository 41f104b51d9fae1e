"""The five questions as Spark SQL text over a named table of page records.

``{table}`` is replaced by the name the records were registered under. The
term step of Q3 is a named subquery (a common table expression); Q5 keeps one
row per project with a ranking window filtered to the first row, which Spark
limits per map task before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pagetally.plans.reports import answers_from_parts

PAGE_SIZE_SQL = """
SELECT CAST(COALESCE(MIN(page_size), 0) AS BIGINT) AS min_size,
       CAST(COALESCE(MAX(page_size), 0) AS BIGINT) AS max_size,
       COALESCE(try_divide(CAST(SUM(CAST(page_size AS DECIMAL(38, 0))) AS DOUBLE),
                           COUNT(page_size)), 0.0) AS avg_size
FROM {table}
"""

IMAGE_COUNTS_SQL = """
SELECT COUNT(*) AS image_title_count,
       COUNT_IF(project_code IS NOT NULL AND project_code <> 'en') AS non_english_image_count
FROM {table}
WHERE page_title RLIKE '(?i)[.](jpg|png|gif)\\\\z'
"""

TOP_TERMS_SQL = """
WITH words AS (
  SELECT explode(array_remove(
           split(array_join(regexp_extract_all(lower(page_title), '[a-z0-9_]+', 0), ''), '_', -1),
           '')) AS term
  FROM {table}
)
SELECT term, COUNT(*) AS count
FROM words
GROUP BY term
ORDER BY count DESC, term ASC
LIMIT 10
"""

TOP_PROJECTS_SQL = """
SELECT project_code, SUM(page_hits) AS total_hits
FROM {table}
WHERE project_code IS NOT NULL AND page_hits IS NOT NULL
GROUP BY project_code
ORDER BY total_hits DESC, project_code ASC
LIMIT 5
"""

TOP_TITLE_SQL = """
SELECT project_code, page_title, page_hits
FROM (
  SELECT project_code, page_title, page_hits,
         row_number() OVER (PARTITION BY project_code
                            ORDER BY page_hits DESC, page_title ASC) AS position
  FROM {table}
  WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL
)
WHERE position = 1
ORDER BY project_code
"""


@contextmanager
def registered(records: DataFrame) -> Iterator[str]:
    """The name under which SQL text finds ``records`` while the block runs.

    The name is a new one, so concurrent jobs in one session do not replace each
    other's tables. Statements prepared in the block can be run after it.
    """
    name = f"pageviews_{uuid.uuid4().hex[:12]}"
    records.createTempView(name)
    try:
        yield name
    finally:
        records.sparkSession.catalog.dropTempView(name)


def run(spark: SparkSession, sql: str, table: str) -> DataFrame:
    return spark.sql(sql.format(table=table))


def top_terms_sql(spark: SparkSession, table: str) -> DataFrame:
    """Q3 in SQL form over a registered table: term, count."""
    return run(spark, TOP_TERMS_SQL, table)


def answer_questions_sql(spark: SparkSession, table: str) -> DataFrame:
    """The five questions answered by SQL text, as (query, result_json) rows."""
    return answers_from_parts(
        run(spark, PAGE_SIZE_SQL, table),
        run(spark, IMAGE_COUNTS_SQL, table),
        run(spark, TOP_TERMS_SQL, table),
        run(spark, TOP_PROJECTS_SQL, table),
        run(spark, TOP_TITLE_SQL, table),
    )
