"""Ready-to-run jobs over a data folder.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``pageviews.parquet``, ``pagecount_lines.parquet``, ``dump_files.parquet``)
and returns a DataFrame. Jobs that must write something write it below the
shared folder named by ``spark.checkpoint.dir`` (see ``pagetally.session``)
and return what they wrote, read back.

Next to most jobs is a DuckDB statement over the same tables that states what
the job returns; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions import text
from pagetally.operators import aggregates, filters, ranking, setops, sketches
from pagetally.plans import coverage, hourly, inspection, pages, periods, questions, repairs, reports, search, sql_forms, trends
from pagetally.schema import HITS, LOADED_COLUMNS, PROJECT, TITLE
from pagetally.session import fresh_path, shared_root
from pagetally.sources import layout, logs
from pagetally.sources.tables import read_dump_files, read_log_lines, read_pageviews

# ---------------------------------------------------------------- DuckDB pieces
# Field split of a log line (RE2 syntax) and the integer guard, as in
# pagetally.functions.text.
DUCKDB_WHITESPACE = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
DUCKDB_FIELD = f"[^{DUCKDB_WHITESPACE}]+"
DUCKDB_INTEGER = r"[+-]?[0-9]+(_[0-9]+)*"


def _duckdb_int(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '{DUCKDB_INTEGER}') "
        f"THEN TRY_CAST(replace({field}, '_', '') AS BIGINT) END"
    )


def _duckdb_count(field: str) -> str:
    """The same for counts of page records, which take the decimal digits of any script."""
    digits, plain = text.foreign_digits()
    # Only fields with other characters than ASCII need the long translation.
    ascii_digits = f"CASE WHEN strlen({field}) = length({field}) THEN {field} ELSE translate({field}, '{digits}', '{plain}') END"
    return _duckdb_int(f"({ascii_digits})")


DUCKDB_PARSED_LINES = f"""
parsed AS (
  SELECT file_name, value, x[1] AS project_code, x[2] AS page_title,
         {_duckdb_count('x[3]')} AS page_hits, {_duckdb_count('x[4]')} AS page_size,
         len(x) AS n_fields, x[3] AS hits_text, {_duckdb_int('x[3]')} AS hits_value
  FROM (SELECT file_name, value, regexp_extract_all(value, '{DUCKDB_FIELD}') AS x
        FROM pagecount_lines)
),
records AS (
  SELECT file_name, project_code, page_title, page_hits, page_size FROM parsed
  WHERE project_code IS NOT NULL AND page_title IS NOT NULL
    AND page_hits IS NOT NULL AND page_size IS NOT NULL
)"""

DUCKDB_TERMS = (
    "unnest(list_filter(string_split(regexp_replace(lower(page_title), '[^a-z0-9_]+', '', 'g'), '_'),"
    " lambda t: t <> ''))"
)
DUCKDB_IMAGE = "regexp_matches(page_title, '(?i)[.](jpg|png|gif)$')"


def _pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pageviews(spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_records(read_log_lines(spark, data_dir))


# ------------------------------------------------------------ page statistics
def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, exact sum, count and mean of page_size over pageviews."""
    return aggregates.global_stats(_pageviews(spark, data_dir))


GLOBAL_STATS_SQL = """
SELECT CAST(COALESCE(MIN(page_size), 0) AS BIGINT) AS min_size,
       CAST(COALESCE(MAX(page_size), 0) AS BIGINT) AS max_size,
       CAST(COALESCE(SUM(CAST(page_size AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_size,
       COUNT(page_size) AS size_count,
       COALESCE(CAST(SUM(CAST(page_size AS HUGEINT)) AS DOUBLE) / NULLIF(COUNT(page_size), 0), 0.0)
         AS avg_size
FROM pageviews
"""


def page_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 over pageviews: min_size, max_size, avg_size."""
    return questions.page_size_stats(_pageviews(spark, data_dir))


PAGE_SIZE_STATS_SQL = """
SELECT CAST(COALESCE(MIN(page_size), 0) AS BIGINT) AS min_size,
       CAST(COALESCE(MAX(page_size), 0) AS BIGINT) AS max_size,
       COALESCE(CAST(SUM(CAST(page_size AS HUGEINT)) AS DOUBLE) / NULLIF(COUNT(page_size), 0), 0.0)
         AS avg_size
FROM pageviews
"""


def safe_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean page size per project code, 0.0 where no size is known."""
    return aggregates.mean_size_per_project(_pageviews(spark, data_dir))


SAFE_MEAN_SQL = """
SELECT project_code,
       COALESCE(CAST(SUM(CAST(page_size AS HUGEINT)) AS DOUBLE) / NULLIF(COUNT(page_size), 0), 0.0)
         AS avg_size
FROM pageviews WHERE project_code IS NOT NULL GROUP BY project_code
"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of image-title rows of pageviews."""
    return aggregates.count_rows(filters.filter_image_suffix(_pageviews(spark, data_dir)))


COUNT_ROWS_SQL = f"SELECT COUNT(*) AS row_count FROM pageviews WHERE {DUCKDB_IMAGE}"


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and, in the same pass, the rows outside project en."""
    return aggregates.conditional_count(_pageviews(spark, data_dir))


CONDITIONAL_COUNT_SQL = """
SELECT COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE project_code IS NOT NULL AND project_code <> 'en') AS non_english_count
FROM pageviews
"""


def image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2 over pageviews: image_title_count, non_english_image_count."""
    return questions.image_counts(_pageviews(spark, data_dir))


IMAGE_COUNTS_SQL = f"""
SELECT COUNT(*) AS image_title_count,
       COUNT(*) FILTER (WHERE project_code IS NOT NULL AND project_code <> 'en')
         AS non_english_image_count
FROM pageviews WHERE {DUCKDB_IMAGE}
"""


# ----------------------------------------------------------------- title terms
def lower_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title beside its Unicode lowercase."""
    pv = _pageviews(spark, data_dir)
    return pv.select(TITLE, text.lower_title(TITLE).alias("title_lower"))


# DuckDB lowercases dotted capital I (U+0130) to a plain i; Unicode's full
# mapping, which Spark and this job follow, keeps the combining dot (U+0307).
LOWER_TITLE_SQL = (
    "SELECT page_title, lower(replace(page_title, chr(304), 'i' || chr(775))) AS title_lower FROM pageviews"
)


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title beside its underscore-separated pieces."""
    pv = _pageviews(spark, data_dir)
    return pv.select(TITLE, text.split_title(TITLE).alias("pieces"))


SPLIT_TITLE_SQL = "SELECT page_title, string_split(page_title, '_') AS pieces FROM pageviews"


def strip_non_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title beside its lowercase reduced to a-z and 0-9."""
    pv = _pageviews(spark, data_dir)
    return pv.select(TITLE, text.strip_non_alnum(TITLE).alias("alnum"))


STRIP_NON_ALNUM_SQL = (
    "SELECT page_title, regexp_replace(lower(page_title), '[^a-z0-9]+', '', 'g') AS alnum FROM pageviews"
)


def explode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalised term occurrence: project_code, page_title, term."""
    return aggregates.explode_terms(_pageviews(spark, data_dir))


EXPLODE_TERMS_SQL = f"SELECT project_code, page_title, {DUCKDB_TERMS} AS term FROM pageviews"


def filter_empty_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty normalised title pieces: page_title, term."""
    return filters.filter_empty_terms(_pageviews(spark, data_dir))


FILTER_EMPTY_TERMS_SQL = f"SELECT page_title, {DUCKDB_TERMS} AS term FROM pageviews"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every normalised title term."""
    return aggregates.term_counts(_pageviews(spark, data_dir))


TERM_COUNTS_SQL = f"""
SELECT term, COUNT(*) AS count FROM (SELECT {DUCKDB_TERMS} AS term FROM pageviews) GROUP BY term
"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 over pageviews: the ten most frequent terms."""
    return questions.top_terms(_pageviews(spark, data_dir))


TOP_TERMS_SQL = f"""
SELECT term, COUNT(*) AS count FROM (SELECT {DUCKDB_TERMS} AS term FROM pageviews)
GROUP BY term ORDER BY count DESC, term ASC LIMIT 10
"""


def sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 written as SQL text over pageviews registered as a named table."""
    with sql_forms.registered(_pageviews(spark, data_dir)) as table:
        return sql_forms.top_terms_sql(spark, table)


SQL_TABLE_SQL = TOP_TERMS_SQL


def top_terms_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent terms within each project code."""
    return questions.top_terms_per_project(_pageviews(spark, data_dir))


TOP_TERMS_PER_PROJECT_SQL = f"""
SELECT project_code, CAST(rank AS INTEGER) AS rank, term, count FROM (
  SELECT project_code, term, count,
         row_number() OVER (PARTITION BY project_code ORDER BY count DESC, term ASC) AS rank
  FROM (SELECT project_code, term, COUNT(*) AS count
        FROM (SELECT project_code, {DUCKDB_TERMS} AS term FROM pageviews
              WHERE project_code IS NOT NULL)
        GROUP BY project_code, term))
WHERE rank <= 10
"""


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent terms, counted approximately (error 0.001 N)."""
    terms = filters.filter_empty_terms(_pageviews(spark, data_dir))
    return sketches.approx_top_terms(terms, k=10, error=0.001)


# ------------------------------------------------------------------- projects
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the project_code and page_hits columns of every row."""
    return _pageviews(spark, data_dir).select(PROJECT, HITS)


PROJECT_COLUMNS_SQL = "SELECT project_code, page_hits FROM pageviews"


def project_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits of every project code."""
    return aggregates.project_hits(_pageviews(spark, data_dir))


PROJECT_HITS_SQL = """
SELECT project_code, CAST(SUM(page_hits) AS BIGINT) AS total_hits FROM pageviews
WHERE project_code IS NOT NULL AND page_hits IS NOT NULL GROUP BY project_code
"""


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4 over pageviews: the five projects with the most hits."""
    return questions.top_projects(_pageviews(spark, data_dir))


TOP_PROJECTS_SQL = """
SELECT project_code, CAST(SUM(page_hits) AS BIGINT) AS total_hits FROM pageviews
WHERE project_code IS NOT NULL AND page_hits IS NOT NULL GROUP BY project_code
ORDER BY total_hits DESC, project_code ASC LIMIT 5
"""


def argmax_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, the title of the row with the most hits (ties to the smallest title)."""
    return aggregates.argmax_per_group(_pageviews(spark, data_dir))


ARGMAX_PER_GROUP_SQL = """
SELECT project_code, page_title, page_hits FROM (
  SELECT project_code, page_title, page_hits,
         row_number() OVER (PARTITION BY project_code ORDER BY page_hits DESC, page_title ASC) AS r
  FROM pageviews
  WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL)
WHERE r = 1
"""


def top_title_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q5 over pageviews: per project the row with the most hits, by project_code."""
    return questions.top_title_per_project(_pageviews(spark, data_dir))


TOP_TITLE_PER_PROJECT_SQL = ARGMAX_PER_GROUP_SQL + "ORDER BY project_code\n"


def top_titles_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row tied for the most hits of its project, four columns."""
    return questions.top_titles_with_ties(_pageviews(spark, data_dir))


TOP_TITLES_WITH_TIES_SQL = """
SELECT project_code, page_title, page_hits, page_size FROM (
  SELECT *, max(page_hits) OVER (PARTITION BY project_code) AS m FROM pageviews
  WHERE project_code IS NOT NULL AND page_hits IS NOT NULL)
WHERE page_hits = m
"""


def top_k_titles_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rows with the most hits in each project."""
    return questions.top_k_titles_per_project(_pageviews(spark, data_dir), k=3)


TOP_K_TITLES_PER_PROJECT_SQL = """
SELECT project_code, CAST(rank AS INTEGER) AS rank, page_title, page_hits FROM (
  SELECT project_code, page_title, page_hits,
         row_number() OVER (PARTITION BY project_code ORDER BY page_hits DESC, page_title ASC) AS rank
  FROM pageviews
  WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL)
WHERE rank <= 3
"""


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per project code: most hits, then smallest title, then size."""
    return ranking.first_per_group(_pageviews(spark, data_dir))


FIRST_PER_GROUP_SQL = """
SELECT project_code, page_title, page_hits, page_size FROM (
  SELECT *, row_number() OVER (PARTITION BY project_code
      ORDER BY page_hits DESC NULLS LAST, page_title ASC NULLS LAST, page_size ASC NULLS LAST) AS r
  FROM pageviews WHERE project_code IS NOT NULL)
WHERE r = 1
"""


def rank_in_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its hits rank inside its project (ties share a rank)."""
    return ranking.rank_in_project(_pageviews(spark, data_dir))


RANK_IN_PROJECT_SQL = """
SELECT project_code, page_title, page_hits, page_size,
       CAST(rank() OVER (PARTITION BY project_code ORDER BY page_hits DESC NULLS LAST) AS INTEGER)
         AS hits_rank
FROM pageviews
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the most hits over the whole table, ranked."""
    return ranking.top_k(_pageviews(spark, data_dir), k=20)


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY page_hits DESC, project_code ASC NULLS FIRST,
           page_title ASC NULLS FIRST, page_size ASC NULLS FIRST) AS INTEGER) AS rank,
       project_code, page_title, page_hits, page_size
FROM pageviews WHERE page_hits IS NOT NULL
ORDER BY rank LIMIT 20
"""


def sort_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows by project_code, then hits from most to fewest."""
    return ranking.sort_by_project(_pageviews(spark, data_dir))


SORT_BY_PROJECT_SQL = """
SELECT project_code, page_title, page_hits, page_size FROM pageviews
ORDER BY project_code ASC NULLS FIRST, page_hits DESC NULLS LAST
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of pageviews, to look at."""
    return ranking.preview(_pageviews(spark, data_dir), n=5)


# -------------------------------------------------------------------- filters
def filter_image_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose title ends in .jpg, .png or .gif in any case."""
    return filters.filter_image_suffix(_pageviews(spark, data_dir))


FILTER_IMAGE_SUFFIX_SQL = f"SELECT * FROM pageviews WHERE {DUCKDB_IMAGE}"


def filter_title_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose title matches the case-insensitive image-suffix pattern."""
    return filters.filter_title_regex(_pageviews(spark, data_dir))


FILTER_TITLE_REGEX_SQL = FILTER_IMAGE_SUFFIX_SQL


def filter_other_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every project except en."""
    return filters.filter_other_projects(_pageviews(spark, data_dir))


FILTER_OTHER_PROJECTS_SQL = "SELECT * FROM pageviews WHERE project_code <> 'en'"


# --------------------------------------------------------- writes and layouts
def observed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pageviews and gather size and image metrics during that write."""
    metrics = aggregates.observed_write(_pageviews(spark, data_dir), fresh_path(spark, "observed"))
    schema = (
        "row_count bigint, size_count bigint, min_size bigint, max_size bigint, "
        "sum_size decimal(38,0), image_count bigint"
    )
    names = ["row_count", "size_count", "min_size", "max_size", "sum_size", "image_count"]
    return spark.createDataFrame([tuple(metrics[n] for n in names)], schema)


OBSERVED_METRICS_SQL = f"""
SELECT COUNT(*) AS row_count, COUNT(page_size) AS size_count,
       MIN(page_size) AS min_size, MAX(page_size) AS max_size,
       CAST(COALESCE(SUM(CAST(page_size AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_size,
       COUNT(*) FILTER (WHERE {DUCKDB_IMAGE}) AS image_count
FROM pageviews
"""


def write_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pageviews into one folder per project code and read the layout back."""
    path = fresh_path(spark, "by-project")
    layout.write_by_project(_pageviews(spark, data_dir), path)
    return layout.read_by_project(spark, path)


WRITE_BY_PROJECT_SQL = "SELECT * FROM pageviews"


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1-Q5 over pageviews saved as one table split by query, read back."""
    answers = reports.answer_questions(_pageviews(spark, data_dir))
    return reports.write_results_table(answers, fresh_path(spark, "results"))


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1-Q5 as SQL text over pageviews clustered by project and registered as a table."""
    path = fresh_path(spark, "sql-layout")
    layout.write_clustered_by_project(_pageviews(spark, data_dir), path)
    with sql_forms.registered(layout.read_clustered(spark, path)) as table:
        return sql_forms.answer_questions_sql(spark, table)


# ------------------------------------------------------------------ raw lines
def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as file_name and four typed fields, null where invalid."""
    return logs.parse_records(read_log_lines(spark, data_dir))


PARSE_RECORDS_SQL = f"""
WITH {DUCKDB_PARSED_LINES}
SELECT file_name, project_code, page_title, page_hits, page_size FROM parsed
"""


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the lines that parse into four valid fields."""
    return logs.drop_malformed(logs.parse_records(read_log_lines(spark, data_dir)))


DROP_MALFORMED_SQL = f"WITH {DUCKDB_PARSED_LINES}\nSELECT * FROM records"


def load_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the raw log written as a table, read back."""
    path = fresh_path(spark, "loaded")
    logs.write_records(_records(spark, data_dir), path)
    return spark.read.parquet(path).select(*LOADED_COLUMNS)


LOAD_PAGEVIEWS_SQL = DROP_MALFORMED_SQL


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines the loader drops as malformed."""
    return logs.rejected_lines(read_log_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
WITH {DUCKDB_PARSED_LINES}
SELECT file_name, value FROM parsed
WHERE project_code IS NULL OR page_title IS NULL OR page_hits IS NULL OR page_size IS NULL
"""


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count field of each line with three or more fields, and its integer value."""
    return logs.count_fields(read_log_lines(spark, data_dir))


PARSE_INTEGER_SQL = f"""
WITH {DUCKDB_PARSED_LINES}
SELECT hits_text, hits_value FROM parsed WHERE n_fields >= 3
"""


def cached_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records parsed once, for any number of uses.

    They are held in memory while a checkpoint of them is written to the shared
    folder, then released; the result is served from that checkpoint.
    """
    shared_root(spark)
    with layout.kept(_records(spark, data_dir)) as records:
        return records.checkpoint(eager=True)


CACHED_RECORDS_SQL = DROP_MALFORMED_SQL


def hourly_project_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits per (dump, project) over the valid records of the raw log."""
    return hourly.hourly_project_hits(_records(spark, data_dir))


HOURLY_PROJECT_HITS_SQL = f"""
WITH {DUCKDB_PARSED_LINES}
SELECT file_name, project_code, CAST(SUM(page_hits) AS BIGINT) AS total_hits
FROM records GROUP BY file_name, project_code
"""


def top_projects_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five projects with the most hits in each hourly dump."""
    return hourly.top_projects_per_file(_records(spark, data_dir))


TOP_PROJECTS_PER_FILE_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
totals AS (SELECT file_name, project_code, CAST(SUM(page_hits) AS BIGINT) AS total_hits
           FROM records GROUP BY file_name, project_code)
SELECT file_name, CAST(rank AS INTEGER) AS rank, project_code, total_hits FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY total_hits DESC, project_code)
    AS rank FROM totals)
WHERE rank <= 5
"""


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly dump: valid lines, hits, size statistics and image counts."""
    return hourly.hourly_summary(_records(spark, data_dir), read_dump_files(spark, data_dir))


HOURLY_SUMMARY_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
per_file AS (
  SELECT file_name, COUNT(*) AS n, CAST(SUM(page_hits) AS BIGINT) AS hits,
         MIN(page_size) AS mn, MAX(page_size) AS mx, SUM(CAST(page_size AS HUGEINT)) AS s,
         COUNT(*) FILTER (WHERE {DUCKDB_IMAGE}) AS images,
         COUNT(*) FILTER (WHERE {DUCKDB_IMAGE} AND project_code <> 'en') AS other_images
  FROM records GROUP BY file_name)
SELECT d.file_name, d.hour_start, COALESCE(n, 0) AS valid_lines, COALESCE(hits, 0) AS total_hits,
       COALESCE(mn, 0) AS min_size, COALESCE(mx, 0) AS max_size,
       COALESCE(CAST(s AS DOUBLE) / NULLIF(n, 0), 0.0) AS avg_size,
       COALESCE(images, 0) AS image_title_count, COALESCE(other_images, 0) AS non_english_image_count
FROM dump_files d LEFT JOIN per_file p ON d.file_name = p.file_name
"""


def pageview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over the raw log: Q1-Q5 with titles, saved as a results table."""
    return reports.main_report(read_log_lines(spark, data_dir), fresh_path(spark, "report"))


def report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main report computed separately for every hourly dump, in one job.

    The log is parsed once; the valid records are kept while the per-dump
    aggregates read them and released once the results table is written.
    """
    with layout.kept(_records(spark, data_dir)) as records:
        answers = reports.answer_questions_per_group(records, read_dump_files(spark, data_dir))
        return reports.write_results_table(answers, fresh_path(spark, "report-per-file"))


def top_terms_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent title terms in each hourly dump of the raw log."""
    return hourly.top_terms_per_file(_records(spark, data_dir))


TOP_TERMS_PER_FILE_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
counts AS (SELECT file_name, term, COUNT(*) AS count
           FROM (SELECT file_name, {DUCKDB_TERMS} AS term FROM records) GROUP BY file_name, term)
SELECT file_name, CAST(rank AS INTEGER) AS rank, term, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, term) AS rank FROM counts)
WHERE rank <= 10
"""


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and hour: hits, hits of the hour before, and the change."""
    return hourly.hourly_trend(_records(spark, data_dir), read_dump_files(spark, data_dir))


HOURLY_TREND_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
totals AS (SELECT r.project_code, r.file_name, d.hour_start, CAST(SUM(page_hits) AS BIGINT) AS total_hits
           FROM records r JOIN dump_files d ON r.file_name = d.file_name
           GROUP BY r.project_code, r.file_name, d.hour_start)
SELECT t.project_code, t.file_name, t.hour_start, t.total_hits,
       CAST(COALESCE(b.hits, 0) AS BIGINT) AS previous_hits,
       t.total_hits - CAST(COALESCE(b.hits, 0) AS BIGINT) AS change
FROM totals t LEFT JOIN (
  SELECT project_code, hour_start, SUM(total_hits) AS hits FROM totals GROUP BY project_code, hour_start
) b ON b.project_code = t.project_code AND b.hour_start + INTERVAL 1 HOUR = t.hour_start
"""


def edition_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits per language edition (code before the first dot) over pageviews."""
    return aggregates.edition_hits(_pageviews(spark, data_dir))


EDITION_HITS_SQL = """
SELECT split_part(project_code, '.', 1) AS edition, CAST(SUM(total) AS BIGINT) AS total_hits,
       COUNT(*) AS project_codes
FROM (SELECT project_code, SUM(page_hits) AS total FROM pageviews
      WHERE project_code IS NOT NULL AND page_hits IS NOT NULL GROUP BY project_code)
GROUP BY 1
"""


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project hit totals from the raw log against those from pageviews, differences only."""
    left = aggregates.project_hits(_records(spark, data_dir))
    right = aggregates.project_hits(_pageviews(spark, data_dir))
    return setops.reconcile(left, right)


RECONCILE_RESULTS_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
l AS (SELECT project_code, CAST(SUM(page_hits) AS BIGINT) AS total_hits FROM records
      GROUP BY project_code),
r AS (SELECT project_code, CAST(SUM(page_hits) AS BIGINT) AS total_hits FROM pageviews
      WHERE project_code IS NOT NULL AND page_hits IS NOT NULL GROUP BY project_code)
SELECT 'left' AS side, * FROM (SELECT * FROM l EXCEPT ALL SELECT * FROM r)
UNION ALL
SELECT 'right' AS side, * FROM (SELECT * FROM r EXCEPT ALL SELECT * FROM l)
"""


def log_file_report(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The main report over a folder of log files, plain or compressed.

    With ``output_path`` the five rows are also saved there.
    """
    shared_root(spark)
    return reports.main_report(logs.read_log_text(spark, folder), output_path)


def namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and hits per title namespace within each project."""
    return inspection.namespace_counts(_pageviews(spark, data_dir))


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest project, title and (project, hits) pair, to size partitions by."""
    return inspection.skew_report(_pageviews(spark, data_dir))


def dump_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, malformed and repeated lines of every hourly dump."""
    return inspection.dump_quality(read_log_lines(spark, data_dir), read_dump_files(spark, data_dir))


def daily_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly dumps merged into a stored table with a row per day and page, read back."""
    path = fresh_path(spark, "daily-pages")
    pages.daily_page_totals(_records(spark, data_dir), read_dump_files(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


DAILY_PAGE_TOTALS_SQL = f"""
WITH {DUCKDB_PARSED_LINES}
SELECT CAST(d.hour_start AS DATE) AS day, r.project_code, r.page_title,
       CAST(SUM(CAST(page_hits AS HUGEINT)) AS DECIMAL(38,0)) AS total_hits,
       CAST(SUM(CAST(page_size AS HUGEINT)) AS DECIMAL(38,0)) AS total_size,
       COUNT(DISTINCT r.file_name) AS dump_count
FROM records r LEFT JOIN dump_files d ON r.file_name = d.file_name
GROUP BY 1, 2, 3
"""


def merge_title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits per page over pageviews, percent-encoded titles counted with their plain form."""
    return pages.merge_title_spellings(_pageviews(spark, data_dir))


# -------------------------------------------------- repaired records and trends
def repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records without raised hits and repeated lines, stored as a table and read back."""
    path = fresh_path(spark, "repaired")
    repairs.repaired_records(read_log_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


DUCKDB_REPAIRED = f"""{DUCKDB_PARSED_LINES},
repaired AS (
  SELECT file_name, project_code, page_title,
         page_hits - CASE WHEN page_hits BETWEEN 4294967296 AND 8589934591 THEN 4294967296 ELSE 0 END AS page_hits,
         page_size, page_hits BETWEEN 4294967296 AND 8589934591 AS corrected, copies
  FROM (SELECT file_name, value, project_code, page_title, page_hits, page_size, COUNT(*) AS copies FROM parsed GROUP BY ALL)
  WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL AND page_size IS NOT NULL
)"""

REPAIRED_RECORDS_SQL = f"WITH {DUCKDB_REPAIRED}\nSELECT * FROM repaired"


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and project, the ten pages whose hits rose most above their level in the six hours before."""
    return trends.trending_pages(repaired_records(spark, data_dir), read_dump_files(spark, data_dir))


TRENDING_PAGES_SQL = f"""
WITH {DUCKDB_REPAIRED},
totals AS (
  SELECT hour_start, project_code, page_title, SUM(CAST(page_hits AS HUGEINT)) AS hits
  FROM repaired JOIN dump_files USING (file_name) GROUP BY ALL),
logged AS (SELECT DISTINCT hour_start FROM totals),
compared AS (
  SELECT h.hour_start, COUNT(*) AS hours FROM logged h
  JOIN range(1, 7) AS r(back) ON true JOIN logged b ON b.hour_start = h.hour_start - to_hours(r.back) GROUP BY 1),
levels AS (
  SELECT t.hour_start, t.project_code, t.page_title, t.hits, c.hours, COALESCE(SUM(b.hits), 0) AS before
  FROM totals t JOIN compared c USING (hour_start)
  LEFT JOIN totals b ON b.project_code = t.project_code AND b.page_title = t.page_title
    AND b.hour_start IN (t.hour_start - INTERVAL 1 HOUR, t.hour_start - INTERVAL 2 HOUR, t.hour_start - INTERVAL 3 HOUR,
                         t.hour_start - INTERVAL 4 HOUR, t.hour_start - INTERVAL 5 HOUR, t.hour_start - INTERVAL 6 HOUR)
  GROUP BY ALL)
SELECT hour_start, project_code,
       CAST(row_number() OVER (PARTITION BY hour_start, project_code ORDER BY hits * hours - before DESC, page_title) AS INTEGER) AS rank,
       page_title, CAST(hits AS DECIMAL(38, 0)) AS page_hits, CAST(before AS DOUBLE) / hours AS usual_hits
FROM levels WHERE hits * hours > before QUALIFY rank <= 10
"""


def hits_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hits of every project in the last six hours of the log, from the hours before them."""
    return trends.hits_forecast(repaired_records(spark, data_dir), read_dump_files(spark, data_dir))


HITS_FORECAST_SQL = f"""
WITH {DUCKDB_REPAIRED},
wanted AS (SELECT DISTINCT hour_start FROM dump_files ORDER BY hour_start DESC LIMIT 6),
totals AS (
  SELECT hour_start, project_code, SUM(CAST(page_hits AS HUGEINT)) AS hits
  FROM repaired JOIN dump_files USING (file_name)
  WHERE hour_start < (SELECT MIN(hour_start) FROM wanted) GROUP BY ALL),
series AS (
  SELECT p.project_code, h.hour_start, COALESCE(t.hits, 0) AS hits
  FROM (SELECT DISTINCT project_code FROM totals) p CROSS JOIN (SELECT DISTINCT hour_start FROM totals) h
  LEFT JOIN totals t ON t.project_code = p.project_code AND t.hour_start = h.hour_start),
medians AS (SELECT project_code, GREATEST(median(CAST(hits AS DOUBLE)), 0) AS forecast_hits FROM series GROUP BY 1)
SELECT hour_start, project_code, forecast_hits FROM wanted CROSS JOIN medians
"""


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, distinct titles and median page size per project, for every UTC day and its quarters.

    The dumps are summarised once, in a stored table; the periods are answered from that table alone.
    """
    path = fresh_path(spark, "summaries")
    periods.dump_summaries(_records(spark, data_dir), read_dump_files(spark, data_dir)).write.parquet(path)
    return periods.period_report(spark.read.parquet(path), periods.day_periods(F.col("hour_start")))


# -------------------------------------------------------- coverage of the pages
def viewing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of hours in which a page was viewed, to tell lasting interest from short bursts."""
    return coverage.viewing_spells(repaired_records(spark, data_dir), read_dump_files(spark, data_dir))


VIEWING_SPELLS_SQL = f"""
WITH {DUCKDB_REPAIRED},
totals AS (
  SELECT hour_start, project_code, page_title, SUM(CAST(page_hits AS HUGEINT)) AS hits
  FROM repaired JOIN dump_files USING (file_name) GROUP BY ALL),
places AS (SELECT hour_start, row_number() OVER (ORDER BY hour_start) AS place FROM (SELECT DISTINCT hour_start FROM totals)),
viewed AS (
  SELECT *, lag(place) OVER w IS DISTINCT FROM place - 1 AS begins FROM totals JOIN places USING (hour_start)
  WHERE hits > 0 WINDOW w AS (PARTITION BY project_code, page_title ORDER BY place)),
spells AS (SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY project_code, page_title ORDER BY place) AS spell FROM viewed)
SELECT project_code, page_title, MIN(hour_start) AS first_hour, MAX(hour_start) AS last_hour, COUNT(*) AS hours,
       CAST(SUM(hits) AS DECIMAL(38, 0)) AS total_hits
FROM spells GROUP BY project_code, page_title, spell
"""


def title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, how many titles it shares with project en and how many only one of them has.

    The dumps' titles are summarised once, in a stored table that also answers for any other set of dumps.
    """
    path = fresh_path(spark, "title-sets")
    coverage.title_sets(_records(spark, data_dir)).write.parquet(path)
    return coverage.title_overlap(spark.read.parquet(path))


#: Exact counts, which the job returns for projects of up to 16,384 titles.
TITLE_OVERLAP_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
titles AS (SELECT DISTINCT project_code, page_title FROM records),
home AS (SELECT page_title FROM titles WHERE project_code = 'en')
SELECT project_code, COUNT(*) AS titles, COUNT(h.page_title) AS shared_titles, COUNT(*) - COUNT(h.page_title) AS own_titles,
       (SELECT COUNT(*) FROM home) - COUNT(h.page_title) AS missing_titles
FROM titles t LEFT JOIN home h ON t.page_title = h.page_title WHERE project_code <> 'en' GROUP BY project_code
"""


def hits_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and hits by day, language edition and title namespace with every subtotal, for a dashboard to drill into."""
    return coverage.hits_by_level(_records(spark, data_dir), read_dump_files(spark, data_dir))


HITS_BY_LEVEL_SQL = f"""
WITH {DUCKDB_PARSED_LINES},
cells AS (
  SELECT CAST(d.hour_start AS DATE) AS day, split_part(project_code, '.', 1) AS edition, page_hits,
         CASE lower(regexp_extract(page_title, '^(?i)(File|Category|Special|Template):', 1))
           WHEN 'file' THEN 'File' WHEN 'category' THEN 'Category' WHEN 'special' THEN 'Special'
           WHEN 'template' THEN 'Template' ELSE 'main' END AS namespace
  FROM records r LEFT JOIN dump_files d ON r.file_name = d.file_name)
SELECT day, edition, namespace, CAST(GROUPING(day, edition, namespace) AS INTEGER) AS level, COUNT(*) AS record_count,
       CAST(SUM(CAST(page_hits AS HUGEINT)) AS DECIMAL(38, 0)) AS total_hits
FROM cells GROUP BY CUBE (day, edition, namespace)
"""


# ------------------------------------------------------------ pages to look for
def title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and first characters typed, the five most viewed titles that begin with them."""
    return search.title_suggestions(_pageviews(spark, data_dir))


DUCKDB_PAGE_TOTALS = """
totals AS (
  SELECT project_code, page_title, SUM(CAST(page_hits AS HUGEINT)) AS total_hits FROM pageviews
  WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL GROUP BY ALL)"""

TITLE_SUGGESTIONS_SQL = f"""
WITH {DUCKDB_PAGE_TOTALS},
typed AS (
  SELECT *, translate(array_to_string(list_slice(regexp_extract_all(page_title, '(?s).'), 1, n), ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS prefix
  FROM totals JOIN range(1, 11) AS r(n) ON n <= len(regexp_extract_all(page_title, '(?s).')))
SELECT project_code, prefix,
       CAST(row_number() OVER (PARTITION BY project_code, prefix ORDER BY total_hits DESC, page_title) AS INTEGER) AS rank,
       page_title, CAST(total_hits AS DECIMAL(38, 0)) AS total_hits
FROM typed QUALIFY rank <= 5
"""


def cache_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest pages that together serve 80% of all hits."""
    return pages.cache_plan(_pageviews(spark, data_dir))


CACHE_PLAN_SQL = f"""
WITH {DUCKDB_PAGE_TOTALS},
ranked AS (
  SELECT row_number() OVER w AS rank, project_code, page_title, total_hits, SUM(total_hits) OVER w AS running_hits
  FROM totals WHERE total_hits > 0
  WINDOW w AS (ORDER BY total_hits DESC, project_code, page_title ROWS UNBOUNDED PRECEDING))
SELECT rank, project_code, page_title, CAST(total_hits AS DECIMAL(38, 0)) AS total_hits, CAST(running_hits AS DECIMAL(38, 0)) AS running_hits
FROM ranked WHERE (running_hits - total_hits) * 100 < 80 * (SELECT SUM(total_hits) FROM totals WHERE total_hits > 0)
"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title term, the five terms that most nearly stand in the same titles, to offer as related searches."""
    return search.related_terms(_pageviews(spark, data_dir))


RELATED_TERMS_SQL = f"""
WITH terms AS (SELECT DISTINCT page_title, {DUCKDB_TERMS} AS term FROM pageviews),
counts AS (SELECT term, COUNT(*) AS n FROM terms GROUP BY term),
pairs AS (
  SELECT a.term, b.term AS related_term, COUNT(*) AS shared_titles
  FROM terms a JOIN terms b ON a.page_title = b.page_title AND a.term <> b.term GROUP BY ALL HAVING COUNT(*) >= 2),
compared AS (
  SELECT p.*, shared_titles / (x.n + y.n - shared_titles) AS likeness
  FROM pairs p JOIN counts x ON p.term = x.term JOIN counts y ON p.related_term = y.term)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY likeness DESC, related_term) AS INTEGER) AS rank,
       related_term, shared_titles, likeness
FROM compared QUALIFY rank <= 5
"""
