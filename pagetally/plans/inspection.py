"""What a log or a table of records is like, before a larger run depends on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import line_fields
from pagetally.schema import FILE_NAME, HITS, PROJECT, TITLE, VALUE
from pagetally.sources.logs import VALID, parse_keeping_lines

NAMESPACES = ("File", "Category", "Special", "Template")


def title_namespace(title: str) -> Column:
    """The namespace that a column of titles names; ``main`` for other prefixes."""
    namespace = F.lit("main")
    for name in NAMESPACES:
        # Without (?u) only the letters A-Z have a second case.
        namespace = F.when(F.col(title).rlike(rf"(?i)\A{name}:"), name).otherwise(namespace)
    return namespace


def namespace_counts(records: DataFrame) -> DataFrame:
    """Rows and hits per project and title namespace; other prefixes count as ``main``."""
    named = records.where(F.col(PROJECT).isNotNull() & F.col(TITLE).isNotNull()).groupBy(PROJECT, title_namespace(TITLE).alias("namespace"))
    return named.agg(F.count("*").alias("row_count"), F.coalesce(F.sum(F.col(HITS).cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("total_hits"))


def skew_report(records: DataFrame) -> DataFrame:
    """The group with the most rows by project, by title and by (project, hits), with its shares."""
    hits = F.coalesce(F.sum(F.col(HITS).cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)")
    total = records.agg(F.count("*").alias("all_records"), hits.alias("all_hits"))
    found = None
    for kind, keys in (("project", [PROJECT]), ("title", [TITLE]), ("project_hits", [PROJECT, HITS])):
        groups = records.groupBy(*keys).agg(F.count("*").alias("records"), hits.alias("hits"))
        busiest = groups.orderBy(F.desc("records"), F.desc("hits"), *(F.asc_nulls_last(k) for k in keys)).limit(1)
        columns = [(F.col(c) if c in keys else F.lit(None).cast(records.schema[c].dataType)).alias(c) for c in (PROJECT, TITLE, HITS)]
        row = busiest.select(F.lit(kind).alias("key_kind"), *columns, "records", "hits")
        found = row if found is None else found.union(row)
    # One row each: three groups and the totals.
    shared = found.join(F.broadcast(total))
    hit_share = F.when(F.col("all_hits") != 0, F.col("hits").cast("double") / F.col("all_hits").cast("double")).otherwise(0.0)
    return shared.select(*found.columns, (F.col("records") / F.col("all_records")).alias("record_share"), hit_share.alias("hit_share"))


def dump_quality(lines: DataFrame, dumps: DataFrame) -> DataFrame:
    """Per dump: lines, valid ones, short ones, those with bad numbers, and repeats."""
    parsed = parse_keeping_lines(lines).select(FILE_NAME, VALUE, VALID)
    # Equal lines are alike in every respect: they are judged once and counted.
    different = parsed.groupBy(FILE_NAME, VALUE).agg(F.count("*").alias("n"), F.first(VALID).alias("valid"))
    short = ~F.col("valid") & (F.size(line_fields(VALUE)) < 4)
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    counts = different.groupBy(FILE_NAME).agg(
        F.sum("n").alias("line_count"), count(F.col("valid")).alias("valid_lines"), count(short).alias("short_lines"), count(~F.col("valid") & ~short).alias("bad_number_lines"), (F.sum("n") - F.count("*")).alias("repeated_lines")
    )
    every = counts.join(dumps.select(FILE_NAME, "hour_start"), FILE_NAME, "full")
    return every.select(FILE_NAME, "hour_start", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns[1:]))
