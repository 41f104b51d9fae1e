"""Turning raw log lines into typed page records.

A line holds ``project_code page_title page_hits page_size`` separated by white
space. Fields after the fourth are ignored; a line with fewer than four fields
or a count that is not an integer is malformed. Parsing is one regex split per
line plus one guarded cast per count, all JVM-side, so it scales with the
cluster and never leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.text import line_fields, parse_count, parse_integer
from pagetally.schema import FILE_NAME, HITS, PROJECT, SIZE, TITLE, VALUE

_FIELDS = "_fields"
VALID = "is_valid"


def _fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    return lines.select(*keep, line_fields(VALUE).alias(_FIELDS))


def _record_fields() -> list[Column]:
    return [
        F.get(_FIELDS, 0).alias(PROJECT),
        F.get(_FIELDS, 1).alias(TITLE),
        parse_count(F.get(_FIELDS, 2)).alias(HITS),
        parse_count(F.get(_FIELDS, 3)).alias(SIZE),
    ]


def _one_row(*fields: Column) -> Column:
    """A generator that emits the given fields as one row.

    Filters on generated columns stay above the generator, so the split of a
    line is computed once per line; a plain projection would let the optimizer
    push the validity filter below it and repeat the split for every field the
    filter reads.
    """
    return F.inline(F.array(F.struct(*fields)))


def parse_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per line: file_name and the four fields, null where invalid.

    ``lines`` has a ``value`` column and optionally ``file_name``; columns named
    in ``keep`` stay, too. project_code
    and page_title are the first two fields verbatim; page_hits and page_size
    are the third and fourth when they spell a 64-bit integer in the decimal
    digits of any script.
    """
    keep = [c for c in lines.columns if c == FILE_NAME or c in keep]
    return _fields(lines, keep).select(*keep, _one_row(*_record_fields()))


def _is_valid() -> Column:
    return (
        F.col(PROJECT).isNotNull()
        & F.col(TITLE).isNotNull()
        & F.col(HITS).isNotNull()
        & F.col(SIZE).isNotNull()
    )


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Only the rows of ``parse_records`` whose four fields are all valid."""
    return parsed.where(_is_valid())


def load_records(lines: DataFrame) -> DataFrame:
    """Valid page records of raw lines, keeping the dump each came from."""
    return drop_malformed(parse_records(lines))


def parse_keeping_lines(lines: DataFrame) -> DataFrame:
    """``parse_records`` that also keeps the raw ``value`` and a validity flag.

    Splitting one parse into valid records and rejected lines lets a caller
    write both sides without parsing a line twice.
    """
    parsed = _fields(lines, [FILE_NAME, VALUE]).select(
        FILE_NAME, VALUE, _one_row(*_record_fields())
    )
    return parsed.withColumn(VALID, _is_valid())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The raw lines that ``load_records`` drops, with file_name and value unchanged."""
    return parse_keeping_lines(lines).where(~F.col(VALID)).select(FILE_NAME, VALUE)


def count_fields(lines: DataFrame) -> DataFrame:
    """The hit-count field of each line with at least three fields, and its value.

    hits_text is the third field verbatim; hits_value its integer value or null.
    """
    third = _fields(lines, []).select(_one_row(F.get(_FIELDS, 2).alias("hits_text")))
    third = third.where(F.col("hits_text").isNotNull())
    return third.select("hits_text", parse_integer("hits_text").alias("hits_value"))


def read_log_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of hourly dump files as lines, one row per line.

    Each file is named after its dump; file_name is that name and value the
    line without its line break, byte for byte. Lines split only at line feeds,
    so a carriage return, form feed or U+0085 stays part of its line.
    """
    raw = spark.read.option("lineSep", "\n").text(folder)
    return raw.select(
        F.col("_metadata.file_name").alias(FILE_NAME),
        F.col(VALUE),
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write page records as a Parquet table."""
    records.write.mode("errorifexists").parquet(path)
