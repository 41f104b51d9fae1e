"""Correcting faults that the exporter of the hourly dumps is known for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.schema import FILE_NAME, HITS, RECORD_COLUMNS, VALUE
from pagetally.sources.logs import drop_malformed, parse_records

#: Hits that a counter's overflow raised by 2**32.
RAISED_BY = 1 << 32


def repaired_records(lines: DataFrame) -> DataFrame:
    """Valid records without the exporter's faults: raised hits, and lines written more than once.

    Lines of one dump that are equal to the last character are one line;
    ``copies`` says how often it was written and ``corrected`` whether its hits
    were lowered. Equal lines meet on their map task first, so a line repeated
    any number of times is shuffled once per task.
    """
    written = lines.groupBy(FILE_NAME, VALUE).agg(F.count("*").alias("copies"))
    records = drop_malformed(parse_records(written, keep=("copies",)))
    corrected = F.col(HITS).between(RAISED_BY, 2 * RAISED_BY - 1)
    records = records.withColumn("corrected", corrected).withColumn(HITS, F.when(corrected, F.col(HITS) - RAISED_BY).otherwise(F.col(HITS)))
    return records.select(FILE_NAME, *RECORD_COLUMNS, "corrected", "copies")
