"""Reading headerless, space-delimited page exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagetally.schema import HITS, RECORD_COLUMNS, SIZE

TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in RECORD_COLUMNS])


def inferred_type(count: int, whole: int, numeric: int) -> str:
    """The narrowest type that holds all ``count`` values of a column: bigint, double or string."""
    return "bigint" if whole == count else "double" if numeric == count else "string"


def read_delimited(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read ``project_code page_title page_hits page_size`` lines, one record each.

    Fields are taken verbatim: quoting is switched off, so a leading quote, a
    backslash, a comma or an apostrophe stays part of the title, and codes and
    titles that look like numbers or dates stay text. Columns are named by
    position. Without ``schema`` the types of the two count columns are inferred
    from all their values in one extra pass (bigint for an empty export);
    passing the known schema skips that pass, the right choice for large exports.
    """
    reader = spark.read.option("sep", " ").option("header", "false").option("quote", "").option("escape", "").option("comment", "").option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    texts = reader.schema(TEXT_SCHEMA).csv(path)
    counts = texts.agg(*(f(c) for c in (HITS, SIZE) for f in (F.count, lambda c: F.count(F.col(c).try_cast("bigint")), lambda c: F.count(F.col(c).try_cast("double"))))).first()
    types = {HITS: inferred_type(*counts[:3]), SIZE: inferred_type(*counts[3:])}
    return texts.select(*(F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in RECORD_COLUMNS))
