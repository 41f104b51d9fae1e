"""Row filters over page records. Each keeps columns and repeated rows as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import is_image_title, title_terms
from pagetally.schema import HOME_PROJECT, PROJECT, TITLE

# The image-suffix pattern in regex form: a literal dot, jpg, png or gif, then
# the true end of the title (\z, not Java's $, which also matches before a
# final line break). Only the 26 letters of ASCII have a second case in it.
IMAGE_TITLE_REGEX = r"(?-u)[.](jpg|png|gif)\z"


def filter_image_suffix(records: DataFrame) -> DataFrame:
    """Rows whose title ends in .jpg, .png or .gif, in any letter case."""
    return records.where(is_image_title(TITLE))


def filter_title_regex(records: DataFrame, pattern: str = IMAGE_TITLE_REGEX) -> DataFrame:
    """Rows whose title matches ``pattern`` anywhere, ignoring the case of all letters."""
    return records.where(F.col(TITLE).rlike("(?iu)" + pattern))


def filter_other_projects(records: DataFrame, home: str = HOME_PROJECT) -> DataFrame:
    """Rows of every project except ``home``, compared exactly; null codes are dropped."""
    return records.where(F.col(PROJECT) != F.lit(home))


def is_other_project(home: str = HOME_PROJECT) -> F.Column:
    """True for a non-null project code that is not exactly ``home``."""
    return F.col(PROJECT).isNotNull() & (F.col(PROJECT) != F.lit(home))


def filter_empty_terms(records: DataFrame) -> DataFrame:
    """One row per non-empty normalised term of each title: page_title, term."""
    return records.select(TITLE, F.explode(title_terms(TITLE)).alias("term"))
