"""How long pages are viewed without a break, which titles projects share, and hits at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.operators.aggregates import exact_sum, language_edition
from pagetally.plans.inspection import title_namespace
from pagetally.plans.pages import utc_day
from pagetally.plans.trends import hourly_totals
from pagetally.schema import FILE_NAME, HITS, HOME_PROJECT, PROJECT, TITLE

#: Sketches keep 2**14 titles: exact for sets up to that size, beyond it counts err by 0.8% of both sets together (standard error).
TITLES_KEPT = 14


def viewing_spells(records: DataFrame, dumps: DataFrame) -> DataFrame:
    """Unbroken runs of hours in which a page was viewed: project_code, page_title, first_hour, last_hour, hours, total_hits.

    A page is viewed in an hour when its hits there add up to more than 0. Hours
    for which the log has no record of any page say nothing about it: they
    neither break a spell nor count towards its ``hours``. Records of dumps that
    are not listed are left out.
    """
    viewed = hourly_totals(records, dumps, [PROJECT, TITLE]).where(F.col(HITS) > 0)
    # One row per hour of the log: a single task numbers them.
    logged = records.select(FILE_NAME).distinct().join(dumps.select(FILE_NAME, "hour_start"), FILE_NAME).select("hour_start").distinct()
    places = logged.select("hour_start", F.row_number().over(Window.orderBy("hour_start")).alias("place"))
    # A page has one row an hour here, however often it was logged. Within a spell, places and row numbers grow alike.
    number = F.row_number().over(Window.partitionBy(PROJECT, TITLE).orderBy("place"))
    spells = viewed.join(places, "hour_start").withColumn("spell", F.col("place") - number).groupBy(PROJECT, TITLE, "spell")
    found = spells.agg(F.min("hour_start").alias("first_hour"), F.max("hour_start").alias("last_hour"), F.count("*").alias("hours"), F.sum(HITS).cast("decimal(38,0)").alias("total_hits"))
    return found.drop("spell")


def title_sets(records: DataFrame) -> DataFrame:
    """A mergeable sketch of the different titles per dump and project: file_name, project_code, titles."""
    return records.groupBy(FILE_NAME, PROJECT).agg(F.theta_sketch_agg(TITLE, TITLES_KEPT).alias("titles"))


def title_overlap(sets: DataFrame, home: str = HOME_PROJECT) -> DataFrame:
    """How the titles of every other project compare with those of ``home``.

    ``sets`` holds rows of ``title_sets`` for the dumps of interest. Returns
    project_code, titles, shared_titles (in both), own_titles (not in ``home``)
    and missing_titles (only in ``home``), estimated from the sketches. Titles
    are the same if they are spelt the same.
    """
    merged = sets.where(F.col(PROJECT).isNotNull()).groupBy(PROJECT).agg(F.theta_union_agg("titles", TITLES_KEPT).alias("here"))
    # One row, a sketch of 128 kB at most.
    there = sets.where(F.col(PROJECT) == home).agg(F.theta_union_agg("titles", TITLES_KEPT).alias("there"))
    both = merged.where(F.col(PROJECT) != home).join(F.broadcast(there))
    count = F.theta_sketch_estimate
    return both.select(
        PROJECT,
        count("here").alias("titles"),
        count(F.theta_intersection("here", "there")).alias("shared_titles"),
        count(F.theta_difference("here", "there")).alias("own_titles"),
        count(F.theta_difference("there", "here")).alias("missing_titles"),
    )


def hits_by_level(records: DataFrame, dumps: DataFrame) -> DataFrame:
    """Records and hits by UTC day, language edition and title namespace, with every subtotal.

    ``level`` tells a total from a value that is null: it adds up 4 if the row
    covers all days, 2 if all editions and 1 if all namespaces. The day is null for
    dumps that are not listed. A log without records has no rows.
    """
    cells = records.groupBy(FILE_NAME, language_edition(PROJECT).alias("edition"), title_namespace(TITLE).alias("namespace"))
    cells = cells.agg(F.count("*").alias("records"), exact_sum(HITS).alias("hits")).join(dumps.select(FILE_NAME, utc_day("hour_start").alias("day")), FILE_NAME, "left")
    # Only the small cells are repeated for the subtotals, never the records.
    levels = cells.cube("day", "edition", "namespace")
    return levels.agg(F.grouping_id().cast("int").alias("level"), F.sum("records").alias("record_count"), F.sum("hits").cast("decimal(38,0)").alias("total_hits"))
