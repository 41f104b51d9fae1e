"""Mixing sources to target weights by thresholds on a hash of the document.

Every document has a fixed hash. A source's target is met by taking all its
documents as often as fits, and once more those whose hash lies below a
threshold. The threshold comes from a histogram of words per hash bucket; only
the bucket in which the budget ends is split further, so no documents are
sorted. Thresholds are nested: a larger target takes every document that a
smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.tables import documents, kept

WEIGHTS = (5, 2, 1)
#: Of the words in all sources, the share that the mix holds; and the most copies of a source.
SHARE = 1.5
COPIES = 2
#: A level splits a bucket into 2**BITS; LEVELS levels use BITS * LEVELS bits of the hash.
BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, copies: float = COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target in words.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``copies`` times its source; what it leaves over is shared out
    again by weight. The sources that stop are those with the least room per
    weight, so running sums in that order find them in one pass.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(number, F.lit(len(weights)))))
    weighted = weighted.withColumn("room", copies * F.col("source_size"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    rate = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rated = weighted.withColumn("rate", F.when(F.col("room") > rate * F.col("weight"), rate))
    # Past the last source that stops, the rate no longer changes: the first one holds for all.
    level = F.first("rate", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("room", F.coalesce(level * F.col("weight"), F.col("room")))
    return rated.select("source", "source_size", target.cast("double").alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: copies that all documents get, and the hash below which they get one more.

    ``sized`` has source, size and a non-negative ``place`` of BITS * LEVELS bits.
    """
    whole = F.floor(F.col("target") / F.col("source_size"))
    found = targets.where("source_size > 0").select(
        "source", "source_size", "target", whole.alias("copies"), (F.col("target") - whole * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("below")
    )
    for level in range(1, LEVELS + 1):
        unit = 1 << (BITS * (LEVELS - level))
        # The first level covers every bucket, later ones only the bucket that the budget ends in.
        inside = sized.join(found.select(F.col("source").alias("s"), "below"), F.col("source").eqNullSafe(F.col("s")))
        inside = inside.where((F.col("place") >= F.col("below")) & (F.col("place") < F.col("below") + unit * (1 << BITS)))
        buckets = inside.groupBy("source", F.floor(F.col("place") / unit).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        budgets = found.select(F.col("source").alias("s"), "budget")
        full = buckets.withColumn("upto", upto).join(budgets, F.col("source").eqNullSafe(F.col("s"))).where("upto <= budget")
        full = full.groupBy("s").agg(F.max("upto").alias("used"), F.max("bucket").alias("last"))
        # Empty buckets hold no words: the budget ends in the first bucket with words after the last full one.
        ends = buckets.join(full.withColumnRenamed("s", "f"), F.col("source").eqNullSafe(F.col("f")), "left").where("last is null or bucket > last")
        ends = ends.groupBy("source", "used").agg(F.min(F.struct("bucket", "words")).alias("next")).withColumnRenamed("source", "s")
        left = F.col("budget") - F.coalesce("used", F.lit(0))
        # The last level's bucket is not split: it is taken if that comes nearer to the budget.
        nearer = F.lit(level == LEVELS) & (F.col("next.words") - left < left)
        found = found.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies", left.alias("budget"), F.coalesce((F.col("next.bucket") + nearer.cast("int")) * unit, F.col("below")).alias("below")
        )
        found = kept(found, "thresholds")
    return found


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, copies: int = COPIES) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, copies.

    ``size`` counts the words of the text (null: 0), ``copies`` says how often the
    mix holds the document. Reruns agree, since only a hash of the doc_id decides;
    rows that repeat a doc_id (or have none) are taken or left together. A source
    without words has target 0. Other columns are ignored.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS)
    sized = kept(docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size"), place.alias("place")), "sizes")
    targets = kept(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, copies), "targets")
    limits = thresholds(sized, targets).select(F.col("source").alias("t"), "copies", "below")
    limits = targets.join(limits, F.col("source").eqNullSafe(F.col("t")), "left").select(F.col("source").alias("s"), "source_size", "target", "copies", "below")
    # Documents without words fill no budget; they stop at ``copies`` like all others.
    taken = F.least(F.coalesce(F.col("copies") + (F.col("place") < F.col("below")).cast("int"), F.lit(0)), F.lit(copies)).cast("int")
    return sized.join(limits, F.col("source").eqNullSafe(F.col("s"))).select("doc_id", "source", "size", "source_size", "target", taken.alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    found = mixed(documents(spark, data_dir))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them: rows left out, or repeated once per copy."""
    found = mixed(docs).where("copies > 0").select(F.col("doc_id").alias("mixed_id"), F.sequence(F.lit(1), "copies").alias("mixed_copies")).distinct()
    # Under a name of its own, so that no column of the documents is taken for it.
    own = docs.select(F.col("doc_id").alias("own_id"), F.struct(*docs.columns).alias("own"))
    return own.join(found, F.col("own_id").eqNullSafe(F.col("mixed_id"))).select("own", F.explode("mixed_copies")).select("own.*")
