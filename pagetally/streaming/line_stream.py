"""Structured Streaming jobs over arriving log lines.

Lines arrive as batches of ``(file_name, value)`` rows in a folder (a log
shipper's drop folder); ``read_line_stream`` turns the folder into a streaming
DataFrame. Every job keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off and each line counts once.

Two kinds of output:

* ``start_loading`` appends parsed rows to a Parquet file sink, valid records
  and malformed lines in separate ``outcome`` sub-folders. The file sink's
  commit log makes the append exactly-once across restarts.
* The running aggregates run in update mode; each micro-batch appends the rows
  it changed, tagged with its batch id, to an update log. The current result is
  the latest row per key (``read_latest``). A micro-batch replayed after a
  failure writes the same rows again, which that rule ignores, so nothing is
  ever deleted or overwritten. ``write_snapshot`` stores the current result, from
  which later reads go on.

No watermark drops late lines: a line counts toward its own dump however late
it arrives. State therefore grows with the keys (dumps x projects, or terms);
for large key sets run the session with the RocksDB state store
(``rocksdb_state``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pagetally.functions.text import is_image_title, title_terms
from pagetally.operators.aggregates import EXACT_SUM, best_row_key, exact_sum, safe_mean
from pagetally.operators.filters import is_other_project
from pagetally.schema import FILE_NAME, HITS, LINE_SCHEMA, LOADED_COLUMNS, PROJECT, RECORD_SCHEMA, SIZE, TITLE, VALUE
from pagetally.sources.logs import VALID, load_records, parse_keeping_lines

OUTCOME = "outcome"
RECORD = "record"
QUARANTINE = "quarantine"
BATCH_ID = "batch_id"
UPTO = "upto_batch"

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state in RocksDB (spills to local disk, checkpoints
    incrementally) for queries started in the block. Their checkpoints remember
    it; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of (file_name, value) rows from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# ------------------------------------------------------------------- loading
def start_loading(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append valid records and quarantined lines of a line stream to ``sink``.

    Each line is parsed once; valid lines keep their typed fields, malformed
    lines their raw value, split into ``outcome=record`` and
    ``outcome=quarantine``.
    """
    _ensure_folder(lines.sparkSession, sink)
    parsed = parse_keeping_lines(lines)
    rows = parsed.select(
        FILE_NAME,
        F.when(~F.col(VALID), F.col(VALUE)).alias(VALUE),
        *[F.when(F.col(VALID), F.col(c)).alias(c) for c in (PROJECT, TITLE, HITS, SIZE)],
        F.when(F.col(VALID), F.lit(RECORD)).otherwise(F.lit(QUARANTINE)).alias(OUTCOME),
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy(OUTCOME)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


LOADED_SCHEMA = StructType([*LINE_SCHEMA.fields, *RECORD_SCHEMA.fields]).add(OUTCOME, "string")


def read_loaded_records(spark: SparkSession, sink: str) -> DataFrame:
    """The records appended so far by ``start_loading``."""
    rows = spark.read.schema(LOADED_SCHEMA).parquet(sink)
    return rows.where(F.col(OUTCOME) == RECORD).select(*LOADED_COLUMNS)


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """The malformed lines set aside so far by ``start_loading``."""
    rows = spark.read.schema(LOADED_SCHEMA).parquet(sink)
    return rows.where(F.col(OUTCOME) == QUARANTINE).select(FILE_NAME, VALUE)


# ------------------------------------------------------- running aggregates
def _ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)


def start_update_log(
    updates: DataFrame, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run an aggregating stream in update mode, appending changed rows to ``log``."""
    spark = updates.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH_ID).parquet(log)

    _ensure_folder(spark, log)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    return _trigger(writer, available_now).start()


def _snapshots(log: str) -> str:
    return log.rstrip("/") + "-snapshots"


def _changes(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """The newest snapshot of an update log, if any, and all rows that were logged after it."""
    logged = spark.read.schema(StructType([*schema.fields, *_batch_field().fields])).parquet(log)
    _ensure_folder(spark, _snapshots(log))
    snapshots = spark.read.schema(StructType([*schema.fields, *_batch_field().fields]).add(UPTO, "long")).parquet(_snapshots(log))
    newest = snapshots.agg(F.max(UPTO)).first()[0]
    if newest is None:
        return logged
    return logged.where(F.col(BATCH_ID) > newest).unionByName(snapshots.where(F.col(UPTO) == newest).drop(UPTO))


def write_snapshot(spark: SparkSession, log: str, schema: StructType, keys: list[str]) -> None:
    """Store the current result of an update log, so that later reads skip the changes before it.

    To be run now and then, while the stream is stopped. Nothing is deleted: the
    folders of older batches (and snapshots) may be moved away afterwards.
    """
    latest = _latest(_changes(spark, log, schema), schema, keys).persist()
    upto = latest.agg(F.max(BATCH_ID)).first()[0]
    if upto is not None:
        latest.withColumn(UPTO, F.lit(upto)).write.mode("append").partitionBy(UPTO).parquet(_snapshots(log))
    latest.unpersist()


def _latest(rows: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH_ID, *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{v}").alias(v) for v in [*values, BATCH_ID]])


def read_latest(spark: SparkSession, log: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current result of an update log: per key, the row of the latest batch."""
    return _latest(_changes(spark, log, schema), schema, keys).drop(BATCH_ID)


def _batch_field() -> StructType:
    return StructType().add(BATCH_ID, "long")


def records_of(lines: DataFrame) -> DataFrame:
    """Valid records of a line stream."""
    return load_records(lines)


def project_hits_updates(lines: DataFrame) -> DataFrame:
    """Running total hits per exact project code."""
    return records_of(lines).groupBy(PROJECT).agg(F.sum(HITS).alias("total_hits"))


PROJECT_HITS_SCHEMA = StructType().add(PROJECT, "string").add("total_hits", "long")


def hourly_project_hits_updates(lines: DataFrame) -> DataFrame:
    """Running total hits per (dump, project); late lines update earlier dumps, however late."""
    return records_of(lines).groupBy(FILE_NAME, PROJECT).agg(F.sum(HITS).alias("total_hits"))


HOURLY_PROJECT_HITS_SCHEMA = (
    StructType().add(FILE_NAME, "string").add(PROJECT, "string").add("total_hits", "long")
)


def page_size_updates(lines: DataFrame) -> DataFrame:
    """Running min, max, exact sum and count of page sizes, as one row."""
    return records_of(lines).agg(
        F.min(SIZE).alias("min_size"),
        F.max(SIZE).alias("max_size"),
        exact_sum(SIZE).alias("sum_size"),
        F.count(SIZE).alias("size_count"),
    )


PAGE_SIZE_SCHEMA = (
    StructType()
    .add("min_size", "long")
    .add("max_size", "long")
    .add("sum_size", EXACT_SUM)
    .add("size_count", "long")
)


def image_count_updates(lines: DataFrame) -> DataFrame:
    """Running counts of image-title records, in total and outside en."""
    image: Column = F.coalesce(is_image_title(TITLE), F.lit(False))
    return records_of(lines).agg(
        F.count_if(image).alias("image_title_count"),
        F.count_if(image & is_other_project()).alias("non_english_image_count"),
    )


IMAGE_COUNT_SCHEMA = StructType().add("image_title_count", "long").add("non_english_image_count", "long")


def top_title_updates(lines: DataFrame) -> DataFrame:
    """Running most-hit record per project (ties to the smallest title)."""
    best = records_of(lines).groupBy(PROJECT).agg(F.min(best_row_key()).alias("_best"))
    return best.select(
        PROJECT, F.col("_best.title").alias(TITLE), F.bitwise_not(F.col("_best.neg_hits")).alias(HITS)
    )


TOP_TITLE_SCHEMA = StructType().add(PROJECT, "string").add(TITLE, "string").add(HITS, "long")


def term_count_updates(lines: DataFrame) -> DataFrame:
    """Running occurrence counts of normalised title terms."""
    terms = records_of(lines).select(F.explode(title_terms(TITLE)).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


TERM_COUNT_SCHEMA = StructType().add("term", "string").add("count", "long")


def page_size_result(spark: SparkSession, log: str) -> DataFrame:
    """Current min_size, max_size and avg_size; all 0 before any record."""
    latest = read_latest(spark, log, PAGE_SIZE_SCHEMA, [])
    one = latest.agg(
        F.max("min_size").alias("_min"),
        F.max("max_size").alias("_max"),
        F.max("sum_size").alias("_sum"),
        F.max("size_count").alias("_n"),
    )
    return one.select(
        F.coalesce("_min", F.lit(0)).cast("bigint").alias("min_size"),
        F.coalesce("_max", F.lit(0)).cast("bigint").alias("max_size"),
        safe_mean(F.col("_sum"), F.col("_n")).alias("avg_size"),
    )


def image_count_result(spark: SparkSession, log: str) -> DataFrame:
    """Current image_title_count and non_english_image_count; 0 before any record."""
    latest = read_latest(spark, log, IMAGE_COUNT_SCHEMA, [])
    one = latest.agg(F.max("image_title_count").alias("a"), F.max("non_english_image_count").alias("b"))
    return one.select(
        F.coalesce("a", F.lit(0)).cast("bigint").alias("image_title_count"),
        F.coalesce("b", F.lit(0)).cast("bigint").alias("non_english_image_count"),
    )
