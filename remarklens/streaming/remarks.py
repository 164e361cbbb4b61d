"""Preparing remarks and keeping running counts as activity rows arrive.

Activity rows arrive as Parquet files in a folder. Each job is a Structured
Streaming query with its own checkpoint folder, so a stopped query restarts
where it left off: file offsets and aggregation state live in the
checkpoint, and every sink is idempotent per micro-batch.

* :func:`start_prepared_remarks` appends cleaned remarks to a Parquet table
  through the file sink, whose commit log makes each batch land exactly once.
* :func:`start_running_counts` keeps counts per author, per (week, author), per
  (author, word) or per content word pair in the state store and writes, each batch, the
  updated keys under ``batch=<id>``; rewriting a batch replaces its folder.
  :func:`read_running_counts` returns the current counts: counts only grow,
  so a key's current value is the largest one written for it. Every
  :data:`SNAPSHOT_BATCHES` batches all counts so far are written as a snapshot,
  so that a read takes one snapshot and the few batches after it.

Weekly counts take late rows into the week they belong to, and let go of a week's
state once it lies :data:`LATENESS` behind the latest activity; even later rows
are ignored. The other counts hold one state row per key, without expiry. For large key
spaces use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remarklens.operators.prepare import clean_text, drop_incomplete, prepare_remarks
from remarklens.operators.tokens import ngrams, remove_stop_ngrams, tokenize
from remarklens.sources.tables import ACTIVITY_SCHEMA

REMARK_COLUMNS = ("activity_id", "author", "purpose", "outcome", "text", "len")

SNAPSHOT_BATCHES = 50
LATENESS = "60 days"

COUNT_KEYS = {
    "authors": ("author",),
    "weeks": ("week", "author"),
    "terms": ("author", "word"),
    "bigrams": ("word1", "word2"),
}


def read_activity_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity rows arriving as Parquet files in ``source_dir``, with the fixed schema."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_prepared_remarks(
    activities: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean each arriving batch and append it to the remarks table at ``output_path``."""
    prepared = prepare_remarks(activities).select(*REMARK_COLUMNS)
    writer = (
        prepared.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
    )
    return _trigger(writer, available_now, interval).start()


def weekly_counts(activities: DataFrame) -> DataFrame:
    """``(week, author, n)``: prepared remarks by the Monday (UTC) on or before ``activity_at``."""
    complete = drop_incomplete(activities.withWatermark("activity_at", LATENESS))
    remarks = clean_text(complete.select("activity_at", F.col("User").alias("author"), F.col("ActivityDescription").alias("text")))
    # Windows are counted from 1970-01-01, a Thursday.
    week = F.window("activity_at", "7 days", startTime="4 days")
    counts = remarks.groupBy(week.alias("span"), "author").agg(F.count(F.lit(1)).alias("n"))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("span.start") / 86400).cast("int"))
    return counts.select(monday.alias("week"), "author", "n")


def running_counts(activities: DataFrame, kind: str, stop_lexicon: DataFrame | None = None) -> DataFrame:
    """The streaming aggregation behind :func:`start_running_counts`."""
    if kind == "weeks":
        return weekly_counts(activities)
    prepared = prepare_remarks(activities)
    if kind == "authors":
        rows = prepared.select("author")
    elif kind == "terms":
        rows = tokenize(prepared, keep=("author",))
    elif kind == "bigrams":
        if stop_lexicon is None:
            raise ValueError("bigram counts need a stop lexicon")
        rows = remove_stop_ngrams(ngrams(prepared, 2, keep=()), stop_lexicon, 2)
    else:
        raise ValueError(f"unknown count kind {kind!r}; expected one of {sorted(COUNT_KEYS)}")
    return rows.groupBy(*COUNT_KEYS[kind]).agg(F.count(F.lit(1)).alias("n"))


def _write_updates(output_path: str, kind: str, snapshot_batches: int):
    """Each batch replaces its own folders, so a batch that is run again after a restart changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/updates/batch={batch_id}")
        if batch_id % snapshot_batches == 0:
            spark = batch.sparkSession
            counts = _latest(spark, output_path, kind, batch_id) if batch_id else batch
            counts.write.mode("overwrite").parquet(f"{output_path}/snapshots/upto={batch_id}")

    return write


def _latest(spark: SparkSession, output_path: str, kind: str, before: int | None = None) -> DataFrame:
    """The newest snapshot (of those older than batch ``before``) with the updates after it."""
    keys = COUNT_KEYS[kind]
    snapshots = spark.read.parquet(f"{output_path}/snapshots")
    if before is not None:
        snapshots = snapshots.where(F.col("upto") < before)
    # Only the folder names are read for this.
    newest = snapshots.select(F.max("upto")).first()[0]
    updates = spark.read.parquet(f"{output_path}/updates").where(F.col("batch") > (-1 if newest is None else newest))
    rows = updates.select(*keys, "n")
    if newest is not None:
        rows = snapshots.where(F.col("upto") == newest).select(*keys, "n").unionAll(rows)
    return rows.groupBy(*keys).agg(F.max("n").alias("n"))


def start_running_counts(
    activities: DataFrame,
    kind: str,
    output_path: str,
    checkpoint_path: str,
    stop_lexicon: DataFrame | None = None,
    available_now: bool = True,
    interval: str | None = None,
    snapshot_batches: int = SNAPSHOT_BATCHES,
) -> StreamingQuery:
    """Keep running counts of ``kind`` ('authors', 'weeks', 'terms' or 'bigrams') up to date."""
    counts = running_counts(activities, kind, stop_lexicon)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_updates(output_path, kind, snapshot_batches))
    )
    return _trigger(writer, available_now, interval).start()


def read_running_counts(spark: SparkSession, output_path: str, kind: str) -> DataFrame:
    """The current counts written by :func:`start_running_counts`."""
    return _latest(spark, output_path, kind)
