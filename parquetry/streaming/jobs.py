"""Streaming conversions and counts with progress checkpoints.

Each job runs until the files present have been processed (``availableNow``) and can
be started again with the same checkpoint to take the files that landed since.

Keyed upserts are merge-on-read: every micro-batch writes its own folder
``batch=<id>`` exactly once (staged, then renamed into place; a replayed batch finds
its folder and writes nothing), and a reader keeps the winning record per key across
folders with the same windowed top-1 as the batch conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators.dedup import first_per_key
from parquetry.operators.documents import classify, conform, quarantine
from parquetry.plans.convert import members_of
from parquetry.session import apply_required_conf
from parquetry.sinks.parquet import write_once
from parquetry.sources.files import scan_documents
from parquetry.streaming.sources import ARCHIVE_SCHEMA, FILE_SCHEMA, read_stream

STATUS_METRICS = ("scanned", "malformed", "filtered", "mistyped", "kept")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


def status_counts_by_day(
    spark: SparkSession, source: str, checkpoint: str, output: str, root: str = S.DEFAULT_TREE_ROOT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running counts of scanned files per UTC day of modification time and status.

    The running totals live in the stream's state; each micro-batch writes the full
    table to its own folder and the latest folder is the answer. Late files count in
    their own day.
    """
    apply_required_conf(spark)
    stream = read_stream(spark, source, FILE_SCHEMA, max_files_per_trigger)
    counts = (
        classify(scan_documents(stream, root))
        .groupBy(F.to_date("modification_time").alias("day"), "status")
        .agg(F.count("*").alias("n"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, _batch_path(output, batch_id))

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return latest_snapshot(spark, output)


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Rows of the newest ``batch=<id>`` folder under ``output``."""
    df = spark.read.parquet(output)
    last = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == last).drop("batch")


def windowed_counts_with_watermark(
    spark: SparkSession, source: str, checkpoint: str, output: str, root: str = S.DEFAULT_TREE_ROOT,
    window: str = "1 hour", watermark: str = "1 day", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scanned files per event-time window of modification time, with the latest count of each.

    Every batch writes the windows it changed, open ones included. Files arriving after the watermark passed their window are dropped; the state for
    closed windows is freed, so it stays bounded however long the stream runs.
    """
    apply_required_conf(spark)
    stream = read_stream(spark, source, FILE_SCHEMA, max_files_per_trigger)
    counts = (
        scan_documents(stream, root)
        .withWatermark("modification_time", watermark)
        .groupBy(F.window("modification_time", window).alias("w"))
        .agg(F.count("*").alias("n_files"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_files")
    )
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, _batch_path(output, batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    changes = spark.read.parquet(output)
    return changes.groupBy("window_start", "window_end").agg(F.max_by("n_files", "batch").alias("n_files"))


def convert_upsert(
    spark: SparkSession, source: str, checkpoint: str, output: str, root: str = S.DEFAULT_TREE_ROOT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Convert arriving document files and keep one record per key current.

    Per micro-batch: kept records (already reduced to one per key within the batch),
    the quarantine of rejected files with their bytes, and the funnel counts, each in
    its own ``batch=<id>`` folder. Returns the current keyed dataset.
    """
    apply_required_conf(spark)
    stream = classify(scan_documents(read_stream(spark, source, FILE_SCHEMA, max_files_per_trigger), root))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only the quarantine needs the files' bytes; those of kept files are not stored again.
        batch = batch.withColumn("content", F.when(F.col("status") != S.KEPT, F.col("content"))).persist()
        try:
            recs = conform(batch, keep=("path",))
            recs = first_per_key(recs, S.KEY, ["path"], null_tiebreak=["path"])
            write_once(recs, _batch_path(f"{output}/records", batch_id))
            write_once(quarantine(batch), _batch_path(f"{output}/quarantine", batch_id))
            st = F.col("status")
            counts = batch.agg(F.count("*").alias("scanned"), *[F.count_if(st == s).alias(s) for s in S.STATUSES])
            write_once(counts, _batch_path(f"{output}/funnel", batch_id))
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    return current_records(spark, f"{output}/records")


def current_records(
    spark: SparkSession, records: str, key: Sequence[str] = (S.KEY,), order_by: Sequence[str] = ("path",)
) -> DataFrame:
    """The winning record per key over all batch folders under ``records``; null keys all stay."""
    df = spark.read.parquet(records).drop("batch")
    return first_per_key(df, list(key), list(order_by), null_tiebreak=list(order_by))


def funnel_per_batch(spark: SparkSession, output: str) -> DataFrame:
    """The status counts of every micro-batch of ``convert_upsert``."""
    return spark.read.parquet(f"{output.rstrip('/')}/funnel")


def archive_conversion(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    by_uri: bool = False,
) -> DataFrame:
    """Convert arriving yearly archives into records per year, one per key within a year.

    The year is the first member path segment when it is four digits. Unreadable
    archives are written to ``unreadable/batch=<id>`` and add no records. With ``by_uri``
    each archive is streamed from its ``archive_uri``, so it may be larger than one value can be.
    """
    apply_required_conf(spark)
    archives = read_stream(spark, source, ARCHIVE_SCHEMA, max_files_per_trigger)
    archives = archives.drop("content") if by_uri else archives
    first = F.substring_index(F.col("path"), "/", 1)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = members_of(batch).persist()
        try:
            write_once(
                batch.where(F.col("error").isNotNull()).select("archive_uri", "error"),
                _batch_path(f"{output}/unreadable", batch_id),
            )
            docs = batch.where(
                F.col("error").isNull() & F.col("is_document") & (F.instr("path", "/") > 0) & first.rlike(r"^[0-9]{4}$")
            ).select("archive_uri", "path", first.cast("int").alias("year"), "content")
            docs = docs.repartition("archive_uri", "path")
            recs = conform(classify(docs), keep=("archive_uri", "path", "year"))
            recs = first_per_key(recs, ["year", S.KEY], ["archive_uri", "path"], null_tiebreak=["archive_uri", "path"])
            write_once(recs, _batch_path(f"{output}/records", batch_id))
        finally:
            batch.unpersist()

    _run(archives.writeStream.foreachBatch(write), checkpoint)
    cur = current_records(spark, f"{output}/records", key=("year", S.KEY), order_by=("archive_uri", "path"))
    return cur.select(*S.RECORD_FIELDS, "year")
