"""Streaming aggregations over submitted jobs and their files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    min_by,
    octet_length,
    sha2,
    struct,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from batchbook.model import FAILED, SUBMISSION_SORT_KEY
from batchbook.operators.batches import order_batches
from batchbook.sources.tables import Tables
from batchbook.streaming.backfill import backfill
from batchbook.streaming.publishing import upsert_stream_to_table

UPLOAD_SLOTS = "upload_slots"
FILE_REGISTER = "file_register"
FAILURE_RATES = "failure_rates"

SESSION_GAP = "30 minutes"
UPLOADER_KEY = ("company", "customer")


def follow_uploads(jobs: DataFrame, folder: str) -> DataStreamWriter:
    """Aggregate each customer's order uploads into 30-minute slots for `merge_slots_into_sessions`.

    Session windows would have to drop late jobs to be updated in place; tumbling windows do not.
    A slot is too short to contain a session gap, so each slot belongs to exactly one session.
    """
    slots = (
        order_batches(jobs)
        .dropna(subset=list(UPLOADER_KEY))
        .groupBy(*UPLOADER_KEY, window("submitted_at", SESSION_GAP))
        .agg(
            F.min("submitted_at").alias("first_at"),
            F.max(struct(*SUBMISSION_SORT_KEY)).alias("last"),
            count("*").alias("n_uploads"),
        )
        .withColumn("slot", col("window.start"))
        .drop("window")
    )
    return upsert_stream_to_table(slots, folder, UPLOAD_SLOTS, [*UPLOADER_KEY, "slot"])


def merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    """Merge adjacent slots into sessions. A window partition has at most one row per 30 minutes."""
    uploader_window = Window.partitionBy(*UPLOADER_KEY).orderBy("slot")
    gap = col("first_at") - lag("last.submitted_at").over(uploader_window)
    return (
        slots.withColumn("starts_anew", gap > expr(f"INTERVAL {SESSION_GAP}"))
        .withColumn("session", count_if("starts_anew").over(uploader_window))
        .groupBy(*UPLOADER_KEY, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last")["submitted_at"].alias("last_at"),
            F.sum("n_uploads").alias("n_uploads"),
            F.max("last")["batch_id"].alias("last_batch_id"),
        )
        .drop("session")
    )


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each customer's order uploads into sessions with gaps of at most 30 minutes."""
    jobs = Tables(spark, data_dir).import_batches
    jobs = jobs.select("import_type", *UPLOADER_KEY, *SUBMISSION_SORT_KEY)
    return merge_slots_into_sessions(
        backfill(jobs, follow_uploads, output_dir).read(UPLOAD_SLOTS)
    )


def follow_files(files: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain upload statistics per content hash. File contents are never shuffled or stored."""
    file_stats = files.groupBy(sha2("content", 256).alias("sha256")).agg(
        F.max(octet_length("content")).cast("long").alias("n_bytes"),
        count("*").alias("n_uploads"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        min_by("file_name", "batch_id").alias("file_name"),
    )
    return upsert_stream_to_table(file_stats, folder, FILE_REGISTER, ["sha256"])


def stream_duplicate_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect byte-identical duplicate uploads, regardless of the time between them."""
    files = Tables(spark, data_dir).import_files
    return backfill(files, follow_files, output_dir).read(FILE_REGISTER)


def follow_attempts(jobs: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the attempt failure rate per import type in 7-day windows starting each midnight."""
    failure_rates = (
        jobs.select("import_type", inline("attempts"))
        .groupBy("import_type", window("start_date", "7 days", "1 day"))
        .agg(
            to_date("window.start").alias("window_start"),
            count("*").alias("n_attempts"),
            count_if(col("status") == FAILED).alias("n_failed"),
            count_if(col("finish_date").isNull()).alias("n_unfinished"),
        )
        .withColumn("failure_rate", col("n_failed") / col("n_attempts"))
        .drop("window")
    )
    return upsert_stream_to_table(
        failure_rates, folder, FAILURE_RATES, ["import_type", "window_start"]
    )


def stream_attempt_failure_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the attempt failure rate per import type over a 7-day sliding window."""
    jobs = Tables(spark, data_dir).import_batches.select("import_type", "attempts")
    return backfill(jobs, follow_attempts, output_dir).read(FAILURE_RATES)
