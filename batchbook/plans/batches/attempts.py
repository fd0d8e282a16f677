"""Summaries of the attempt logs of submitted jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
)

from batchbook.functions.aggregates import array_size_or_zero
from batchbook.functions.amounts import zero_if_null
from batchbook.model import COMPLETED, FAILED
from batchbook.sources.tables import Tables


def count_attempts(status: str) -> Column:
    """Count a job's attempts with the given status."""
    return array_size_or_zero(
        F.filter("attempts", lambda attempt: attempt["status"] == status)
    )


def _recency_key(attempt: Column, offset: Column) -> Column:
    end_time = coalesce(attempt["finish_date"], attempt["start_date"])
    return struct(end_time.alias("ended"), offset.alias("offset"))


def _add_duration(micros: Column, attempt: Column) -> Column:
    seconds = (attempt["finish_date"] - attempt["start_date"]).cast("decimal(19,6)")
    return micros + zero_if_null((seconds * 1_000_000).cast("long"))


def attempt_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest outcome, attempt counts and run time, and flag status mismatches.

    The log is unsorted. The latest attempt is chosen by finish time, falling back to start time
    for attempts that never finished.
    """
    last_attempt = get(
        "attempts", array_max(transform("attempts", _recency_key))["offset"]
    )
    status_differs = coalesce(col("last.status") != col("status"), lit(False))
    batches = Tables(spark, data_dir).import_batches.withColumn("last", last_attempt)
    return batches.select(
        "batch_id",
        array_size_or_zero("attempts").alias("n_attempts"),
        count_attempts(FAILED).alias("n_failed"),
        count_attempts(COMPLETED).alias("n_completed"),
        col("last.status").alias("last_status"),
        col("last.result_message").alias("last_message"),
        zero_if_null(aggregate("attempts", lit(0).cast("long"), _add_duration)).alias(
            "busy_micros"
        ),
        status_differs.alias("status_differs"),
        (count_attempts(COMPLETED) > 1).alias("imported_twice"),
    )
