"""Import jobs whose attachments arrive on a separate stream, before or after the job.

A stream-stream join detects when both have arrived. To keep its state small, it sees only batch
ids and job hashes; full job and file rows are published on arrival and read back once matched.
Neither side has a watermark, because late jobs and files must never be dropped.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from batchbook.concurrency import run_in_parallel
from batchbook.functions.amounts import zero_if_null
from batchbook.model import COMPLETED, DEFAULT_OPTIONS, ImportOptions
from batchbook.operators.batches import distinct_batch_ids, find_manifest_violations
from batchbook.operators.joins import lookup, not_null
from batchbook.plans.batches.dispatch import Dispatcher
from batchbook.plans.runs import get_latest_attempts
from batchbook.sources.attachments import Attachments
from batchbook.sources.books import Snapshot, Run, add_run_number
from batchbook.sources.partitions import BATCH_BLOOM_FILTER
from batchbook.sources.scratch import materialize
from batchbook.sources.staging import BatchSelection
from batchbook.sources.tables import Tables
from batchbook.streaming.backfill import backfill_together
from batchbook.streaming.publishing import publish_micro_batches

RECEIVED_JOBS = "received_jobs"
RECEIVED_FILES = "received_files"


def follow_jobs_and_files(
    jobs: DataFrame,
    files: DataFrame,
    folder: str,
    data_dir: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Import each job in the first micro-batch in which both the job and its file are available.

    Resending a job or file retries a failed job with the most recently received files.
    Completed jobs are never retried. Master data is reloaded for each micro-batch.
    """
    job_hash = xxhash64(to_json(struct(*jobs.columns))).alias("version")
    paired = jobs.select("batch_id", job_hash).join(
        files.select("batch_id"), "batch_id"
    )
    streams = {"job": jobs, "file": files, "pair": paired}
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            stream.select(struct("*").alias(event_type))
            for event_type, stream in streams.items()
        ],
    )

    def import_micro_batch(run: Run, micro_batch: DataFrame) -> None:
        micro_batch = materialize(micro_batch, run.spark)
        new_jobs, new_files, pairs = (
            not_null(micro_batch.select(f"{event_type}.*"), "batch_id")
            for event_type in streams
        )
        tables = Tables(run.spark, data_dir)
        tables.feed(run)
        run_in_parallel(
            run.spark,
            lambda: run.append(
                RECEIVED_JOBS, add_run_number(run, new_jobs), **BATCH_BLOOM_FILTER
            ),
            lambda: run.append(
                RECEIVED_FILES, add_run_number(run, new_files), **BATCH_BLOOM_FILTER
            ),
        )
        received_jobs = (
            BatchSelection(pairs)
            .narrow(run.read(RECEIVED_JOBS))
            .select(*jobs.columns, job_hash)
        )
        matched_jobs = lookup(received_jobs, pairs, pairs.columns, "left_semi").drop(
            "version"
        )
        ready_jobs = materialize(_get_latest_jobs(matched_jobs, "submitted_at"))
        tables = tables.replacing(import_batches=ready_jobs)
        Dispatcher(
            tables, _get_latest_files(run, ready_jobs), options, uploads_only=True
        ).import_jobs(run)

    return publish_micro_batches(events, folder, import_micro_batch).outputMode(
        "append"
    )


def get_pairing_status(snapshot: Snapshot) -> DataFrame:
    """Return one row per received batch with its import outcome or the reason it has not run."""
    jobs = _get_latest_jobs(snapshot.read(RECEIVED_JOBS).drop("attempts"), "run_no")
    rejected = distinct_batch_ids(find_manifest_violations(jobs)).withColumn(
        "is_refused", lit(True)
    )
    file_name = max_by("file_name", struct("run_no", "file_name")).alias("file_name")
    files = snapshot.read(RECEIVED_FILES).groupBy("batch_id").agg(file_name)
    attempts = (
        get_latest_attempts(snapshot)
        .withColumnRenamed("status", "outcome")
        .drop("import_type")
    )
    skip_reason = (
        when(col("status").isNull(), "no_job")
        .when(col("status") == COMPLETED, "Skipped")
        .when(col("is_refused"), "Refused")
        .when(col("file_name").isNull(), "no_file")
    )
    return (
        jobs.join(files, "batch_id", "full")
        .join(rejected, "batch_id", "left")
        .join(attempts, "batch_id", "left")
        .select(
            "batch_id",
            "import_type",
            "file_name",
            coalesce("outcome", skip_reason).alias("outcome"),
            zero_if_null("n_lines").alias("n_lines"),
            zero_if_null("n_attempts").alias("n_attempts"),
            "voucher_no",
        )
    )


def stream_late_attachments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Replay all jobs and files as two streams and return each batch's pairing status."""
    tables = Tables(spark, data_dir)
    build_writer = partial(follow_jobs_and_files, data_dir=data_dir, options=options)
    sources = [tables.import_batches, tables.import_files]
    return get_pairing_status(backfill_together(sources, build_writer, output_dir))


def _get_latest_jobs(jobs: DataFrame, order_by: str) -> DataFrame:
    """Return the latest version of each job according to the ``order_by`` column."""
    latest = F.max(struct(order_by, struct(*jobs.columns).alias("job"))).alias("last")
    return jobs.groupBy("batch_id").agg(latest).select("last.job.*")


def _get_latest_files(run: Run, jobs: DataFrame) -> Attachments:
    """Return the most recently received files for each job."""
    files = BatchSelection(jobs).narrow(run.read(RECEIVED_FILES))
    latest_runs = materialize(
        files.groupBy("batch_id").agg(F.max("run_no").alias("run_no"))
    )
    latest_files = lookup(files, latest_runs, ["batch_id", "run_no"], "left_semi")
    return Attachments(latest_files.drop("run_no"))
