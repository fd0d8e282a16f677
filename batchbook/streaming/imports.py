"""Streaming import of journals and order workbooks, triggered by job submission."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from batchbook.model import DEFAULT_OPTIONS, ImportOptions
from batchbook.plans.batches.dispatch import Dispatcher
from batchbook.plans.runs import get_latest_attempts
from batchbook.sources.attachments import find_attachments
from batchbook.sources.books import Run
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables
from batchbook.streaming.backfill import backfill
from batchbook.streaming.publishing import publish_micro_batches


def follow_jobs(
    jobs: DataFrame,
    folder: str,
    data_dir: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    attachments_dir: str | None = None,
) -> DataStreamWriter:
    """Run one import per micro-batch of jobs, starting from the previous run's counters and orders.

    Attachments and master data are reloaded for each micro-batch. A job's file must exist when the
    job arrives; otherwise the job stays pending. Use `follow_jobs_and_files` to handle late files.
    """

    def import_micro_batch(run: Run, micro_batch: DataFrame) -> None:
        tables = Tables(
            run.spark, data_dir, import_batches=materialize(micro_batch, run.spark)
        )
        attachments = find_attachments(tables, attachments_dir)
        Dispatcher(tables, attachments, options, uploads_only=True).import_jobs(run)

    return publish_micro_batches(jobs, folder, import_micro_batch)


def import_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Import all uploaded files through the job stream and return each job's final status.

    Journals are numbered without gaps, in job arrival order.
    """
    jobs = Tables(spark, data_dir).import_batches
    snapshot = backfill(
        jobs, partial(follow_jobs, data_dir=data_dir, options=options), output_dir
    )
    return get_latest_attempts(snapshot).select(
        "batch_id", "import_type", "status", "n_lines", "n_attempts", "voucher_no"
    )
