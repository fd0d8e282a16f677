"""Chained imports: each import reads the previous one's output directory without modifying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, lit

from batchbook.functions.aggregates import array_size_or_zero
from batchbook.functions.amounts import zero_if_null
from batchbook.functions.text import empty_if_null
from batchbook.model import DEFAULT_OPTIONS, ImportOptions
from batchbook.plans.batches.dispatch import Dispatcher
from batchbook.plans.batches.housekeeping import import_result_reconciliation
from batchbook.plans.runs import get_latest_attempts
from batchbook.sources.attachments import Attachments
from batchbook.sources.books import Snapshot, open_snapshot
from batchbook.sources.scratch import new_scratch_path
from batchbook.sources.tables import Tables


def import_pending_jobs(
    tables: Tables, output_dir: str, cutoff: str | None, options: ImportOptions
) -> Snapshot:
    """Import the pending jobs submitted before the cutoff date (all if None), and publish."""
    is_due = col("submitted_at") < lit(cutoff).cast("timestamp_ntz")
    due_batches = tables.import_batches.where(is_due) if cutoff else None
    run = open_snapshot(tables.spark, output_dir).begin()
    Dispatcher(
        tables, Attachments(tables.import_files), options, chosen=due_batches
    ).import_jobs(run)
    return run.publish()


def import_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ImportOptions = DEFAULT_OPTIONS,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Import up to a cutoff date, import the rest from that snapshot, and reconcile every job.

    The two imports publish to the subdirectories ``closed`` and ``current``. The result is read
    from the latter as a regular input directory. It has each job's status, the attempts that the
    imports added, its voucher, and its reconciliation against the ledger and the orders.
    """
    base_dir = output_dir or new_scratch_path(spark, "handover")
    closed = import_pending_jobs(
        Tables(spark, data_dir), f"{base_dir}/closed", cutoff, options
    )
    current = import_pending_jobs(
        Tables(spark, closed.folder), f"{base_dir}/current", None, options
    )

    jobs = Tables(spark, current.folder).import_batches
    latest_attempts = get_latest_attempts(current).select(
        "batch_id", "n_attempts", "voucher_no"
    )
    findings = import_result_reconciliation(spark, current.folder).drop(
        "import_type", "status"
    )
    n_new_attempts = zero_if_null("n_attempts").cast("int")
    new_statuses = F.slice(
        "attempts.status", array_size("attempts") - n_new_attempts + 1, n_new_attempts
    )
    return (
        jobs.join(latest_attempts, "batch_id", "left")
        .join(findings, "batch_id")
        .select(
            "batch_id",
            "import_type",
            "status",
            array_size_or_zero("attempts").alias("n_attempts"),
            empty_if_null(array_join(new_statuses, ",")).alias("new_attempts"),
            "voucher_no",
            "n_ledger_rows",
            "n_current_orders",
            "finding",
        )
    )
