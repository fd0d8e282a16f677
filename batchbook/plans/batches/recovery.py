"""Crash recovery tests: import incrementally, crash one run between two writes, and restart it.

They verify on real storage that a crashed run is invisible to readers, and that the next run
needs only the published tables to produce the same result as one uninterrupted import.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from batchbook.functions.amounts import zero_if_null
from batchbook.plans.journals.importing import import_staged_journals
from batchbook.plans.journals.store import LEDGER, posted_rows
from batchbook.plans.orders.importing import import_order_sheets
from batchbook.plans.orders.store import read_order_totals
from batchbook.plans.runs import get_latest_attempts
from batchbook.sources.books import Snapshot, Run, open_snapshot
from batchbook.sources.tables import SERIES, Tables


class SimulatedCrash(Exception):
    """The failure injected by a recovery test."""


class FaultInjectingRun(Run):
    """A run that raises ``SimulatedCrash`` just before writing to a given table."""

    def __init__(self, snapshot: Snapshot, stop_before: str):
        super().__init__(snapshot)
        self._stop_before = stop_before

    def own_folder(self, table: str, fresh: bool = True) -> str:
        if table == self._stop_before:
            raise SimulatedCrash(f"stopped before writing {table}")
        return super().own_folder(table, fresh)


def run_recovery_test(
    snapshot: Snapshot,
    data_dir: str,
    job: Callable[[Run, Tables], None],
    cutoffs: Sequence[str],
    stop_before: str,
) -> Snapshot:
    """Run a job on the batches submitted before each cutoff date, and then on all batches.

    The run for the last cutoff crashes just before writing the table ``stop_before``, and is
    then restarted.
    """
    spark = snapshot.spark
    output_dir = snapshot.folder
    batches = Tables(spark, data_dir).import_batches
    for cutoff in (*cutoffs, None):
        submitted_batches = batches
        if cutoff:
            submitted_batches = batches.where(
                col("submitted_at") < lit(cutoff).cast("timestamp_ntz")
            )
        tables = Tables(spark, data_dir, import_batches=submitted_batches)
        if cutoff == cutoffs[-1]:
            with suppress(SimulatedCrash):
                job(
                    FaultInjectingRun(open_snapshot(spark, output_dir), stop_before),
                    tables,
                )
        run = open_snapshot(spark, output_dir).begin()
        job(run, tables)
        run.publish()
    return open_snapshot(spark, output_dir)


def journal_import_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-07-01", "2025-01-01"),
) -> DataFrame:
    """Crash the journal import between entry and ledger writes, restart, and return each batch."""
    snapshot = open_snapshot(spark, output_dir)
    snapshot = run_recovery_test(
        snapshot, data_dir, import_staged_journals, cutoffs, stop_before=LEDGER
    )
    ledger_counts = (
        posted_rows(snapshot).groupBy("batch_id").agg(count("*").alias("n_ledger_rows"))
    )
    return (
        get_latest_attempts(snapshot)
        .select("batch_id", "status", "n_attempts", "voucher_no")
        .join(ledger_counts, "batch_id", "left")
        .withColumn("n_ledger_rows", zero_if_null("n_ledger_rows"))
    )


def order_import_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-01-01", "2025-01-01"),
) -> DataFrame:
    """Crash the order import between order and counter writes, restart, and return each order."""
    snapshot = open_snapshot(spark, output_dir)
    snapshot = run_recovery_test(
        snapshot, data_dir, import_order_sheets, cutoffs, stop_before=SERIES
    )
    return read_order_totals(snapshot).select(
        "name", "origin_process", "sync_status", "is_updated", "n_items", "n_history"
    )
