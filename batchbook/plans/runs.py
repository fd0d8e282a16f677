"""Steps shared by all import runs: select pending batches, log attempts and publish results."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from batchbook.concurrency import run_in_parallel
from batchbook.model import COMPLETED, FAILED
from batchbook.operators.batches import (
    filter_to_batches,
    prefilter_to_batches,
    exclude_batches,
    waiting,
)
from batchbook.operators.checks import add_verdicts
from batchbook.operators.joins import union_all
from batchbook.operators.numbering import merge_counters
from batchbook.sizing import fits_broadcast
from batchbook.sources.books import Snapshot, Run, open_snapshot, add_run_number
from batchbook.sources.masters import MASTER_KEY_COLUMNS, Masters
from batchbook.sources.partitions import upsert
from batchbook.sources.staging import BatchSelection
from batchbook.sources.tables import IMPORTED_JOBS, RUN_LOG, SERIES, Tables

REJECTIONS = "rejections"


class ImportSource(NamedTuple):
    """A set of batches read from the same input source.

    Attributes:
        batches: The batches to import.
        rows: Their journal lines or order cells. May include rows from other batches, which
            are dropped after aggregation.
        violations: Violations found while reading the input.
        is_unstaged: Whether the rows were read directly from files and still need to be staged.
    """

    batches: DataFrame
    rows: DataFrame
    violations: Sequence[DataFrame] = ()
    is_unstaged: bool = False


def load_staged_source(batches: DataFrame, tables: Tables, table: str) -> ImportSource:
    """Build an `ImportSource` from the batches and their rows in an input table.

    Rows from other batches are pruned or filtered during the scan. If there are too many batches to
    broadcast, filtering is deferred until after aggregation, which is cheaper than shuffling the rows.
    """
    return ImportSource(batches, tables.near(table, BatchSelection(batches)))


def load_referenced_masters(
    sources: Sequence[ImportSource],
    tables: Tables,
    row_fields: Sequence[str],
    batch_fields: Sequence[str] = (),
    required_masters: Collection[str] = MASTER_KEY_COLUMNS,
    names_per_batch: int = 1,
) -> Masters:
    """Return the `Masters.excerpt` for the names in the given row and batch fields of the sources.

    Collecting the names requires a full scan of the rows. If the estimated ``names_per_batch`` names
    per batch would be too many to broadcast, the scan is skipped and the masters are not filtered.
    """
    masters = Masters(tables)
    if not all(
        fits_broadcast(source.batches.select("batch_id"), names_per_batch)
        for source in sources
    ):
        return masters
    dfs_with_fields = [(source.rows, row_fields) for source in sources]
    dfs_with_fields += [
        (source.batches, batch_fields) for source in sources if batch_fields
    ]
    name_dfs = [
        df.select(explode(array(*fields)).alias("name"))
        for df, fields in dfs_with_fields
    ]
    return masters.excerpt(union_all(*name_dfs), required_masters)


def filter_to_source(
    df: DataFrame, source: ImportSource, sources: Sequence[ImportSource]
) -> DataFrame:
    """Filter rows that span all ``sources`` to the batches of ``source``."""
    return df if len(sources) == 1 else filter_to_batches(df, source.batches)


class ImportResult(NamedTuple):
    """The output of a journal or order import, used to finalize the run.

    Attributes:
        attempts: One row per batch, from `build_attempt_log`.
        counters: The new last_number of each prefix that was used.
    """

    attempts: DataFrame
    counters: DataFrame


def load_pending_jobs(run: Run, tables: Tables) -> DataFrame:
    """Initialize the run from the input tables and return the jobs that are not yet completed."""
    tables.feed(run)
    jobs = waiting(tables.import_batches).drop("attempts")
    if IMPORTED_JOBS not in run:
        return jobs
    return exclude_batches(
        jobs, run.read(IMPORTED_JOBS).where(col("status") == COMPLETED)
    )


def open_trial_snapshot(spark: SparkSession, output_dir: str | None) -> Snapshot:
    """Open a snapshot for unvalidated results, which must never be mixed with an import's output."""
    snapshot = open_snapshot(spark, output_dir)
    if RUN_LOG in snapshot:
        raise ValueError(
            f"{output_dir} holds the books of an import; choose another folder"
        )
    return snapshot


def get_current_series(snapshot: Snapshot, masters: Masters) -> DataFrame:
    """Return the last published counters, falling back to the master data before the first run."""
    return snapshot.read(SERIES) if SERIES in snapshot else masters.series


def advance_series(run: Run, masters: Masters, counters: DataFrame) -> None:
    """Upsert the used counters. The first run also copies the unused ones from the master data."""
    if SERIES not in run:
        counters = merge_counters(counters, masters.series)
    upsert(run, SERIES, counters, ["prefix"])


def write_rejections(run: Run, *violations: DataFrame) -> DataFrame:
    """Append violations to the rejection report and return the written rows."""
    return run.append(REJECTIONS, add_run_number(run, union_all(*violations)))


def build_attempt_log(
    batches: DataFrame, import_type: str, rejections: DataFrame
) -> DataFrame:
    """Build one run log row per batch. ``batches`` must have n_documents, n_lines and voucher_no."""
    accepted = col("accepted")
    success_message = format_string(
        "Imported %d lines into %s",
        "n_lines",
        coalesce("voucher_no", format_string("%d orders", "n_documents")),
    )
    rejection_message = concat(lit("Rejected: "), "failed_rules")
    return add_verdicts(batches, rejections).select(
        "batch_id",
        lit(import_type).alias("import_type"),
        when(accepted, COMPLETED).otherwise(FAILED).alias("status"),
        when(accepted, success_message)
        .otherwise(rejection_message)
        .alias("result_message"),
        when(accepted, col("n_documents"))
        .otherwise(0)
        .cast("long")
        .alias("n_documents"),
        when(accepted, col("n_lines")).otherwise(0).alias("n_lines"),
        "voucher_no",
    )


def finalize_run(run: Run, tables: Tables, results: Sequence[ImportResult]) -> None:
    """Write the counters and the run log, and upsert each job with its new status and attempt."""
    attempts = union_all(*[result.attempts for result in results]).withColumns(
        {
            "start_date": _to_timestamp_ntz(run.started_at),
            "finish_date": _to_timestamp_ntz(datetime.now(UTC)),
        }
    )
    counters = union_all(*[result.counters for result in results])
    run_in_parallel(
        run.spark,
        lambda: _upsert_jobs(
            run,
            tables.import_batches,
            run.append(RUN_LOG, add_run_number(run, attempts)),
        ),
        lambda: advance_series(run, Masters(tables), counters),
    )


def _upsert_jobs(run: Run, jobs: DataFrame, attempt_log: DataFrame) -> None:
    attempt = struct("status", "start_date", "finish_date", "result_message").alias(
        "attempt"
    )
    attempted_jobs = jobs.join(attempt_log.select("batch_id", attempt), "batch_id")
    history_columns = ["attempts"] if "attempts" in jobs.columns else []
    if IMPORTED_JOBS in run:
        saved_attempts = run.read(IMPORTED_JOBS).select(
            "batch_id", col("attempts").alias("saved")
        )
        attempted_jobs = attempted_jobs.join(
            prefilter_to_batches(saved_attempts, attempt_log), "batch_id", "left"
        )
        history_columns.insert(0, "saved")
    attempts = concat(coalesce(*history_columns, array()), array("attempt"))
    attempted_jobs = attempted_jobs.withColumns(
        {"status": col("attempt.status"), "attempts": attempts}
    )
    upsert(run, IMPORTED_JOBS, attempted_jobs.drop("attempt", "saved"), ["batch_id"])


def _to_timestamp_ntz(timestamp: datetime) -> Column:
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def read_latest_run_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the rows that the latest run appended to a log table."""
    return snapshot.read(table).where(col("run_no") == snapshot.run_no)


def get_latest_attempts(snapshot: Snapshot) -> DataFrame:
    """Return the latest attempt for each batch in the run log, along with ``n_attempts``."""
    run_log = snapshot.read(RUN_LOG)
    attempt = struct(*run_log.drop("batch_id").columns)
    return (
        run_log.groupBy("batch_id")
        .agg(max_by(attempt, "run_no").alias("last"), count("*").alias("n_attempts"))
        .select("batch_id", "last.*", "n_attempts")
    )
