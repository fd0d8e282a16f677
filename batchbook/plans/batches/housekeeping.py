"""Pre-import maintenance: purge stale staging rows and reconcile the output of earlier jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from batchbook.concurrency import run_in_parallel
from batchbook.functions.amounts import zero_if_null
from batchbook.model import COMPLETED, JOURNAL_IMPORT_TYPE, ORDER_IMPORT_TYPE
from batchbook.operators.batches import distinct_batch_ids, filter_input_to_batches
from batchbook.operators.joins import not_null, union_all
from batchbook.sources.books import Run, open_snapshot
from batchbook.sources.scratch import materialize
from batchbook.sources.staging import write_staging_table
from batchbook.sources.tables import Tables

# Maps each staging table to its row number column and the inputs that take precedence over it.
STAGING_TABLES = {
    "journal_lines": ("name", ["import_files"]),
    "order_cells": ("cell_id", ["import_files", "order_sheets"]),
}


def staging_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both staging tables without the rows of deleted, completed or re-uploaded jobs.

    Returns each staged batch with the ``reason`` it was purged, if any. No import would have read
    those rows, so the output directory can replace the input directory. Its tables are clustered
    by batch, so importing a few batches from it scans little other data.
    """
    tables = Tables(spark, data_dir)
    run = open_snapshot(spark, output_dir).begin()
    tables.feed(run)
    counts = run_in_parallel(
        spark,
        *[partial(_purge_staging_table, run, tables, name) for name in STAGING_TABLES]
    )
    run.publish()
    return union_all(*counts)


def _purge_staging_table(run: Run, tables: Tables, table: str) -> DataFrame:
    row_number_col, superseding_tables = STAGING_TABLES[table]
    rows = tables.whole(table)
    uploaded_batch_ids = union_all(
        *[getattr(tables, name).select("batch_id") for name in superseding_tables]
    )
    purge_reason = (
        when(col("status").isNull(), "deleted")
        .when(col("status") == COMPLETED, "completed")
        .when(col("is_uploaded"), "superseded")
    )
    batches = materialize(
        rows.groupBy("batch_id")
        .agg(count("*").alias("rows_before"))
        .join(tables.import_batches, "batch_id", "left")
        .join(
            distinct_batch_ids(uploaded_batch_ids).withColumn("is_uploaded", lit(True)),
            "batch_id",
            "left",
        )
        .select(
            lit(table).alias("source"),
            "batch_id",
            purge_reason.alias("reason"),
            "rows_before",
        )
    )
    retained_rows = filter_input_to_batches(
        rows, batches.where(col("reason").isNull()), row_number_col
    )
    written_counts = (
        write_staging_table(run, table, retained_rows).groupBy("batch_id").count()
    )
    return batches.join(written_counts, "batch_id", "left").select(
        *batches.columns, zero_if_null("count").alias("rows_after")
    )


def import_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile job status with the ledger and orders; flag lost, duplicate or unrecorded imports."""
    tables = Tables(spark, data_dir)
    ledger_counts = (
        not_null(tables.ledger_entries, "batch_id")
        .groupBy("batch_id")
        .agg(
            count_distinct("voucher_no").alias("n_vouchers"),
            count("*").alias("n_ledger_rows"),
        )
    )
    previous_batch_ids = coalesce("process_history.origin_process", array())
    source_batch_id = explode(array_union(array("origin_process"), previous_batch_ids))
    is_current = col("batch_id").eqNullSafe(col("origin_process"))
    order_counts = (
        not_null(
            tables.sales_orders.select(
                "origin_process", source_batch_id.alias("batch_id")
            ),
            "batch_id",
        )
        .groupBy("batch_id")
        .agg(
            count_if(is_current).alias("n_current_orders"),
            count_if(~is_current).alias("n_replaced_orders"),
        )
    )
    jobs = tables.import_batches.select("batch_id", "import_type", "status")
    jobs = (
        jobs.join(ledger_counts, "batch_id", "full")
        .join(order_counts, "batch_id", "full")
        .fillna(0)
    )

    import_type = col("import_type")
    is_completed = col("status") == COMPLETED
    has_vouchers = col("n_vouchers") > 0
    has_orders = col("n_current_orders") + col("n_replaced_orders") > 0
    is_wrong_type = (has_vouchers & (import_type != JOURNAL_IMPORT_TYPE)) | (
        has_orders & (import_type != ORDER_IMPORT_TYPE)
    )
    finding = (
        when(import_type.isNull(), "unknown_job")
        .when(is_wrong_type, "wrong_kind")
        .when((has_vouchers | has_orders) & ~is_completed, "unrecorded")
        .when(is_completed & ~has_vouchers & ~has_orders, "no_output")
        .when(col("n_vouchers") > 1, "posted_twice")
        .when(has_orders & (col("n_current_orders") == 0), "overwritten")
        .otherwise("ok")
    )
    return jobs.withColumn("finding", finding)
