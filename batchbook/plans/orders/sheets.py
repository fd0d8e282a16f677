"""Standalone steps for loading order sheets into staging and reading staged cells back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from batchbook.functions.aggregates import array_size_or_zero
from batchbook.functions.amounts import zero_if_null, sum_amounts
from batchbook.model import FAILED, WORKBOOK_EXTENSIONS
from batchbook.operators.batches import distinct_batch_ids, order_batches
from batchbook.operators.order_cells import (
    FATES,
    bad_cells,
    ordered_cells,
    sheet_cells,
    unpivot_periods,
    with_batch_company,
)
from batchbook.plans.orders.importing import UNREADABLE_FILES
from batchbook.sources.attachments import Attachments
from batchbook.sources.books import open_snapshot, add_run_number
from batchbook.sources.staging import (
    ORDER_STAGING,
    read_batches,
    replace_batches,
    write_staging_table,
)
from batchbook.sources.tables import Tables
from batchbook.sources.workbooks import ATTRIBUTES, read_workbooks

BAD_CELLS = "bad_cells"
STAGED_CELLS = "order_cells_by_batch"


def order_workbook_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every uploaded workbook into text cells, with one row per sheet row and period.

    An unreadable file is quarantined and produces a single row with the error in ``problem``.
    """
    uploads = Attachments(Tables(spark, data_dir).import_files).ending_in(
        WORKBOOK_EXTENSIONS
    )
    sheets, read_errors = read_workbooks(uploads.contents(), with_blanks=True)
    run = open_snapshot(spark, output_dir).begin()
    read_errors = run.append(UNREADABLE_FILES, add_run_number(run, read_errors))
    run.publish()
    cells = unpivot_periods(sheets).select(
        "batch_id", "row_no", "period_no", *ATTRIBUTES, "label", "qty"
    )
    return cells.unionByName(
        read_errors.select("batch_id", "problem"), allowMissingColumns=True
    )


def order_sheet_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one cell per ordered quantity in each sheet, replacing the batch's existing cells."""
    tables = Tables(spark, data_dir)
    run = open_snapshot(spark, output_dir).begin()
    cells = ordered_cells(
        with_batch_company(tables.order_sheets, tables.import_batches, "left")
    )
    staged = replace_batches(
        run, ORDER_STAGING, distinct_batch_ids(tables.order_sheets), cells
    )
    run.publish()
    return staged


def sheet_cell_accounting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each sheet's cells by staging outcome, so that no quantity is silently dropped.

    Non-numeric cells are quarantined with their position and raw text.
    """
    sheets = Tables(spark, data_dir).order_sheets
    run = open_snapshot(spark, output_dir).begin()
    run.overwrite(BAD_CELLS, bad_cells(sheets))
    run.publish()

    sheet_sizes = sheets.groupBy("batch_id").agg(
        count("*").alias("n_rows"),
        F.sum(array_size_or_zero("periods")).alias("n_cells"),
    )
    measures = {f"n_{outcome}": count_if(col("fate") == outcome) for outcome in FATES}
    measures["kept_qty"] = sum_amounts(when(col("fate") == "kept", col("product_qty")))
    outcome_stats = sheet_cells(sheets).groupBy("batch_id")
    outcome_stats = outcome_stats.agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return sheet_sizes.join(outcome_stats, "batch_id", "left").withColumns(
        {name: zero_if_null(name) for name in measures}
    )


def staged_cells_for_retry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the staged cells of failed or interrupted order jobs so they can be corrected.

    The first call writes ``order_cells`` to the output directory, organized by batch. Later calls
    are read-only.
    """
    tables = Tables(spark, data_dir)
    snapshot = open_snapshot(spark, output_dir)
    if STAGED_CELLS not in snapshot:
        run = snapshot.begin()
        write_staging_table(run, STAGED_CELLS, tables.order_cells)
        snapshot = run.publish()
    retry_batches = (
        order_batches(tables.import_batches)
        .where(col("status").isin(FAILED, "Active"))
        .select("batch_id", "status", "submitted_by")
    )
    return read_batches(snapshot, STAGED_CELLS, retry_batches, "cell_id").select(
        "cell_id",
        *retry_batches.columns,
        "row_no",
        "product",
        "year_week",
        "product_qty",
    )
