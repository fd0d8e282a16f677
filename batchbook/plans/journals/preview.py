"""Dry run of the journal import: compute what it would post without publishing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from batchbook.functions.amounts import net_amount, sum_amounts
from batchbook.model import DEFAULT_OPTIONS, OPENING_ENTRY
from batchbook.operators.batches import (
    distinct_batch_ids,
    journal_batches,
    exclude_batches,
    waiting,
)
from batchbook.operators.joins import lookup
from batchbook.operators.journal_checks import validate_journals
from batchbook.operators.journal_posting import (
    build_entries,
    build_entry_lines,
    build_ledger_rows,
)
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables


def _get_accepted_journals(tables: Tables) -> DataFrame:
    batches = waiting(journal_batches(tables.import_batches))
    journals, violations = validate_journals(
        batches, tables.journal_lines, Masters(tables)
    )
    return exclude_batches(journals, distinct_batch_ids(violations))


def _build_accepted_entries(tables: Tables) -> DataFrame:
    return build_entries(
        _get_accepted_journals(tables), Masters(tables).series, DEFAULT_OPTIONS
    )


def journal_entry_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered entry for each valid journal, with its book, fiscal year and totals."""
    internal_columns = (
        "naming_series",
        "prefix",
        "number",
        "n_lines",
        "consecutive_from",
    )
    return _build_accepted_entries(Tables(spark, data_dir)).drop(*internal_columns)


def journal_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows of each valid journal, including ID, book, fiscal year and flags."""
    tables = Tables(spark, data_dir)
    return build_ledger_rows(
        tables.journal_lines, materialize(_build_accepted_entries(tables))
    )


def journal_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each valid journal, with their short IDs, positions and account types."""
    return build_entry_lines(
        journal_ledger_rows(spark, data_dir), Masters(Tables(spark, data_dir))
    )


def imported_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial balance of the valid journals by company, fiscal year and account."""
    tables = Tables(spark, data_dir)
    journals = _get_accepted_journals(tables).select(
        "batch_id", "company", "fiscal_year", "entry_type"
    )
    movements = tables.journal_lines.groupBy("batch_id", "account").agg(
        count("*").alias("n_lines"),
        sum_amounts("debit").alias("debit"),
        sum_amounts("credit").alias("credit"),
    )
    return (
        lookup(movements, journals, ["batch_id"], "inner")
        .groupBy("company", "fiscal_year", "account")
        .agg(
            count("*").alias("n_vouchers"),
            F.sum("n_lines").alias("n_lines"),
            sum_amounts("debit").alias("debit"),
            sum_amounts("credit").alias("credit"),
            sum_amounts(net_amount()).alias("net"),
            sum_amounts(when(col("entry_type") == OPENING_ENTRY, net_amount())).alias(
                "opening_net"
            ),
        )
    )
