"""Post reversing entries for duplicate journals in the ledger.

Nothing is deleted or cancelled. Each duplicate gets a numbered reversal voucher that copies its
rows with debit and credit swapped. The original posting dates are preserved, so the duplicate has
no net effect on any balance.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from batchbook.concurrency import run_in_parallel
from batchbook.functions.amounts import sum_amounts
from batchbook.functions.fingerprints import group_fingerprint, row_fingerprint
from batchbook.functions.naming import VOUCHER_DIGITS, line_id, voucher_prefix
from batchbook.operators.joins import not_null, salted_lookup
from batchbook.operators.journal_posting import reserve_entry_ids
from batchbook.operators.numbering import get_last_numbers, number_documents
from batchbook.operators.sequences import position, scan
from batchbook.plans.journals.store import LEDGER, open_ledger, post_to_ledger
from batchbook.plans.runs import (
    advance_series,
    get_current_series,
    read_latest_run_rows,
)
from batchbook.sources.books import Snapshot, open_snapshot, add_run_number
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

REVERSALS = "voucher_reversals"

# Columns compared to detect duplicates. Dates and line numbers are excluded.
POSTING_COLUMNS = (
    "company",
    "finance_book",
    "account",
    "party_type",
    "party",
    "debit",
    "credit",
)
CONTENT_KEY = ("fingerprint", "n_lines", "debit_sum")
VOUCHER_SORT_KEY = ("first_created", "voucher_no")


def get_unreversed_rows(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that are not cancelled, not reversals and not already reversed."""
    active_rows = ledger.where(~col("is_cancelled"))
    if "reverses" not in ledger.columns:
        return active_rows
    reversed_vouchers = (
        not_null(active_rows, "reverses")
        .select(col("reverses").alias("voucher_no"))
        .distinct()
    )
    non_reversal_rows = active_rows.where(col("reverses").isNull())
    return salted_lookup(
        non_reversal_rows, reversed_vouchers, ["voucher_no"], "left_anti", ["entry_id"]
    )


def find_duplicate_vouchers(postings: DataFrame) -> DataFrame:
    """Find vouchers with the same multiset of postings as an earlier one (``first_voucher_no``).

    Each voucher is reduced to a 128-bit fingerprint before the shuffle, so it can be of any size.
    """
    vouchers = postings.groupBy("voucher_no").agg(
        group_fingerprint(row_fingerprint(*map(col, POSTING_COLUMNS))).alias(
            "fingerprint"
        ),
        count("*").alias("n_lines"),
        sum_amounts("debit").alias("debit_sum"),
        F.min("creation").alias("first_created"),
    )
    vouchers = materialize(vouchers)
    first_voucher = min_by("voucher_no", struct(*VOUCHER_SORT_KEY)).alias(
        "first_voucher_no"
    )
    duplicate_groups = (
        vouchers.groupBy(*CONTENT_KEY)
        .agg(first_voucher, count("*").alias("n"))
        .where("n > 1")
    )
    return (
        salted_lookup(vouchers, duplicate_groups, CONTENT_KEY, "inner", ["voucher_no"])
        .where(col("voucher_no") != col("first_voucher_no"))
        .select("voucher_no", "first_voucher_no", "first_created", "n_lines")
    )


def assign_reversal_numbers(
    duplicates: DataFrame, series: DataFrame, reversal_date: date
) -> DataFrame:
    """Assign each duplicate a ``reversal_no``, as for a journal submitted on ``reversal_date``."""
    dated = duplicates.withColumn(
        "reversed_at", lit(reversal_date).cast("timestamp_ntz")
    )
    prefixed = dated.withColumn("prefix", voucher_prefix(col("reversed_at")))
    numbered = number_documents(prefixed, VOUCHER_SORT_KEY, series, VOUCHER_DIGITS)
    return numbered.withColumnRenamed("name", "reversal_no")


def build_reversal_rows(postings: DataFrame, reversals: DataFrame) -> DataFrame:
    """Build the ledger rows for the reversals, with the reversed voucher in ``reverses``."""
    reversal_lookup = reversals.select(
        "voucher_no", "reversal_no", "reversed_at", "first_entry_id"
    )
    rows_to_reverse = salted_lookup(
        postings.drop("run_no"), reversal_lookup, ["voucher_no"], "inner", ["entry_id"]
    )
    voucher_sizes = reversals.select("voucher_no", col("n_lines").alias("n_rows"))
    numbered = scan(
        rows_to_reverse,
        ["voucher_no"],
        ["line_idx", "entry_id"],
        {"place": position()},
        voucher_sizes,
    )
    reversal_columns = {
        "entry_id": col("first_entry_id") + (col("place") - 1),
        "voucher_no": col("reversal_no"),
        "line_idx": col("place"),
        "line_id": line_id(col("reversal_no"), col("place") + 1),
        "batch_id": lit(None).cast("long"),
        "creation": col("reversed_at"),
        "debit": col("credit"),
        "credit": col("debit"),
        "reverses": col("voucher_no"),
    }
    return numbered.withColumns(reversal_columns).drop(
        "place", *reversal_lookup.columns[1:]
    )


def double_posting_reversal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reversal_date: date = date(2025, 7, 1),
) -> DataFrame:
    """Reverse every voucher that duplicates an earlier one, and return each voucher's net totals.

    A voucher's rows are counted and summed together with its reversal's. Later runs exclude both,
    so a rerun posts nothing unless a new duplicate has been posted since.
    """
    tables = Tables(spark, data_dir)
    masters = Masters(tables)
    run = open_snapshot(spark, output_dir).begin()
    tables.feed(run)
    last_entry_id = open_ledger(run, tables)
    postings = get_unreversed_rows(run.read(LEDGER))
    numbered = assign_reversal_numbers(
        materialize(find_duplicate_vouchers(postings)),
        get_current_series(run, masters),
        reversal_date,
    )
    with_entry_ids = reserve_entry_ids(numbered, ["number"], last_entry_id)
    reversals = run.append(REVERSALS, add_run_number(run, with_entry_ids))
    run_in_parallel(
        spark,
        lambda: post_to_ledger(
            run, build_reversal_rows(postings, reversals), last_entry_id
        ),
        lambda: advance_series(run, masters, get_last_numbers(reversals)),
    )
    return _compute_voucher_net_totals(run.publish())


def _compute_voucher_net_totals(snapshot: Snapshot) -> DataFrame:
    vouchers = (
        snapshot.read(LEDGER)
        .where(~col("is_cancelled"))
        .groupBy(coalesce("reverses", "voucher_no").alias("voucher_no"))
        .agg(
            count("*").alias("n_rows"),
            sum_amounts("debit").alias("debit_sum"),
            sum_amounts("credit").alias("credit_sum"),
            count("reverses").alias("n_reversing"),
        )
    )
    total_columns = ("n_rows", "debit_sum", "credit_sum")
    return (
        vouchers.join(read_latest_run_rows(snapshot, REVERSALS), "voucher_no", "left")
        .where((col("n_reversing") == 0) | col("reversal_no").isNotNull())
        .withColumn("first_voucher_no", coalesce("first_voucher_no", "voucher_no"))
        .select("voucher_no", "first_voucher_no", "reversal_no", *total_columns)
    )
