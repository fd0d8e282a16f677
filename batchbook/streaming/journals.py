"""Streaming aggregations over journal lines and ledger entries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from batchbook.functions.amounts import round_to_cents, net_amount, sum_amounts
from batchbook.observing import write_with_metrics
from batchbook.operators.joins import lookup, prefilter_by_keys
from batchbook.sources.books import Run
from batchbook.sources.masters import Masters
from batchbook.sources.partitions import upsert
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables
from batchbook.streaming.backfill import backfill
from batchbook.streaming.publishing import upsert_stream_to_table, publish_micro_batches

JOURNAL_STATES = "journal_states"
ACCOUNT_BALANCES = "account_balances"
SEEN_POSTINGS = "seen_postings"

# Deduplication key: ledger rows that match on all of these columns are the same posting.
POSTING_COLUMNS = (
    "voucher_no",
    "line_idx",
    "company",
    "account",
    "posting_date",
    "debit",
    "credit",
)
BALANCE_KEY = ("company", "account", "month")


def follow_journal_lines(
    lines: DataFrame, folder: str, masters: Masters
) -> DataStreamWriter:
    """Maintain each journal's debit and credit sums and whether they match its header totals."""
    companies = masters.companies.select("company", lit(True).alias("is_header"))
    journals = (
        lookup(lines, companies, ["company"])
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_lines"),
            count("is_header").alias("n_headers"),
            sum_amounts("debit").alias("debit_sum"),
            sum_amounts("credit").alias("credit_sum"),
            F.max(when(col("is_header"), col("total_debit"))).alias("total_debit"),
            F.max(when(col("is_header"), col("total_credit"))).alias("total_credit"),
        )
    )
    totals_match = (round_to_cents("total_debit") == round_to_cents("debit_sum")) & (
        round_to_cents("total_credit") == round_to_cents("credit_sum")
    )
    state = (
        when(col("n_headers") == 0, "no_header")
        .when(col("n_headers") > 1, "several_headers")
        .when(totals_match, "complete")
        .otherwise("open")
    )
    states = journals.withColumn("state", state).drop("total_debit", "total_credit")
    return upsert_stream_to_table(states, folder, JOURNAL_STATES, ["batch_id"])


def stream_journal_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream journal lines incrementally and return each journal's completeness state."""
    tables = Tables(spark, data_dir)
    lines = tables.journal_lines.select(
        "batch_id", "company", "total_debit", "total_credit", "debit", "credit"
    )
    build_writer = partial(follow_journal_lines, masters=Masters(tables))
    return backfill(lines, build_writer, output_dir).read(JOURNAL_STATES)


def follow_ledger(ledger: DataFrame, folder: str) -> DataStreamWriter:
    """Add each posting to its monthly account balance exactly once, even if duplicated or late.

    The stream itself is stateless. Previously seen postings are stored in a published table sorted
    by month, so a micro-batch reads only the row groups for the months it affects.
    """
    postings = ledger.where(~col("is_cancelled")).select(*POSTING_COLUMNS)
    return publish_micro_batches(postings, folder, _add_postings)


def _sum_balances(df: DataFrame) -> DataFrame:
    return df.groupBy(*BALANCE_KEY).agg(
        F.sum("n_postings").alias("n_postings"),
        sum_amounts("debit").alias("debit"),
        sum_amounts("credit").alias("credit"),
        sum_amounts(net_amount()).alias("net"),
    )


def _record_new_postings(run: Run, piece: DataFrame) -> DataFrame:
    """Append postings not seen in earlier micro-batches and return them with their ``month``."""
    postings = piece.withColumn("month", trunc("posting_date", "month")).distinct()
    if SEEN_POSTINGS in run:
        write_fn = partial(materialize, spark=run.spark)
        postings, metrics = write_with_metrics(
            postings, write_fn, months=collect_set("month")
        )
        seen = run.read(SEEN_POSTINGS).where(col("month").isin(metrics["months"]))
        seen = prefilter_by_keys(seen, postings.select("voucher_no"))
        postings = postings.join(seen, list(POSTING_COLUMNS), "left_anti")
    sorted_postings = postings.hint("rebalance", "month").sortWithinPartitions("month")
    return run.append(SEEN_POSTINGS, sorted_postings)


def _add_postings(run: Run, piece: DataFrame) -> None:
    balances = _sum_balances(
        _record_new_postings(run, piece).withColumn("n_postings", lit(1))
    )
    if ACCOUNT_BALANCES in run:
        deltas = materialize(balances)
        existing = run.read(ACCOUNT_BALANCES).join(
            deltas, list(BALANCE_KEY), "left_semi"
        )
        balances = _sum_balances(deltas.unionByName(existing))
    upsert(run, ACCOUNT_BALANCES, balances, BALANCE_KEY)


def stream_ledger_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly account totals from a stream of ledger rows, ignoring duplicates."""
    ledger = Tables(spark, data_dir).ledger_entries.select(
        *POSTING_COLUMNS, "is_cancelled"
    )
    return backfill(ledger, follow_ledger, output_dir).read(ACCOUNT_BALANCES)
