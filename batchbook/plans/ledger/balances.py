"""Balances of the posted ledger: monthly balances, ageing and chart-of-accounts rollups."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    length,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from batchbook.functions.aggregates import merge_salt
from batchbook.functions.amounts import (
    TOTAL_TYPE,
    net_amount,
    zero_if_null,
    sum_amounts,
)
from batchbook.operators.hierarchy import roll_up
from batchbook.operators.joins import lookup, not_null
from batchbook.sources.books import open_snapshot
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables

# Inclusive minimum and maximum age in days for each bucket.
AGE_BUCKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, None),
}

PARTY_SKETCHES = "monthly_party_sketches"

# 2^15 registers give a standard error of about 0.6%.
SKETCH_LG_CONFIG_K = 15


def get_active_postings(tables: Tables) -> DataFrame:
    """Return the ledger rows that are not cancelled."""
    return tables.ledger_entries.where(~col("is_cancelled"))


def ledger_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening balance, movements and closing balance per company, book, account and month.

    Months without postings between an account's first and last active months are included.
    """
    return compute_monthly_balances(Tables(spark, data_dir).ledger_entries)


def compute_monthly_balances(ledger: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute `ledger_monthly_balances` for any ledger, with ``extra_aggs`` added per month."""
    account_key = ["company", "finance_book", "account"]
    measures = {
        "n_entries": count("*"),
        "debit": sum_amounts("debit"),
        "credit": sum_amounts("credit"),
    }
    measures |= extra_aggs
    active_months = (
        ledger.where(~col("is_cancelled"))
        .groupBy(*account_key, trunc("posting_date", "month").alias("active_month"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    # After the aggregation, each window partition has at most one row per calendar month.
    account_window = Window.partitionBy(*account_key).orderBy("active_month")
    fill_until = coalesce(
        add_months(lead("active_month").over(account_window), -1), "active_month"
    )
    balances = active_months.withColumns(
        {
            "closing": F.sum(net_amount()).over(account_window).cast(TOTAL_TYPE),
            "quiet_until": fill_until,
        }
    )
    n_gap_months = months_between("quiet_until", "active_month").cast("int")
    is_active = col("months_later") == 0
    movements = {name: when(is_active, col(name)).otherwise(0) for name in measures}
    return (
        balances.withColumn("months_later", explode(sequence(lit(0), n_gap_months)))
        .withColumns(movements)
        .select(
            *account_key,
            add_months("active_month", "months_later").alias("month"),
            "n_entries",
            (col("closing") - net_amount()).cast(TOTAL_TYPE).alias("opening"),
            "debit",
            "credit",
            "closing",
            *extra_aggs,
        )
    )


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute each customer's outstanding balance by age bucket on the ``as_of`` date.

    Payments settle the oldest charges first (FIFO). This only needs per-bucket totals, which
    avoids sorting each customer's postings.
    """
    tables = Tables(spark, data_dir)
    receivable_accounts = Masters(tables).accounts.where(
        col("account_type") == "Receivable"
    )
    postings = get_active_postings(tables).where(
        (col("posting_date") <= as_of)
        & (col("party_type") == "Customer")
        & col("party").isNotNull()
    )
    net = net_amount()
    age = datediff(lit(as_of), "posting_date")
    paid = sum_amounts(when(net < 0, -net))

    def sum_outstanding(min_age: int) -> Column:
        charged = sum_amounts(when((net > 0) & (age >= min_age), net))
        return greatest(charged - paid, lit(0))

    buckets = [
        (sum_outstanding(min_days) - (sum_outstanding(max_days + 1) if max_days else 0))
        .cast(TOTAL_TYPE)
        .alias(name)
        for name, (min_days, max_days) in AGE_BUCKETS.items()
    ]
    return (
        lookup(postings, receivable_accounts, ["account"], "left_semi")
        .groupBy("company", "party")
        .agg(
            sum_amounts(net).alias("balance"),
            *buckets,
            greatest(-sum_amounts(net), lit(0)).alias("unapplied"),
        )
    )


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ledger totals so that each account includes all of its descendants."""
    tables = Tables(spark, data_dir)
    accounts = Masters(tables).accounts
    account_totals = get_active_postings(tables).groupBy("account")
    account_totals = account_totals.agg(
        sum_amounts("debit").alias("debit"), sum_amounts("credit").alias("credit")
    )
    known_parents = accounts.select("account", "account").toDF(
        "parent_account", "parent"
    )
    nodes = (
        lookup(accounts, known_parents, ["parent_account"])
        .join(account_totals, "account", "left")
        .select(
            col("account").alias("node"),
            "parent",
            lit(1).cast("long").alias("n_accounts"),
            zero_if_null("debit").alias("debit"),
            zero_if_null("credit").alias("credit"),
        )
    )
    return roll_up(nodes, ["n_accounts", "debit", "credit"]).withColumnRenamed(
        "node", "account"
    )


def monthly_party_sketches(ledger: DataFrame) -> DataFrame:
    """Compute ``n_entries`` and a mergeable HLL sketch of parties per company and month."""
    party_key = concat_ws(":", length("party_type"), "party_type", "party")
    return (
        not_null(ledger, "party_type", "party")
        .select("*", trunc("posting_date", "month").alias("month"), merge_salt())
        .groupBy("company", "month", "lane")
        .agg(
            count("*").alias("n_entries"),
            hll_sketch_agg(party_key, SKETCH_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy("company", "month")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_active_parties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct parties per month, per year and overall from the monthly sketches."""
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("company", "period")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_parties"),
        )
    )


def approx_active_parties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct parties each company posts to per month, per year and overall.

    The monthly sketches are stored and merged for longer periods, without rescanning the ledger.
    """
    run = open_snapshot(spark, output_dir).begin()
    run.overwrite(
        PARTY_SKETCHES,
        monthly_party_sketches(get_active_postings(Tables(spark, data_dir))),
    )
    return estimate_active_parties(run.publish().read(PARTY_SKETCHES))
