"""Diagnostic reports for correcting rejected journals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from batchbook.functions.aggregates import merge_salt
from batchbook.functions.amounts import TOTAL_TYPE, net_amount, sum_amounts
from batchbook.operators.joins import lookup, not_null, salted_lookup
from batchbook.operators.journal_checks import (
    REFERENCED_DOCTYPES,
    compute_journal_totals,
    find_unknown_names,
)
from batchbook.operators.sequences import running_sum, scan
from batchbook.operators.spelling import suggest_names
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

# Outlier detection requires at least MIN_HISTORY_ROWS postings on an account. The upper fence
# is IQR_MULTIPLIER interquartile ranges above the third quartile.
MIN_HISTORY_ROWS = 20
IQR_MULTIPLIER = 20

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_SIZE = 2048


def _find_missing_masters(tables: Tables) -> DataFrame:
    """Return each batch's unknown customers, suppliers and accounts, with the doctype as ``kind``."""
    unknown_names = find_unknown_names(tables.journal_lines, Masters(tables))
    return (
        unknown_names.where(col("value").isNotNull() & (col("field") != "party_type"))
        .replace(REFERENCED_DOCTYPES, subset=["field"])
        .withColumnRenamed("field", "kind")
    )


def unknown_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest master data name for each unknown customer, supplier or account."""
    tables = Tables(spark, data_dir)
    unknown_names = (
        _find_missing_masters(tables)
        .groupBy(col("kind").alias("scope"), "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    known_names = Masters(tables).known(
        {doctype: doctype for doctype in ("Customer", "Supplier", "Account")}
    )
    return suggest_names(
        unknown_names, known_names.withColumnRenamed("field", "scope")
    ).select(col("scope").alias("kind"), "value", "n_rows", "suggestion", "distance")


def missing_master_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the journals blocked by each missing master record, to prioritize which to create.

    ``n_sole_batches`` counts the journals that lack no other customer, supplier or account.
    """
    tables = Tables(spark, data_dir)
    missing_masters = materialize(_find_missing_masters(tables))
    blocked_batches = (
        missing_masters.groupBy("batch_id")
        .agg(count("*").alias("n_missing"))
        .join(compute_journal_totals(tables.journal_lines), "batch_id")
    )
    return (
        salted_lookup(
            missing_masters, blocked_batches, ["batch_id"], "inner", ["value"]
        )
        .groupBy("kind", "value")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_amounts("debit").alias("debit"),
            sum_amounts("credit").alias("credit"),
            count("*").alias("n_batches"),
            count_if(col("n_missing") == 1).alias("n_sole_batches"),
            F.sum("n_lines").alias("n_held_lines"),
        )
    )


def journal_imbalance_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines that could each account for a journal's entire imbalance.

    Removing a ``surplus_line``, swapping debit and credit on a ``wrong_side`` line or duplicating
    a ``missing_twin`` line would balance the journal.
    """
    lines = Tables(spark, data_dir).journal_lines
    exact_difference = (col("debit_sum") - col("credit_sum")).cast(TOTAL_TYPE)
    unbalanced = (
        compute_journal_totals(lines)
        .where(col("difference") != 0)
        .select("batch_id", exact_difference.alias("difference"))
    )
    net_amounts = lines.select(
        "batch_id", "name", "account", net_amount().cast(TOTAL_TYPE).alias("net")
    )
    net = col("net")
    difference = col("difference")
    cause = (
        when(net == difference, "surplus_line")
        .when(net + net == difference, "wrong_side")
        .when(net == -difference, "missing_twin")
    )
    return (
        salted_lookup(net_amounts, unbalanced, ["batch_id"], "inner", ["name"])
        .withColumn("cause", cause)
        .where(col("cause").isNotNull())
        .groupBy("batch_id", "cause", "name", "account", "net", "difference")
        .agg(count("*").alias("n_rows"))
    )


def journal_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines with amounts above their account's IQR fence, e.g. due to extra zeros.

    The quartiles are exact. They are computed from a cumulative count over each account's distinct
    amounts, which avoids collecting an account's history into a single partition.
    """
    tables = Tables(spark, data_dir)
    amount = F.abs(net_amount()).cast(TOTAL_TYPE).alias("amount")
    amount_counts = materialize(
        tables.ledger_entries.where(~col("is_cancelled") & (net_amount() != 0))
        .groupBy("account", amount)
        .agg(count("*").alias("n_postings"))
    )
    eligible_accounts = (
        amount_counts.groupBy("account")
        .agg(F.sum("n_postings").alias("n_history"))
        .where(col("n_history") >= MIN_HISTORY_ROWS)
    )
    ranked = scan(
        amount_counts, ["account"], ["amount"], {"rank": running_sum(col("n_postings"))}
    )
    q1, median, q3 = (
        F.min(when(col("rank") * 4 >= col("n_history") * quartile, col("amount")))
        for quartile in (1, 2, 3)
    )
    upper_fence = (q3 + (q3 - q1) * IQR_MULTIPLIER).cast(TOTAL_TYPE)
    account_fences = (
        lookup(ranked, eligible_accounts, ["account"], "inner")
        .groupBy("account")
        .agg(
            median.alias("median"),
            upper_fence.alias("fence"),
            F.max("n_history").alias("n_history"),
        )
    )
    lines = tables.journal_lines.select("batch_id", "name", "account", amount)
    lines_with_fence = salted_lookup(
        lines, account_fences, ["account"], "inner", ["batch_id", "name"]
    )
    return lines_with_fence.where(col("amount") > col("fence"))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of staged line amounts per account, for setting approval thresholds.

    Each quantile is an observed amount, with a rank error of about 0.1%.
    """
    lines = not_null(Tables(spark, data_dir).journal_lines, "account")
    amounts = lines.select(
        "account", merge_salt(), F.abs(net_amount()).cast(TOTAL_TYPE).alias("amount")
    )
    # Scale to integer millionths for the sketch; doubles would lose precision on large amounts.
    scaled_amount = (col("amount") * 1_000_000).cast("long")
    sketches = amounts.groupBy("account", "lane").agg(
        count("*").alias("n_lines"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        kll_sketch_agg_bigint(scaled_amount, SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(QUANTILES.values()))
    )
    return (
        sketches.groupBy("account")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("min_amount").alias("min_amount"),
            estimates.cast("array<decimal(19,0)>").alias("millionths"),
            F.max("max_amount").alias("max_amount"),
        )
        .select(
            "account",
            "n_lines",
            "min_amount",
            *[
                (col("millionths")[index] / 1_000_000).cast(TOTAL_TYPE).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
            "max_amount",
        )
    )
