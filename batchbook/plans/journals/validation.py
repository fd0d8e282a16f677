"""Validation reports for staged journals: overall verdicts and individual check results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode,
    split,
    to_date,
    trunc,
)

from batchbook.functions.amounts import TOTAL_TYPE, round_to_cents, net_amount
from batchbook.operators import journal_checks as checks
from batchbook.operators.batches import journal_batches, waiting
from batchbook.operators.checks import to_violations, add_verdicts
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables


def journal_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every journal batch, regardless of status, and list its failed rules."""
    tables = Tables(spark, data_dir)
    batches = journal_batches(tables.import_batches)
    journals, violations = checks.validate_journals(
        batches, tables.journal_lines, Masters(tables)
    )
    return add_verdicts(journals.select("batch_id", "n_lines"), violations)


def journal_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed rule and offending value in the pending journals."""
    tables = Tables(spark, data_dir)
    batches = waiting(journal_batches(tables.import_batches))
    _, violations = checks.validate_journals(
        batches, tables.journal_lines, Masters(tables)
    )
    return violations


def journal_rejection_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per company, month and rule, and how often it is the only failed rule."""
    jobs = Tables(spark, data_dir).import_batches.select(
        "batch_id", "company", trunc(to_date("submitted_at"), "month").alias("month")
    )
    # An accepted batch explodes to one row with rule '', so it counts towards the monthly total.
    batch_rules = (
        journal_verdicts(spark, data_dir)
        .where(col("n_lines") > 0)
        .join(jobs, "batch_id")
        .select("*", posexplode(split("failed_rules", ",")).alias("offset", "rule"))
    )
    rule_counts = batch_rules.groupBy("company", "month", "rule").agg(
        count("*").alias("n_failed"),
        count_if(col("rule") == col("failed_rules")).alias("n_only"),
        F.sum("n_lines").alias("n_lines"),
        count_if(col("offset") == 0).alias("n_batches"),
    )
    month_window = Window.partitionBy("company", "month")
    return (
        rule_counts.withColumn("n_batches", F.sum("n_batches").over(month_window))
        .where(col("rule") != "")
        .withColumn("share", col("n_failed") / col("n_batches"))
    )


def journal_header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged journal's header with its book, fiscal year and check results."""
    tables = Tables(spark, data_dir)
    masters = Masters(tables)
    lines = tables.journal_lines
    jobs = checks.select_job_details(tables.import_batches)
    journals = checks.profile_journals(lines, masters).join(jobs, "batch_id", "left")
    return checks.resolve_headers(journals, masters).select(
        "batch_id",
        "n_headers",
        "company",
        "posting_date",
        "finance_book",
        "book_ok",
        "fiscal_year",
        "series_ok",
        "totals_ok",
        "matches_batch",
    )


def journal_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced party types, customers, suppliers and accounts missing from master data."""
    tables = Tables(spark, data_dir)
    unknown_references = checks.find_unknown_names(
        tables.journal_lines, Masters(tables)
    )
    return to_violations(unknown_references, col("field"), "value")


def journal_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each journal's debits equal its credits and its declared total, to the cent."""
    tables = Tables(spark, data_dir)
    declared_debit = round_to_cents("total_debit")
    debit_sum = round_to_cents("debit_sum")
    return checks.profile_journals(tables.journal_lines, Masters(tables)).select(
        "batch_id",
        "n_lines",
        debit_sum.cast("decimal(28,2)").alias("debit_sum"),
        round_to_cents("credit_sum").cast("decimal(28,2)").alias("credit_sum"),
        col("difference").cast("decimal(28,2)"),
        (col("difference") == 0).alias("balanced"),
        declared_debit.cast("decimal(18,2)").alias("declared_debit"),
        checks.same(declared_debit, debit_sum).alias("control_ok"),
    )


def account_side_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose net amount in a journal violates their required debit or credit side."""
    tables = Tables(spark, data_dir)
    accounts = checks.find_invalid_names(
        tables.journal_lines, Masters(tables), ["account"]
    )
    return accounts.where(col("rule") == "account_side").select(
        "batch_id",
        col("value").alias("account"),
        "balance_must_be",
        net_amount().cast(TOTAL_TYPE).alias("net"),
        col("n_rows").alias("n_lines"),
    )


def journal_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid lines: debit equals credit, or the line number is missing or duplicated."""
    return checks.faulty_lines(Tables(spark, data_dir).journal_lines)
