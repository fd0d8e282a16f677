"""Integrity audits of previously imported ledger rows, including cancelled ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, regexp_extract

from batchbook.functions.amounts import round_to_cents, net_amount, zero_if_null
from batchbook.functions.naming import line_id
from batchbook.functions.text import matches
from batchbook.operators.joins import lookup
from batchbook.operators.sequences import previous, scan
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

VOUCHER_PATTERN = "(ACC-JV-[0-9]{4}-)([0-9]{1,18})"


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers that are unbalanced or have missing or duplicate lines."""
    lines = (
        Tables(spark, data_dir)
        .ledger_entries.groupBy("voucher_no", "line_idx")
        .agg(count("*").alias("n_rows"), F.sum(net_amount()).alias("net"))
    )
    n_expected = greatest(F.max("line_idx"), lit(0))
    vouchers = lines.groupBy("voucher_no").agg(
        F.sum("n_rows").alias("n_rows"),
        round_to_cents(F.sum("net")).cast("decimal(28,2)").alias("difference"),
        (F.sum("n_rows") - count("*")).alias("n_repeated"),
        (n_expected - count_if(col("line_idx") >= 1)).alias("n_missing"),
    )
    return vouchers.where(
        (col("difference") != 0) | (col("n_repeated") != 0) | (col("n_missing") != 0)
    )


def voucher_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of voucher numbers that were allocated but are missing from the ledger."""
    tables = Tables(spark, data_dir)
    vouchers = tables.ledger_entries.select("voucher_no").distinct()
    numbers = materialize(
        vouchers.where(matches(col("voucher_no"), VOUCHER_PATTERN))
        .select(
            regexp_extract("voucher_no", VOUCHER_PATTERN, 1).alias("prefix"),
            regexp_extract("voucher_no", VOUCHER_PATTERN, 2)
            .cast("long")
            .alias("number"),
        )
        .distinct()
    )
    preceding_gaps = scan(
        numbers, ["prefix"], ["number"], {"taken": previous(col("number"))}
    )
    preceding_gaps = preceding_gaps.select(
        "prefix", zero_if_null("taken"), col("number") - 1
    )
    max_numbers = numbers.groupBy("prefix").agg(F.max("number"))
    trailing_gaps = max_numbers.join(Masters(tables).series, "prefix")

    last_used = col("taken")
    last_missing = col("last_missing")
    return (
        preceding_gaps.union(trailing_gaps)
        .toDF("prefix", "taken", "last_missing")
        .where(last_missing > last_used)
        .select(
            "prefix",
            (last_used + 1).alias("first_missing"),
            "last_missing",
            (last_missing - last_used).alias("n_missing"),
        )
    )


def line_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger lines whose 40-bit IDs collide, which becomes likely beyond a million lines."""
    lines = (
        Tables(spark, data_dir)
        .ledger_entries.select("voucher_no", "line_idx")
        .distinct()
    )
    line_no = col("line_idx").cast("decimal(19,0)") + 1
    lines = materialize(
        lines.withColumn("line_id", line_id(col("voucher_no"), line_no))
    )
    id_counts = lines.groupBy("line_id").agg(count("*").alias("n_sharing"))
    return lookup(lines, id_counts.where(col("n_sharing") > 1), ["line_id"], "inner")
