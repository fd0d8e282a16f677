"""Detect series counters that lag behind existing document numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from batchbook.functions.amounts import zero_if_null
from batchbook.functions.text import matches
from batchbook.operators.joins import lookup
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables

SERIAL_NAME_PATTERN = "((?:ACC-JV|SO)-.*-)([0-9]{1,18})"


def lagging_series_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose upcoming numbers are already used by vouchers or orders.

    The order import skips these ``n_taken`` names. The journal import relies on its counter, and
    would reissue them unless the counter is first advanced to ``highest_number``.
    """
    tables = Tables(spark, data_dir)
    vouchers = tables.ledger_entries.select(col("voucher_no").alias("name")).distinct()
    numbers = (
        vouchers.unionByName(tables.sales_orders.select("name"))
        .where(matches(col("name"), SERIAL_NAME_PATTERN))
        .select(
            regexp_extract("name", SERIAL_NAME_PATTERN, 1).alias("prefix"),
            regexp_extract("name", SERIAL_NAME_PATTERN, 2).cast("long").alias("number"),
        )
    )
    return (
        lookup(numbers, Masters(tables).series, ["prefix"])
        .where(col("number") > zero_if_null("last_number"))
        .groupBy("prefix", "last_number")
        .agg(F.max("number").alias("highest_number"), count("*").alias("n_taken"))
    )
