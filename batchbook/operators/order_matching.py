"""Aggregate staged cells into orders and match them against stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from batchbook.functions.aggregates import (
    first_filled,
    array_size_or_zero,
    single_value_or_null,
)
from batchbook.functions.amounts import zero_if_null, sum_amounts
from batchbook.functions.text import null_if_empty
from batchbook.model import (
    BATCH_ORDER_KEY,
    LINE_SORT_KEY,
    ORDER_MATCH_KEY,
    STORED_ORDER_KEY,
)
from batchbook.operators.joins import join_many_to_many, lookup


def build_order_headers(cells: DataFrame) -> DataFrame:
    """Aggregate cells into one header row per batch and order key.

    Takes the first non-empty shipping address and the last line's reference_3. The price list
    is the first non-null ``own_list``, if the cells have that column.
    """
    price_list = (
        col("own_list") if "own_list" in cells.columns else lit(None).cast("string")
    )
    return cells.groupBy(*BATCH_ORDER_KEY).agg(
        first_filled(null_if_empty("shipping_address"), LINE_SORT_KEY).alias(
            "shipping_address"
        ),
        max_by("reference_3", struct(*LINE_SORT_KEY)).alias("reference_3"),
        first_filled(price_list, LINE_SORT_KEY).alias("selling_price_list"),
        count("*").alias("n_cells"),
        sum_amounts("product_qty").alias("total_qty"),
    )


def join_batch_customer(orders: DataFrame, batches: DataFrame) -> DataFrame:
    """Inner join orders to their batches, adding the batch's ``customer`` and ``submitted_at``.

    The customer that the job was submitted for overrides any customer in the order's cells.
    """
    jobs = batches.select("batch_id", "customer", "submitted_at")
    return lookup(orders.drop("customer"), jobs, ["batch_id"], "inner")


def build_incoming_orders(cells: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the output of `build_order_headers` for the batches, with each batch's customer."""
    return join_batch_customer(build_order_headers(cells), batches)


def match_orders(
    incoming_orders: DataFrame, stored_orders: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``n_matches``, the number of stored orders with the same key and customer.

    If there is exactly one match, also add its stored_name, stored_status, stored_origin,
    stored_history (the length of its process history) and ``extra_cols``.
    """
    details = struct(
        col("name").alias("stored_name"),
        col("sync_status").alias("stored_status"),
        col("origin_process").alias("stored_origin"),
        array_size_or_zero("process_history").alias("stored_history"),
        *extra_cols,
    )
    stored_by_key = (
        stored_orders.groupBy(*ORDER_MATCH_KEY)
        .agg(
            count("*").alias("n_matches"),
            single_value_or_null(details).alias("details"),
        )
        .select(*STORED_ORDER_KEY, "n_matches", "details.*")
    )
    return lookup(incoming_orders, stored_by_key, ORDER_MATCH_KEY).withColumn(
        "n_matches", zero_if_null("n_matches")
    )


def find_currency_changes(
    incoming_orders: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Return pairs of incoming and stored orders whose keys differ only in currency."""
    join_keys = [name for name in STORED_ORDER_KEY if name != "currency"]
    stored_currencies = stored_orders.select(
        *join_keys,
        col("currency").alias("stored_currency"),
        col("name").alias("order_name"),
    )
    # Compare distinct currencies first, so same-currency pairs never reach the many-to-many join.
    changed_orders = lookup(
        incoming_orders,
        stored_currencies.drop("order_name").distinct(),
        join_keys,
        "inner",
    ).where(col("currency") != col("stored_currency"))
    return join_many_to_many(
        changed_orders, stored_currencies, [*join_keys, "stored_currency"]
    ).select(
        "batch_id",
        "order_name",
        col("currency").alias("new_currency"),
        "stored_currency",
        "n_cells",
    )
