"""Standalone steps for merging staged cells into the stored orders, without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, max_by, posexplode, struct, when

from batchbook.functions.amounts import TOTAL_TYPE, zero_if_null
from batchbook.functions.text import empty_if_null
from batchbook.model import (
    BATCH_ORDER_KEY,
    CELL_POSITION_COLUMNS,
    STORED_ORDER_KEY,
    SUBMISSION_SORT_KEY,
)
from batchbook.operators import order_merge as merge
from batchbook.operators.batches import order_batches, waiting
from batchbook.operators.joins import lookup, salted_lookup
from batchbook.operators.numbering import get_last_numbers
from batchbook.operators.order_lines import apply_discounts, nest_items, sequence_lines
from batchbook.operators.order_matching import build_incoming_orders, match_orders
from batchbook.plans.orders.store import (
    ORDERS,
    current_orders,
    merged_orders,
    read_order_totals,
)
from batchbook.plans.runs import advance_series, get_current_series, open_trial_snapshot
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables


def _get_pending_orders(tables: Tables) -> DataFrame:
    return build_incoming_orders(
        tables.order_cells, waiting(order_batches(tables.import_batches))
    )


def _get_pending_revisions(tables: Tables, stored: DataFrame) -> DataFrame:
    return merge.order_revisions(
        materialize(match_orders(_get_pending_orders(tables), stored))
    )


def order_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged order as new, an update to a stored order, or an ambiguous match."""
    tables = Tables(spark, data_dir)
    incoming = build_incoming_orders(tables.order_cells, tables.import_batches)
    n_matches = col("n_matches")
    outcome = (
        when(n_matches == 0, "new")
        .when(n_matches == 1, "update")
        .otherwise("ambiguous")
    )
    return match_orders(incoming, tables.sales_orders).select(
        *BATCH_ORDER_KEY,
        "customer",
        "n_cells",
        "n_matches",
        outcome.alias("outcome"),
        col("stored_name").alias("order_name"),
        col("stored_status").alias("sync_status"),
    )


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all pending cells into the orders, write the result and return one row per order.

    Only the merge step runs. No master data is looked up, so items keep the unit and price from
    their sheet and new orders have no name.
    """
    tables = Tables(spark, data_dir)
    run = open_trial_snapshot(spark, output_dir).begin()
    stored = current_orders(run, tables)
    revisions = _get_pending_revisions(tables, stored)
    changes = materialize(merge.order_changes(revisions)).withColumn(
        "name", col("stored_name")
    )
    lines = (
        merge.surviving_cells(tables.order_cells, changes)
        .transform(sequence_lines, merge.surviving_sizes(changes))
        .withColumns({"stock_uom": col("uom"), "price_list_rate": col("price")})
        .transform(apply_discounts)
    )
    run.overwrite(ORDERS, merged_orders(stored, changes, nest_items(lines)))
    return merge.with_actions(read_order_totals(run.publish()), changes).select(
        col("name").alias("stored_name"),
        *STORED_ORDER_KEY,
        "action",
        "sync_status",
        "is_updated",
        "origin_process",
        "shipping_address_name",
        "n_items",
        "total_qty",
        "n_history",
    )


def order_numbering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign names to the orders that pending cells would create, and write the updated counters."""
    tables = Tables(spark, data_dir)
    masters = Masters(tables)
    run = open_trial_snapshot(spark, output_dir).begin()
    first_submission = F.min(
        struct(*[col(name).alias(f"first_{name}") for name in SUBMISSION_SORT_KEY])
    )
    order_keys = (
        _get_pending_orders(tables)
        .dropna(subset=list(STORED_ORDER_KEY))
        .groupBy(*STORED_ORDER_KEY)
        .agg(first_submission.alias("creation"))
        .select(*STORED_ORDER_KEY, "creation.*")
    )
    new_orders = materialize(
        match_orders(order_keys, tables.sales_orders).where(col("n_matches") == 0)
    )
    named_orders = merge.name_new_orders(
        new_orders, masters.companies, get_current_series(run, masters)
    )
    named_orders = materialize(named_orders.dropna(subset="name"))
    advance_series(run, masters, get_last_numbers(named_orders))
    run.publish()
    first_batch_id = col("first_batch_id").alias("batch_id")
    return named_orders.select("name", "prefix", first_batch_id, *STORED_ORDER_KEY)


def order_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order's history with one entry appended per pending batch that updates it."""
    tables = Tables(spark, data_dir)
    stored = tables.sales_orders
    existing_entries = stored.select(
        "name", posexplode("process_history").alias("offset", "entry")
    ).select(
        col("name").alias("order_name"),
        (col("offset") + 1).cast("long").alias("position"),
        col("entry.date").alias("changed_at"),
        "entry.origin_process",
    )
    revisions = _get_pending_revisions(tables, stored)
    new_entries = revisions.where(~col("is_new")).select(
        col("stored_name").alias("order_name"),
        col("history_no").alias("position"),
        col("submitted_at").alias("changed_at"),
        col("replaced").alias("origin_process"),
        col("batch_id").alias("replaced_by"),
    )
    return existing_entries.unionByName(new_entries, allowMissingColumns=True)


def order_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that each order's latest pending batch would add, remove or change."""
    tables = Tables(spark, data_dir)
    latest_revisions = (
        _get_pending_orders(tables)
        .groupBy(*STORED_ORDER_KEY)
        .agg(max_by("batch_id", struct(*SUBMISSION_SORT_KEY)).alias("batch_id"))
    )
    revised_orders = materialize(
        match_orders(latest_revisions, tables.sales_orders)
        .where(col("n_matches") == 1)
        .select(*BATCH_ORDER_KEY, col("stored_name").alias("order_name"))
    )
    stored = tables.sales_orders.select(col("name").alias("order_name"), "items")
    old_items = (
        lookup(stored, revised_orders, ["order_name"], "inner")
        .select("order_name", "batch_id", inline("items"))
        .select(
            "order_name",
            "item_code",
            "item_type",
            "batch_id",
            zero_if_null("qty").alias("old_qty"),
        )
    )
    new_items = salted_lookup(
        tables.order_cells,
        revised_orders,
        BATCH_ORDER_KEY,
        "inner",
        CELL_POSITION_COLUMNS,
    ).select(
        "order_name",
        col("product").alias("item_code"),
        "item_type",
        "batch_id",
        zero_if_null("product_qty").alias("new_qty"),
    )

    old_qty = F.sum("old_qty")
    new_qty = F.sum("new_qty")
    change_type = (
        when(old_qty.isNull(), "added")
        .when(new_qty.isNull(), "removed")
        .when(old_qty != new_qty, "changed")
    )
    return (
        old_items.unionByName(new_items, allowMissingColumns=True)
        .groupBy(
            "order_name",
            "item_code",
            empty_if_null("item_type").alias("item_type"),
            "batch_id",
        )
        .agg(
            change_type.alias("change"),
            old_qty.alias("old_qty"),
            new_qty.alias("new_qty"),
            (zero_if_null(new_qty) - zero_if_null(old_qty))
            .cast(TOTAL_TYPE)
            .alias("delta"),
        )
        .dropna(subset="change")
    )
