"""Maintain the latest version of each order from a stream of staged cells."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from batchbook.functions.amounts import sum_amounts
from batchbook.model import BATCH_ORDER_KEY, STORED_ORDER_KEY, SUBMISSION_SORT_KEY
from batchbook.operators.joins import not_null
from batchbook.operators.order_matching import join_batch_customer
from batchbook.sources.books import Run
from batchbook.sources.partitions import upsert
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables
from batchbook.streaming.backfill import backfill
from batchbook.streaming.publishing import (
    publish_micro_batches,
    aggregate_with_new_key_flag,
)

CURRENT_ORDERS = "current_orders"


def follow_order_cells(
    cells: DataFrame, folder: str, batches: DataFrame
) -> DataStreamWriter:
    """Maintain the item count and total quantity of each order's latest submitted version.

    The state store holds running totals for each batch's version of an order. A micro-batch emits
    only the updated versions, and only the partitions containing those orders are rewritten.
    """
    aggregations = [
        count("*").alias("n_items"),
        sum_amounts("product_qty").alias("total_qty"),
    ]
    versions = (
        aggregate_with_new_key_flag(
            not_null(cells, *BATCH_ORDER_KEY), BATCH_ORDER_KEY, *aggregations
        )
        .withColumn("n_versions", col("is_new").cast("long"))
        .drop("is_new")
    )

    def upsert_orders(run: Run, updates: DataFrame) -> None:
        candidates = join_batch_customer(
            materialize(updates, run.spark), batches
        ).dropna(subset="customer")
        if CURRENT_ORDERS in run:
            updated_keys = candidates.select(*STORED_ORDER_KEY).distinct()
            existing = run.read(CURRENT_ORDERS).join(
                updated_keys, list(STORED_ORDER_KEY), "left_semi"
            )
            candidates = candidates.unionByName(existing)
        upsert(run, CURRENT_ORDERS, _get_latest_orders(candidates), STORED_ORDER_KEY)

    return publish_micro_batches(versions, folder, upsert_orders)


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    """Return the latest submitted version of each order, at its highest item count so far."""
    latest = F.max(struct(*SUBMISSION_SORT_KEY, "n_items", "total_qty"))
    return (
        versions.groupBy(*STORED_ORDER_KEY)
        .agg(latest.alias("newest"), F.sum("n_versions").alias("n_versions"))
        .select(*STORED_ORDER_KEY, "newest.*", "n_versions")
    )


def stream_order_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each order, even when uploads arrive out of order."""
    tables = Tables(spark, data_dir)
    cells = tables.order_cells.select(*BATCH_ORDER_KEY, "product_qty")
    build_writer = partial(follow_order_cells, batches=tables.import_batches)
    return (
        backfill(cells, build_writer, output_dir)
        .read(CURRENT_ORDERS)
        .drop("submitted_at")
    )
