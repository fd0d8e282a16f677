"""Detect orders an import would silently duplicate, block or leave stale; backfill references."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
)

from batchbook.concurrency import run_in_parallel
from batchbook.functions.amounts import sum_item_quantities, zero_if_null
from batchbook.functions.text import fold_key, matches, empty_if_null
from batchbook.model import BATCH_ORDER_KEY, STORED_ORDER_KEY, SUBMISSION_SORT_KEY
from batchbook.operators.batches import order_batches, waiting
from batchbook.operators.joins import join_many_to_many, not_null, salted_lookup
from batchbook.operators.order_cells import normalize_cells, with_batch_company
from batchbook.operators.order_matching import (
    find_currency_changes,
    build_incoming_orders,
    match_orders,
    join_batch_customer,
)
from batchbook.operators.order_spelling import name_corrections, with_known_names
from batchbook.sources.books import open_snapshot
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables

BACKFILL_COLUMNS = ("reference_2", "reference_3")

# Matches a number that is at least 1 before rounding.
AT_LEAST_ONE_PATTERN = r"(?=0*[1-9])[0-9]{1,12}(\.[0-9]+)?"


def order_currency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that a batch resubmits in another currency, which would duplicate them."""
    tables = Tables(spark, data_dir)
    incoming = build_incoming_orders(tables.order_cells, tables.import_batches)
    return find_currency_changes(incoming, tables.sales_orders)


def _normalized_order_key() -> Column:
    return array(*[fold_key(name) for name in STORED_ORDER_KEY]).alias("folded")


def order_key_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders whose key differs from a stored key only by case, accents or trailing spaces."""
    tables = Tables(spark, data_dir)
    key = STORED_ORDER_KEY
    stored = not_null(tables.sales_orders, *key)
    incoming = not_null(
        build_incoming_orders(tables.order_cells, tables.import_batches), *key
    )
    unmatched = match_orders(incoming, stored).where(col("n_matches") == 0)
    return join_many_to_many(
        unmatched.select("batch_id", *key, "n_cells", _normalized_order_key()),
        stored.select(col("name").alias("order_name"), _normalized_order_key()),
        ["folded"],
    ).select(*BATCH_ORDER_KEY, "order_name", "customer", "n_cells")


def order_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown names in staged cells with the corrections a lenient import would apply.

    This previews the effect of enabling ``lenient_keys`` without writing any orders.
    """
    tables = Tables(spark, data_dir)
    masters = Masters(tables)
    jobs = tables.import_batches.select("batch_id", "company")
    batches = with_known_names(jobs, name_corrections(jobs, jobs, masters, fold_key))
    return name_corrections(tables.order_cells, batches, masters, fold_key)


def duplicate_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with duplicate import keys, which block all later updates.

    Orders that aren't ``ambiguous_now`` will conflict once null references are backfilled.
    """
    orders = (
        Tables(spark, data_dir)
        .sales_orders.withColumn("findable", col("reference_2").isNotNull())
        .withColumn("reference_2", empty_if_null("reference_2"))
    )
    duplicate_groups = (
        orders.groupBy(*STORED_ORDER_KEY)
        .agg(
            F.min("name").alias("first_name"),
            count("*").alias("group_size"),
            count_if("findable").alias("n_findable"),
        )
        .where(col("group_size") > 1)
    )
    ambiguous_now = col("findable") & (col("n_findable") > 1)
    return salted_lookup(
        orders, duplicate_groups, STORED_ORDER_KEY, "inner", ["name"]
    ).select("name", "first_name", "group_size", ambiguous_now.alias("ambiguous_now"))


def stale_orders_after_zeroing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open orders whose week is blank or zeroed in the latest sheet that includes it.

    The import skips empty cells, so these orders are never cancelled and would still ship.
    """
    tables = Tables(spark, data_dir)
    batches = waiting(order_batches(tables.import_batches))
    is_ordered = coalesce(matches(col("qty"), AT_LEAST_ONE_PATTERN), lit(False))
    sheet_orders = (
        normalize_cells(with_batch_company(tables.order_sheets, batches))
        .where(col("fate") != "no_product")
        .groupBy(*BATCH_ORDER_KEY)
        .agg(count("*").alias("n_cells"), bool_or(is_ordered).alias("orders"))
    )
    zeroed_orders = (
        join_batch_customer(sheet_orders, batches)
        .groupBy(*STORED_ORDER_KEY)
        .agg(F.max(struct(*SUBMISSION_SORT_KEY, "n_cells", "orders")).alias("latest"))
        .where(~col("latest.orders"))
    )
    open_orders = tables.sales_orders.where(~col("sync_status").eqNullSafe("closed"))
    return salted_lookup(
        open_orders, zeroed_orders, STORED_ORDER_KEY, "inner", ["name"]
    ).select(
        col("name").alias("order_name"),
        "latest.batch_id",
        "sync_status",
        "latest.n_cells",
        sum_item_quantities("items").alias("stored_qty"),
    )


def backfill_references(df: DataFrame) -> DataFrame:
    """Replace nulls in reference_2 and reference_3 with empty strings."""
    return df.fillna("", subset=list(BACKFILL_COLUMNS))


def reference_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill null reference_2 and reference_3 with '' in order staging and the stored orders.

    A null reference_2 never matches in a join, so imports can't find such orders. If a table
    already exists in the output directory, that copy is used instead of the input table. Returns
    the references of every rewritten row and the number of them that were backfilled.
    """
    tables = Tables(spark, data_dir)
    run = open_snapshot(spark, output_dir).begin()
    tables.feed(run)
    n_nulls = sum(col(name).isNull().cast("long") for name in BACKFILL_COLUMNS)

    def backfill_table(table: str, key: str) -> DataFrame:
        df = run.read(table) if table in run else tables.whole(table)
        written = run.overwrite(table, backfill_references(df))
        change_counts = df.select(key, n_nulls.alias("n_changed")).where(
            col("n_changed") > 0
        )
        return written.select(
            lit(table).alias("source"), key, "reference_1", *BACKFILL_COLUMNS
        ).join(change_counts, key, "left")

    cells, orders = run_in_parallel(
        spark,
        lambda: backfill_table("order_cells", "cell_id"),
        lambda: backfill_table("sales_orders", "name"),
    )
    run.publish()
    return cells.unionByName(orders, allowMissingColumns=True).select(
        "source",
        "cell_id",
        col("name").alias("order_name"),
        "reference_1",
        *BACKFILL_COLUMNS,
        zero_if_null("n_changed").alias("n_changed"),
    )
