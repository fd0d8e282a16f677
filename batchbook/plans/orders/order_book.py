"""Reports on the stored orders: value, demand and lineage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    grouping_id,
    inline,
    lit,
    nullifzero,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from batchbook.functions.aggregates import array_size_or_zero
from batchbook.functions.amounts import (
    sum_item_values_millionths,
    millionths_to_cents,
    zero_if_null,
)
from batchbook.functions.periods import (
    is_week_label,
    extract_label_week,
    extract_label_year,
    week_start_date,
)
from batchbook.functions.text import empty_if_null
from batchbook.operators.components import connected_components
from batchbook.operators.joins import not_null, salted_lookup
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

WEEKS_PER_ROW = 13
TRAILING_WEEKS = 4


def order_book_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order value per currency, with subtotals by company, category and status."""
    dimensions = ["currency", "company", "category", "sync_status"]
    per_customer = (
        Tables(spark, data_dir)
        .sales_orders.groupBy(*dimensions, "customer")
        .agg(
            count("*").alias("n_orders"),
            count_if("is_updated").alias("n_updated"),
            F.sum(millionths_to_cents(sum_item_values_millionths("items"))).alias(
                "order_value"
            ),
        )
    )
    grouping_sets = [dimensions[: level + 1] for level in range(len(dimensions))]
    measures = {
        "n_orders": F.sum("n_orders"),
        "n_customers": count_distinct("customer"),
        "n_updated": F.sum("n_updated"),
        "order_value": F.sum("order_value"),
    }
    level = len(dimensions) - 1 - bit_count(grouping_id())
    return (
        per_customer.groupingSets(grouping_sets, *dimensions)
        .agg(
            level.alias("level"), *[expr.alias(name) for name, expr in measures.items()]
        )
        .select("level", *dimensions, *measures)
    )


def weekly_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock units ordered per company, product and delivery week, with a trailing 4-week total."""
    week_start = week_start_date(col("delivery_date")).alias("week_start")
    orders = not_null(Tables(spark, data_dir).sales_orders, "delivery_date")
    items = orders.select("name", "company", "customer", week_start, inline("items"))
    conversion_factor = coalesce(nullifzero("conversion_factor"), lit(1))
    weekly_key = ["company", "item_code", "week_start"]
    # Each order has one customer, so distinct order counts can be summed across customers.
    per_customer = items.groupBy(*weekly_key, "customer").agg(
        F.sum(F.round(zero_if_null("qty") * conversion_factor, 6)).alias("stock_qty"),
        count_distinct("name").alias("n_orders"),
    )
    # This aggregation limits each window partition to one row per calendar week.
    weekly = per_customer.groupBy(*weekly_key).agg(
        F.sum("stock_qty").alias("stock_qty"),
        F.sum("n_orders").alias("n_orders"),
        count("*").alias("n_customers"),
    )
    trailing_window = (
        Window.partitionBy("company", "item_code")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (TRAILING_WEEKS - 1), 0)
    )
    return weekly.withColumn("trailing_qty", F.sum("stock_qty").over(trailing_window))


def order_sheet_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored orders into the wide sheet format that customers edit, 13 weeks per row."""
    label = col("year_week")
    order_columns = [
        "company",
        "customer",
        "category",
        "reference_1",
        "reference_2",
        "currency",
    ]
    week_offset = extract_label_week(label) - 1
    items = (
        Tables(spark, data_dir)
        .sales_orders.where(is_week_label(label) & (week_offset >= 0))
        .withColumn("reference_2", empty_if_null("reference_2"))
        .select(
            *order_columns,
            extract_label_year(label).alias("year"),
            (floor(week_offset / WEEKS_PER_ROW) + 1).cast("int").alias("block"),
            (week_offset % WEEKS_PER_ROW + 1).alias("slot"),
            inline("items"),
        )
        .withColumn("item_type", empty_if_null("item_type"))
    )
    return items.groupBy(*order_columns, "item_code", "item_type", "year", "block").agg(
        *[
            F.sum(when(col("slot") == slot, col("qty"))).alias(f"w{slot:02d}")
            for slot in range(1, WEEKS_PER_ROW + 1)
        ]
    )


def order_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each order version, with its source batch and submitter.

    A history entry records which batch was replaced and when, so it marks the end of a version.
    """
    tables = Tables(spark, data_dir)
    n_replaced = array_size_or_zero("process_history").cast("int")

    def build_version(offset: Column) -> Column:
        closing_entry = get("process_history", offset)
        is_current = offset == n_replaced
        origin = when(is_current, col("origin_process")).otherwise(
            closing_entry["origin_process"]
        )
        return struct(
            (offset + 1).cast("long").alias("version"),
            origin.alias("origin_process"),
            get("process_history", offset - 1)["date"].alias("valid_from"),
            closing_entry["date"].alias("valid_to"),
            is_current.alias("is_current"),
        )

    versions = tables.sales_orders.select(
        col("name").alias("order_name"),
        inline(transform(sequence(lit(0), n_replaced), build_version)),
    )
    submitters = tables.import_batches.select(
        col("batch_id").alias("origin_process"), "submitted_by"
    )
    return salted_lookup(
        versions, submitters, ["origin_process"], "left", ["order_name"]
    )


def batch_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches that overwrote each other's orders and must be rolled back together."""
    previous_batch_ids = coalesce("process_history.origin_process", array())
    batch_ids = array_distinct(array_append(previous_batch_ids, col("origin_process")))
    # Linking an order's batches to the lowest batch ID connects them without generating all pairs.
    edges = materialize(
        Tables(spark, data_dir)
        .sales_orders.select(
            batch_ids.alias("writers"), array_min(batch_ids).alias("first_writer")
        )
        .select(explode("writers").alias("batch_id"), "first_writer")
        .dropna()
        .groupBy("batch_id", "first_writer")
        .agg(count("*").alias("n_orders"))
    )
    components = connected_components(
        edges.select("batch_id", "first_writer").toDF("a", "b")
    )
    n_attributed_orders = when(col("batch_id") == col("first_writer"), col("n_orders"))
    batches = materialize(
        edges.groupBy("batch_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum(n_attributed_orders).alias("n_led"),
        )
        .join(components.withColumnRenamed("node", "batch_id"), "batch_id", "left")
        .withColumn("component", coalesce("component", "batch_id"))
    )
    groups = batches.groupBy("component").agg(
        F.min("batch_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("n_led").alias("group_orders"),
    )
    return salted_lookup(batches, groups, ["component"], "inner", ["batch_id"]).select(
        "batch_id", "group_id", "group_size", "n_orders", "group_orders"
    )
