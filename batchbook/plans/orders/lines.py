"""Build order lines from staged cells: pricing, enrichment and assembly into orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    struct,
    when,
)

from batchbook.functions.text import empty_if_null
from batchbook.model import BATCH_ORDER_KEY, GLOBAL_PRICE_LIST
from batchbook.operators.joins import lookup, not_null, salted_lookup
from batchbook.operators.order_lines import (
    enrich_lines,
    nest_items,
    price_lines,
    sequence_lines,
    with_own_lists,
)
from batchbook.operators.order_matching import build_order_headers
from batchbook.operators.sequences import running_last, scan
from batchbook.sources.books import open_snapshot
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables

ORDER_DOCUMENTS = "order_documents"

# A product is a heavy hitter if it appears in at least one in this many cells.
HEAVY_HITTER_DENOMINATOR = 200


def order_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged cell with its line number, price list, list rate and net rate."""
    tables = Tables(spark, data_dir)
    return price_lines(tables.order_cells, Masters(tables)).select(
        "cell_id",
        "batch_id",
        "idx",
        "product",
        "price_list",
        "price_list_rate",
        "discount_amount",
        "rate",
    )


def order_line_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged cells with product name, description, unit, conversion factor and warehouse."""
    tables = Tables(spark, data_dir)
    return enrich_lines(tables.order_cells, Masters(tables)).select(
        "cell_id",
        col("product").alias("item_code"),
        "item_name",
        "description",
        empty_if_null("item_type").alias("item_type"),
        col("product_qty").alias("qty"),
        "stock_uom",
        "conversion_factor",
        "warehouse",
    )


def order_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each staged order as a document with nested items and return one row per document."""
    tables = Tables(spark, data_dir)
    cells = tables.order_cells
    headers = build_order_headers(with_own_lists(cells, Masters(tables)))
    headers = headers.withColumnRenamed("n_cells", "n_items")
    sheet_values = {"stock_uom": col("uom"), "price_list_rate": col("price")}
    items = nest_items(sequence_lines(cells).withColumns(sheet_values))

    run = open_snapshot(spark, output_dir).begin()
    documents = lookup(headers, items, BATCH_ORDER_KEY, "inner", match_nulls=True)
    documents = run.overwrite(ORDER_DOCUMENTS, documents)
    run.publish()
    item_codes = array_join("items.item_code", "|", "")
    return documents.select(*headers.columns, item_codes.alias("item_codes"))


def price_override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price overrides under half or over twice the global list rate at submission time.

    The as-of join unions cells and rate changes into one timeline per product and forward-fills
    the latest rate. This avoids joining a popular product's cells to all of its historical rates.
    """
    tables = Tables(spark, data_dir)
    rate_changes = tables.product_prices.where(
        col("price_list") == GLOBAL_PRICE_LIST
    ).select(
        col("item_code").alias("product"),
        col("modified").alias("moment"),
        struct("price_list_rate", "modified").alias("change"),
    )
    submission_times = tables.import_batches.select(
        "batch_id", col("submitted_at").alias("moment")
    )
    overrides = not_null(tables.order_cells, "product", "price")
    overrides = overrides.select("cell_id", "batch_id", "product", "price")
    timeline = salted_lookup(
        overrides, submission_times, ["batch_id"], "inner", ["cell_id"]
    ).unionByName(rate_changes, allowMissingColumns=True)
    # On timestamp ties, rate changes (null cell_id) sort before cells, with the highest rate last.
    sort_columns = ["moment", "cell_id", "change"]
    with_rates = scan(
        timeline, ["product"], sort_columns, {"in_force": running_last(col("change"))}
    )

    price = col("price")
    list_rate = col("in_force.price_list_rate")
    direction = when(price * 2 < list_rate, "low").when(price > list_rate * 2, "high")
    return with_rates.where((list_rate > 0) & direction.isNotNull()).select(
        *overrides.columns,
        list_rate.alias("list_rate"),
        col("in_force.modified").alias("rate_modified"),
        direction.alias("direction"),
        (price.cast("double") / list_rate.cast("double")).alias("ratio"),
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.5% of all staged cells.

    The first pass finds candidates with a few hundred counters per task and no false negatives.
    The second counts only those candidates, so the long tail of the catalogue is never shuffled.
    """
    products = not_null(Tables(spark, data_dir).order_cells, "product").select(
        "product"
    )
    candidates = (
        products.freqItems(["product"], support=0.8 / HEAVY_HITTER_DENOMINATOR)
        .select(explode("product_freqItems").alias("product"))
        .withColumn("candidate", col("product"))
    )
    # Safe to broadcast: the support threshold caps the candidates at 250 regardless of table size.
    counts = (
        products.join(broadcast(candidates), "product", "left")
        .groupBy(col("candidate").alias("product"))
        .agg(count("*").alias("est_cells"))
    )
    summary = counts.agg(
        collect_list(struct("product", "est_cells")).alias("counts"),
        F.sum("est_cells").alias("total_cells"),
    )
    return summary.select(inline("counts"), "total_cells").where(
        col("product").isNotNull()
        & (col("est_cells") * HEAVY_HITTER_DENOMINATOR >= col("total_cells"))
    )
