"""Product and customer lookup tables for the order import."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from batchbook.concurrency import run_in_parallel
from batchbook.functions.text import null_if_empty
from batchbook.model import GLOBAL_PRICE_LIST
from batchbook.operators.joins import lookup, union_all
from batchbook.sources.books import open_snapshot
from batchbook.sources.masters import CHILD_KINDS, Masters
from batchbook.sources.tables import Tables


def build_child_lookup(masters: Masters, kind: str) -> DataFrame:
    """Aggregate the child rows of one kind to one row per parent and ``scope``.

    The scope is the unit of measure for unit conversions, and the company otherwise.
    """
    is_conversion = kind == "unit_conversion"
    price_list = when(lit(kind == "item_default"), null_if_empty("default_price_list"))
    factor = when(lit(is_conversion), col("conversion_factor"))
    scope = col("uom" if is_conversion else "company")
    aggregated = (
        masters.children(kind)
        .groupBy(lit(kind).alias("kind"), "parent", scope.alias("scope"))
        .agg(
            count("*").alias("n_rows"),
            F.min(price_list).alias("price_list"),
            F.max(factor).alias("factor"),
        )
    )
    parent_doctype, _ = CHILD_KINDS[kind]
    parents = masters.known({"parent": parent_doctype}).select(
        col("value").alias("parent"), lit(True).alias("parent_known")
    )
    return lookup(aggregated, parents.distinct(), ["parent"]).fillna(
        {"parent_known": False}
    )


def child_lookup_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write item defaults, unit conversions and party accounts as lookups, flagging orphans."""
    masters = Masters(Tables(spark, data_dir))
    run = open_snapshot(spark, output_dir).begin()
    lookups = {f"{kind}s": build_child_lookup(masters, kind) for kind in CHILD_KINDS}
    written_tables = run_in_parallel(
        spark, *[partial(run.overwrite, *table) for table in lookups.items()]
    )
    run.publish()
    return union_all(*written_tables)


def price_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a missing, null or zero rate, which an import silently prices at 0."""
    masters = Masters(Tables(spark, data_dir))
    rates = masters.current_rates
    standard_rates = rates.where(col("price_list") == GLOBAL_PRICE_LIST).select(
        "product", col("list_rate").alias("standard_rate")
    )
    reason = (
        when(col("listed").isNull(), "no_rate")
        .when(col("list_rate").isNull(), "null_rate")
        .when(col("list_rate") == 0, "zero_rate")
    )
    price_list = coalesce("own_list", lit(GLOBAL_PRICE_LIST))
    return (
        masters.own_price_lists.withColumn("price_list", price_list)
        .transform(
            lookup, rates.withColumn("listed", lit(True)), ["product", "price_list"]
        )
        .select("product", "company", "price_list", reason.alias("reason"))
        .dropna(subset="reason")
        .transform(lookup, standard_rates, ["product"])
    )
