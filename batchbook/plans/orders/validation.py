"""Validation reports for staged order batches: overall verdicts and individual checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    lit,
    sort_array,
    to_date,
)

from batchbook.functions import periods
from batchbook.functions.amounts import zero_if_null, sum_amounts
from batchbook.model import BATCH_ORDER_KEY, DEFAULT_OPTIONS, ImportOptions
from batchbook.operators import order_checks as checks
from batchbook.operators.batches import order_batches, waiting
from batchbook.operators.checks import add_verdicts
from batchbook.operators.joins import lookup, not_null
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables


def order_rejection_report(
    spark: SparkSession, data_dir: str, options: ImportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """List every rule violation in the pending order batches, with the offending value."""
    tables = Tables(spark, data_dir)
    batches = waiting(order_batches(tables.import_batches))
    return checks.find_order_violations(
        batches, tables.order_cells, tables.sales_orders, Masters(tables), options
    )


def order_verdicts(
    spark: SparkSession, data_dir: str, options: ImportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Accept or reject each pending order batch and list the rules it violates."""
    tables = Tables(spark, data_dir)
    batches = waiting(order_batches(tables.import_batches))
    cell_counts = checks.check_batch_consistency(tables.order_cells, batches).select(
        "batch_id", "n_cells"
    )
    return add_verdicts(cell_counts, order_rejection_report(spark, data_dir, options))


def order_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch's period labels as of its submission date and derive delivery dates."""
    tables = Tables(spark, data_dir)
    labels = tables.order_cells.groupBy("batch_id", "year_week").agg(
        count("*").alias("n_cells")
    )
    submission_dates = tables.import_batches.select(
        "batch_id", to_date("submitted_at").alias("today")
    )
    label = col("year_week")
    as_of_date = col("today")
    return lookup(labels, submission_dates, ["batch_id"], "inner").select(
        *labels.columns,
        periods.iso_day_label(as_of_date).alias("today_label"),
        periods.period_status(label, as_of_date).alias("status"),
        periods.delivery_date(label, as_of_date).alias("delivery_date"),
    )


def delivery_calendar_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week label's offset between the import's delivery date and the ISO Monday."""
    label = col("year_week")
    is_valid_label = periods.is_week_label(label) & periods.extract_label_year(
        label
    ).between(1900, 9998)
    return (
        Tables(spark, data_dir)
        .order_cells.where(is_valid_label)
        .groupBy("year_week")
        .agg(
            count("*").alias("n_cells"),
            count_distinct("batch_id").alias("n_batches"),
            sum_amounts("product_qty").alias("total_qty"),
        )
        .withColumn("import_date", periods.week_monday(label))
        .withColumn("iso_date", periods.iso_week_monday(label))
        .withColumn("shift_days", datediff("import_date", "iso_date"))
    )


def order_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batch's missing required fields and names that don't exist in the master data.

    A null reference_2 is not reported: uploads never produce one, and the backfill job fixes it.
    """
    tables = Tables(spark, data_dir)
    violations = checks.find_field_violations(tables.order_cells, Masters(tables))
    return violations.where(col("field") != "reference_2")


def order_ownership_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, stores and customers in each batch that don't belong to the company."""
    tables = Tables(spark, data_dir)
    return checks.find_ownership_violations(
        tables.order_cells, tables.import_batches, Masters(tables)
    )


def order_batch_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order file has a single company and customer, matching those of its job."""
    tables = Tables(spark, data_dir)
    cells = tables.order_cells
    distinct_counts = cells.groupBy("batch_id").agg(
        count_distinct("company").alias("n_companies"),
        count_distinct("customer").alias("n_customers"),
    )
    return (
        checks.check_batch_consistency(cells, order_batches(tables.import_batches))
        .join(distinct_counts, "batch_id", "left")
        .select(
            "batch_id",
            "n_cells",
            zero_if_null("n_companies").alias("n_companies"),
            zero_if_null("n_customers").alias("n_customers"),
            "n_blank_customers",
            "company_ok",
            "customer_ok",
        )
    )


def order_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear more than once in the same batch, order and item type."""
    return checks.find_duplicate_products(
        not_null(Tables(spark, data_dir).order_cells, "product")
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting shipping addresses or currencies."""
    cells = Tables(spark, data_dir).order_cells

    def summarize_conflicts(rule: str, key: Sequence[str], field: str) -> DataFrame:
        return (
            checks.find_conflicting_values(cells, key, field)
            .groupBy(lit(rule).alias("rule"), *key)
            .agg(
                count("value").alias("n_values"),
                array_join(sort_array(collect_list("value")), "|").alias("conflicting"),
                F.sum("n_rows").alias("n_cells"),
            )
        )

    address_conflicts = summarize_conflicts(
        "address", BATCH_ORDER_KEY, "shipping_address"
    )
    currency_conflicts = summarize_conflicts(
        "currency", checks.KEY_WITHOUT_CURRENCY, "currency"
    )
    return address_conflicts.unionByName(
        currency_conflicts, allowMissingColumns=True
    ).select(
        "batch_id",
        "rule",
        "company",
        "category",
        "reference_1",
        "year_week",
        "reference_2",
        "currency",
        "n_values",
        "conflicting",
        "n_cells",
    )
