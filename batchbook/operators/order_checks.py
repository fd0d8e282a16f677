"""Validation rules for batches of staged order cells.

Cells are pre-aggregated by batch and value before any lookup, so a heavily skewed product or
batch shuffles only one row per input split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    stack,
    to_date,
    when,
)

from batchbook.concurrency import run_in_parallel
from batchbook.functions.amounts import zero_if_null
from batchbook.functions.periods import period_status
from batchbook.model import BATCH_ORDER_KEY, DEFAULT_OPTIONS, ORDER_KEY, ImportOptions
from batchbook.operators.batches import filter_to_batches, prefilter_to_batches
from batchbook.operators.checks import (
    VIOLATION_COLUMNS,
    to_violations,
    explode_failed_rules,
)
from batchbook.operators.joins import lookup, not_null, union_all
from batchbook.operators.order_matching import (
    find_currency_changes,
    build_incoming_orders,
    match_orders,
)
from batchbook.sources.masters import PRODUCT_DOCTYPE, Masters
from batchbook.sources.scratch import materialize

REQUIRED_FIELDS = ("store", "product", "product_qty", *ORDER_KEY)

# Fields that must reference an existing record when non-null, mapped to that record's doctype.
LINKED_DOCTYPES = {
    "company": "Company",
    "product": PRODUCT_DOCTYPE,
    "category": "Item Group",
    "currency": "Currency",
    "uom": "UOM",
    "shipping_address": "Address",
}

KEY_WITHOUT_CURRENCY = tuple(name for name in BATCH_ORDER_KEY if name != "currency")


def _select_job_details(batches: DataFrame) -> DataFrame:
    return batches.select(
        "batch_id",
        "submitted_at",
        col("company").alias("batch_company"),
        col("customer").alias("batch_customer"),
    )


def find_field_violations(cells: DataFrame, masters: Masters) -> DataFrame:
    """Return missing and unknown values: batch_id, rule (required or unknown), field, value, n_rows."""
    # Fields that don't reference a record only need a null check.
    value_cols = [col(name) for name in LINKED_DOCTYPES] + [
        when(col(name).isNotNull(), "").alias(name)
        for name in REQUIRED_FIELDS
        if name not in LINKED_DOCTYPES
    ]
    field = col("field")
    is_missing = col("value").isNull()
    needs_check = when(is_missing, field.isin(*REQUIRED_FIELDS)).otherwise(
        field.isin(*LINKED_DOCTYPES)
    )
    value_counts = (
        cells.unpivot("batch_id", value_cols, "field", "value")
        .where(needs_check)
        .groupBy("batch_id", "field", "value")
        .agg(count("*").alias("n_rows"))
    )
    rule = when(is_missing, "required").otherwise("unknown")
    return lookup(
        value_counts, masters.known(LINKED_DOCTYPES), ["field", "value"], "left_anti"
    ).select("batch_id", rule.alias("rule"), "field", "value", "n_rows")


def find_ownership_violations(
    cells: DataFrame, batches: DataFrame, masters: Masters
) -> DataFrame:
    """Find products, stores and customers that don't belong to the expected company.

    Products are checked against the cell's company; stores and customers against the batch's.
    """
    return _aggregate_violations(
        [_find_store_and_customer_violations(cells, batches, masters)]
    )


def _find_store_and_customer_violations(
    cells: DataFrame, batches: DataFrame, masters: Masters
) -> DataFrame:
    null_string = lit(None).cast("string")
    stacked_fields = stack(
        lit(3),
        *(lit("product"), col("product"), col("company")),
        *(lit("store"), col("store"), null_string),
        *(lit("customer"), null_string, null_string),
    )
    is_product = col("field") == "product"
    is_customer = col("field") == "customer"
    value_counts = (
        cells.select("batch_id", stacked_fields.alias("field", "value", "company"))
        .where(is_customer | col("value").isNotNull())
        .groupBy("batch_id", "field", "value", "company")
        .agg(count("*").alias("n_rows"))
    )
    references = lookup(
        value_counts, _select_job_details(batches), ["batch_id"], "inner"
    ).withColumns(
        {
            "value": when(is_customer, col("batch_customer")).otherwise(col("value")),
            "company": when(is_product, col("company")).otherwise(col("batch_company")),
        }
    )
    unmatched = lookup(
        references, masters.owned, ["field", "value", "company"], "left_anti"
    )
    rule = when(is_product, "product_owner").when(is_customer, "customer_owner")
    return to_violations(unmatched, rule.otherwise("store"), "value")


def find_duplicate_products(cells: DataFrame) -> DataFrame:
    """Find products that appear more than once in an order with the same item type."""
    return (
        cells.groupBy(*BATCH_ORDER_KEY, "product", "item_type")
        .agg(
            count("*").alias("n_rows"),
            zero_if_null(F.sum("product_qty")).alias("total_qty"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .where(col("n_rows") > 1)
    )


def find_conflicting_values(
    cells: DataFrame, keys: Sequence[str], field: str
) -> DataFrame:
    """Return the keys, each ``value`` and its ``n_rows`` for groups with conflicting ``field`` values.

    Nulls never cause a conflict, but are included in the output for groups that have one.
    """
    value_counts = cells.groupBy(*keys, col(field).alias("value")).agg(
        count("*").alias("n_rows")
    )
    # Referencing n_rows on both sides of the join lets them share a single scan of the cells.
    n_non_null = when(col("value").isNotNull(), col("n_rows"))
    conflicting_keys = (
        value_counts.groupBy(*keys)
        .agg(count(n_non_null).alias("n"))
        .where(col("n") > 1)
    )
    return lookup(value_counts, conflicting_keys, keys, "left_semi", match_nulls=True)


def check_batch_consistency(cells: DataFrame, batches: DataFrame) -> DataFrame:
    """Check that each batch's cells match its company and customer, including empty batches.

    The customer check also passes if the customer is null in every cell.
    """

    def all_match_batch(field: str) -> Column:
        bounds_match = [
            col(f"{bound}_{field}") == col(f"batch_{field}")
            for bound in ("least", "greatest")
        ]
        return (
            (col(f"n_with_{field}") == col("n_cells"))
            & bounds_match[0]
            & bounds_match[1]
        )

    aggregates = [count("*").alias("n_cells")]
    for field in ("company", "customer"):
        aggregates += [
            count(field).alias(f"n_with_{field}"),
            F.min(field).alias(f"least_{field}"),
            F.max(field).alias(f"greatest_{field}"),
        ]
    customer_ok = (col("n_with_customer") == 0) | all_match_batch("customer")
    return (
        _select_job_details(batches)
        .join(cells.groupBy("batch_id").agg(*aggregates), "batch_id", "left")
        .select(
            "batch_id",
            zero_if_null("n_cells").alias("n_cells"),
            zero_if_null(col("n_cells") - col("n_with_customer")).alias(
                "n_blank_customers"
            ),
            coalesce(all_match_batch("company"), lit(False)).alias("company_ok"),
            coalesce(customer_ok, lit(False)).alias("customer_ok"),
        )
    )


def _find_batch_violations(cells: DataFrame, batches: DataFrame) -> DataFrame:
    """Find empty batches, mismatched customers, and null customers mixed with the batch's customer."""
    customer_counts = cells.groupBy("batch_id", "customer").agg(
        count("*").alias("n_rows")
    )
    batch_customers = _select_job_details(batches).join(
        customer_counts, "batch_id", "left"
    )
    customer = col("customer")
    matches_batch = col("customer").eqNullSafe(col("batch_customer"))
    mismatched = batch_customers.where(customer.isNotNull() & ~matches_batch)

    batch_stats = batch_customers.groupBy("batch_id").agg(
        count("n_rows").alias("n_values"),
        bool_or(customer.isNotNull() & matches_batch).alias("names_own"),
        zero_if_null(F.sum(when(customer.isNull(), col("n_rows")))).alias("n_blank"),
    )
    rules = {
        "no_cells": (col("n_values") == 0, None),
        "customer": (col("names_own") & (col("n_blank") > 0), None),
    }
    batch_violations = batch_stats.select(
        "batch_id", explode_failed_rules(rules), "n_blank"
    ).toDF(*VIOLATION_COLUMNS)
    return batch_violations.unionByName(
        to_violations(mismatched, "customer", "customer")
    )


def find_missing_abbreviations(batches: DataFrame, masters: Masters) -> DataFrame:
    """Find batches whose company lacks the abbreviation needed to build order names."""
    companies_without_abbr = masters.companies.where(col("abbr").isNull())
    invalid_batches = lookup(batches, companies_without_abbr, ["company"], "left_semi")
    return to_violations(invalid_batches, "company_abbr", "company", lit(1))


def _aggregate_violations(violations: Sequence[DataFrame]) -> DataFrame:
    by_value = union_all(*violations).groupBy("batch_id", "rule", "value")
    return by_value.agg(F.sum("n_rows").alias("n_rows"))


def find_cell_violations(
    batches: DataFrame,
    cells: DataFrame,
    masters: Masters,
    normalized_cells: DataFrame | None = None,
) -> DataFrame:
    """Return the batches' cell-level violations, such as invalid references and duplicates.

    ``normalized_cells`` holds the same cells, normalized for comparison with one another.
    """
    normalized_cells = cells if normalized_cells is None else normalized_cells
    field_rule = (
        when(col("rule") == "required", "required")
        .when(col("field") == "shipping_address", "address")
        .otherwise("link")
    )
    field_and_value = concat_ws(": ", "field", "value")
    cells_with_address = not_null(normalized_cells, "shipping_address")
    conflicting_addresses = find_conflicting_values(
        cells_with_address, BATCH_ORDER_KEY, "shipping_address"
    )
    violations = union_all(
        to_violations(conflicting_addresses, "address", "value"),
        to_violations(
            find_field_violations(cells, masters), field_rule, field_and_value
        ),
        to_violations(
            find_duplicate_products(normalized_cells), "duplicate_product", "product"
        ),
    )
    return _aggregate_violations(
        [
            filter_to_batches(violations, batches),
            _find_store_and_customer_violations(cells, batches, masters),
            _find_batch_violations(cells, batches),
        ]
    )


def find_header_violations(
    batches: DataFrame,
    matched_orders: DataFrame,
    stored_orders: DataFrame,
    options: ImportOptions,
    normalize: Callable[[DataFrame], DataFrame] = lambda orders: orders,
) -> DataFrame:
    """Return the batches' order-level violations, given the output of `match_orders`.

    ``normalize`` is applied to incoming and stored orders before they are joined on their keys.
    """
    company = col("company")
    year_week = col("year_week")
    status = period_status(year_week, to_date("submitted_at"), options.iso_weeks)
    rules = {
        "company": (
            company.isNotNull() & ~company.eqNullSafe(col("batch_company")),
            company,
        ),
        "period": (year_week.isNotNull() & (status != "ok"), year_week),
        "ambiguous": (col("n_matches") > 1, concat_ws("|", *ORDER_KEY)),
    }
    orders = lookup(
        matched_orders,
        _select_job_details(batches).select("batch_id", "batch_company"),
        ["batch_id"],
    )
    violations = [
        orders.select("batch_id", explode_failed_rules(rules), "n_cells").toDF(
            *VIOLATION_COLUMNS
        )
    ]
    if options.reject_split_currencies:
        split_currencies = find_conflicting_values(
            matched_orders, KEY_WITHOUT_CURRENCY, "currency"
        ).dropna(subset="value")
        violations.append(to_violations(split_currencies, "split_currency", "value"))
    if options.reject_currency_changes:
        currency_changes = find_currency_changes(
            normalize(matched_orders), normalize(stored_orders)
        )
        violations.append(
            to_violations(currency_changes, "currency_change", "order_name", "n_cells")
        )
    return _aggregate_violations(violations)


def find_order_violations(
    batches: DataFrame,
    cells: DataFrame,
    stored_orders: DataFrame,
    masters: Masters,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return all violations for the batches, given their cells and the existing stored orders."""
    cells = prefilter_to_batches(cells, batches)

    def check_headers() -> DataFrame:
        matched_orders = match_orders(
            build_incoming_orders(cells, batches), stored_orders
        )
        return materialize(
            find_header_violations(batches, matched_orders, stored_orders, options)
        )

    def check_cells() -> DataFrame:
        return materialize(find_cell_violations(batches, cells, masters))

    return union_all(*run_in_parallel(cells.sparkSession, check_headers, check_cells))
