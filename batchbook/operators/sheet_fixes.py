"""Automatic fixes for rejected order sheets, inferred from each sheet's own content.

No fix guesses a quantity, a price or a week, and each applies only while a validation rule that
it addresses is failing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, transform, trim, when

from batchbook.functions.naming import store_name, warehouse_name
from batchbook.functions.text import matches
from batchbook.operators.editing import (
    drop,
    edit,
    has_failed_rule,
    find_hot_batches,
    exclude_dropped_rows,
    respell,
    flag_duplicates,
)
from batchbook.operators.joins import lookup
from batchbook.operators.order_cells import filled
from batchbook.operators.order_checks import LINKED_DOCTYPES
from batchbook.sources.masters import Masters
from batchbook.sources.workbooks import ATTRIBUTES

# Fields that a sheet usually repeats on every row, mapped to the rule that a blank value violates.
SHARED_FIELDS = {
    "customer": "customer",
    "store": "required",
    "category": "required",
    "currency": "required",
    "reference_1": "required",
}


def respell_sheets(sheets: DataFrame, masters: Masters) -> DataFrame:
    """Correct misspelt companies, customers, products, categories, currencies, units, addresses."""
    doctypes = {**LINKED_DOCTYPES, "customer": "Customer"}
    fields = {
        field: when(_has_product() & filled(field).isNotNull(), doctype)
        for field, doctype in doctypes.items()
    }
    return respell(sheets, fields, list(doctypes.values()), masters)


def mend_sheets(sheets: DataFrame, verdicts: DataFrame, masters: Masters) -> DataFrame:
    """Apply one pass of fixes to editable sheet rows, based on each batch's ``failed_rules``."""
    batches = lookup(verdicts, masters.companies, ["company"])
    batches = batches.select("batch_id", "failed_rules", "abbr")
    shared_value_aggs = [
        when(F.min(filled(name)) == F.max(filled(name)), F.min(filled(name))).alias(
            f"all_{name}"
        )
        for name in SHARED_FIELDS
    ]
    shared_values = (
        exclude_dropped_rows(sheets)
        .where(_has_product())
        .groupBy("batch_id")
        .agg(*shared_value_aggs)
    )
    return (
        flag_duplicates(sheets, [*ATTRIBUTES, "periods"])
        .transform(
            lookup,
            batches.join(shared_values, "batch_id"),
            ["batch_id"],
            hot=find_hot_batches(sheets),
        )
        .transform(
            drop,
            "drop_repeated_row",
            has_failed_rule("duplicate_product") & col("is_copy"),
        )
        .transform(_repair_attributes)
        .transform(_repair_periods)
        .select(*sheets.columns)
    )


def _has_product() -> Column:
    return filled("product").isNotNull()


def _normalize_number(text: Column) -> Column:
    """Trim spaces and convert a decimal comma to a point. '1,000' is ambiguous and left as is."""
    return regexp_replace(trim(text), r"\A([0-9]+),([0-9]{1,2})\z", "$1.$2")


def _repair_attributes(rows: DataFrame) -> DataFrame:
    for name, rule in SHARED_FIELDS.items():
        shared_value = col(f"all_{name}")
        is_fillable = _has_product() & filled(name).isNull() & shared_value.isNotNull()
        rows = edit(
            rows,
            "fill_from_other_rows",
            has_failed_rule(rule) & is_fillable,
            **{name: shared_value},
        )

    store = store_name("store")
    is_warehouse_name = col("store") == warehouse_name(store, col("abbr"))
    rows = edit(
        rows, "shorten_store", has_failed_rule("store") & is_warehouse_name, store=store
    )

    percent = _normalize_number(regexp_replace("discount", r"(?<=[0-9]) ?%\z", ""))
    rows = edit(
        rows, "reformat_number", has_failed_rule("bad_discount"), discount=percent
    )
    return edit(
        rows,
        "reformat_number",
        has_failed_rule("bad_price"),
        price=_normalize_number(col("price")),
    )


def _transform_period_field(field: str, func: Callable[[Column], Column]) -> Column:
    return transform(
        "periods", lambda period: period.withField(field, func(period[field]))
    )


def _repair_periods(rows: DataFrame) -> DataFrame:
    quantities = _transform_period_field(
        "qty", lambda qty: when(qty != "None", _normalize_number(qty))
    )
    rows = edit(
        rows, "reformat_number", has_failed_rule("bad_quantity"), periods=quantities
    )

    unpadded_week_pattern = r"\A([0-9]{4})-([0-9](?:-[1-7])?)\z"
    labels = _transform_period_field(
        "label", lambda label: regexp_replace(label, unpadded_week_pattern, r"$1-\0$2")
    )
    rows = edit(rows, "pad_week", has_failed_rule("period"), periods=labels)

    def is_not_total(period: Column) -> Column:
        return ~matches(period["label"], "(?i)total").eqNullSafe(True)

    return edit(
        rows,
        "drop_total_column",
        has_failed_rule("period"),
        periods=F.filter("periods", is_not_total),
    )
