"""Filter submitted batches and validate their manifests before import."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from batchbook.functions.text import ends_with_any, null_if_empty
from batchbook.model import (
    COMPLETED,
    JOURNAL_EXTENSIONS,
    JOURNAL_IMPORT_TYPE,
    ORDER_IMPORT_TYPE,
    WORKBOOK_EXTENSIONS,
)
from batchbook.operators.checks import explode_failed_rules
from batchbook.operators.joins import lookup, prefilter_by_keys, salted_lookup
from batchbook.sizing import fits_broadcast


def waiting(batches: DataFrame) -> DataFrame:
    """Return the batches that are not marked as completed."""
    return batches.where(col("status") != COMPLETED)


def journal_batches(batches: DataFrame) -> DataFrame:
    """Return the batches that import a journal."""
    return batches.where(col("import_type") == JOURNAL_IMPORT_TYPE)


def order_batches(batches: DataFrame) -> DataFrame:
    """Return the batches that import an order sheet."""
    return batches.where(col("import_type") == ORDER_IMPORT_TYPE)


def filter_to_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Keep the rows that belong to the given batches."""
    return lookup(df, batches.select("batch_id"), ["batch_id"], "left_semi")


def exclude_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Drop the rows that belong to the given batches."""
    return lookup(df, batches.select("batch_id"), ["batch_id"], "left_anti")


def filter_input_to_batches(
    df: DataFrame, batches: DataFrame, row_number_col: str
) -> DataFrame:
    """Like `filter_to_batches`, but salted for input tables that may be skewed to one batch."""
    return salted_lookup(
        df, batches.select("batch_id"), ["batch_id"], "left_semi", [row_number_col]
    )


def prefilter_to_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Like `filter_to_batches`, but return ``df`` unfiltered if filtering would need a shuffle."""
    return prefilter_by_keys(df, batches.select("batch_id"))


def aggregate_batches(
    df: DataFrame, batches: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute a per-batch ``aggregate`` for the given batches, using a single join.

    Other batches are filtered out before aggregating if that needs no shuffle, otherwise after.
    """
    if fits_broadcast(batches.select("batch_id")):
        return aggregate(prefilter_to_batches(df, batches))
    return filter_to_batches(aggregate(df), batches)


def distinct_batch_ids(df: DataFrame) -> DataFrame:
    """Return the distinct batch IDs in ``df``."""
    return df.select("batch_id").distinct()


def find_manifest_violations(batches: DataFrame) -> DataFrame:
    """Return the batch_id, rule and value of each violation that prevents a job from starting."""
    file = null_if_empty("import_file")
    import_type = col("import_type")
    is_journal = import_type == JOURNAL_IMPORT_TYPE
    is_orders = import_type == ORDER_IMPORT_TYPE
    has_invalid_extension = (is_journal & ~ends_with_any(file, JOURNAL_EXTENSIONS)) | (
        is_orders & ~ends_with_any(file, WORKBOOK_EXTENSIONS)
    )
    rules = {
        "no_file": (file.isNull(), None),
        "no_company": (null_if_empty("company").isNull(), None),
        "no_journal_type": (is_journal & null_if_empty("journal_type").isNull(), None),
        "extension": (has_invalid_extension, file),
        "import_type": (~is_journal & ~is_orders, import_type),
    }
    return batches.select("batch_id", explode_failed_rules(rules))
