"""Apply fixes to input rows while keeping a per-row audit trail of the changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    stack,
    struct,
    when,
)

from batchbook.functions.fingerprints import row_fingerprint
from batchbook.operators.joins import HotKeys, lookup
from batchbook.operators.spelling import suggest_names
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize

EDITS_TYPE = (
    "array<struct<fix string, field string, old_value string, new_value string>>"
)

# In names shorter than this, a one-letter difference is treated as a different name, not a typo.
MIN_TYPO_LENGTH = 5


def add_edit_tracking(rows: DataFrame) -> DataFrame:
    """Add a ``row_id``, a ``dropped`` flag and an empty ``edits`` array to each row."""
    tracking_columns = {
        "row_id": monotonically_increasing_id(),
        "dropped": lit(False),
        "edits": array().cast(EDITS_TYPE),
    }
    return materialize(rows.withColumns(tracking_columns))


def find_hot_batches(rows: DataFrame) -> HotKeys:
    """Return the hot ``batch_id`` keys of the editable rows, for salting skewed joins."""
    return HotKeys(rows, ["batch_id"], ["row_id"])


def exclude_dropped_rows(rows: DataFrame) -> DataFrame:
    """Filter out the rows that a fix has marked as dropped."""
    return rows.where(~col("dropped"))


def has_failed_rule(*rules: str) -> Column:
    """Check whether the row's ``failed_rules`` contains any of the given rules."""
    return arrays_overlap(split("failed_rules", ","), lit(list(rules)))


def edit(rows: DataFrame, fix: str, applies: Column, **values: Column) -> DataFrame:
    """Set the values on non-dropped rows where the fix applies, logging changes in ``edits``."""
    updates, audit_entries = {}, []
    for field, value in values.items():
        is_changed = applies & ~col("dropped") & ~col(field).eqNullSafe(value)
        entry = struct(
            lit(fix), lit(field), col(field).cast("string"), value.cast("string")
        )
        updates[field] = when(is_changed, value).otherwise(col(field))
        audit_entries.append(
            when(is_changed, array(entry).cast(EDITS_TYPE)).otherwise(array())
        )
    return rows.withColumns({**updates, "edits": concat("edits", *audit_entries)})


def drop(rows: DataFrame, fix: str, applies: Column) -> DataFrame:
    """Soft-delete the rows where the fix applies, retaining them for the audit trail."""
    return edit(rows, fix, applies, dropped=lit(True))


def flag_duplicates(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``content``, a fingerprint of the fields, and ``is_copy`` for duplicates in a batch."""
    rows = rows.withColumn("content", row_fingerprint(*[col(name) for name in fields]))
    first_ids = (
        exclude_dropped_rows(rows)
        .groupBy("batch_id", "content")
        .agg(F.min("row_id").alias("first_id"))
    )
    return lookup(rows, first_ids, ["batch_id", "content"]).withColumn(
        "is_copy", col("row_id") != col("first_id")
    )


def respell(
    rows: DataFrame,
    fields: Mapping[str, Column],
    doctypes: Sequence[str],
    masters: Masters,
) -> DataFrame:
    """Correct unknown names that unambiguously match one known name.

    ``fields`` maps each field to the doctype it references on a row. A correction may change case,
    accents, spaces and one letter, but never a digit: 'Dock 9' is not a misspelled 'Dock 1'.
    """
    known_names = masters.known({doctype: doctype for doctype in doctypes}).toDF(
        "scope", "value"
    )
    stack_args = [
        column for field, doctype in fields.items() for column in (doctype, col(field))
    ]
    used_names = rows.select(
        stack(lit(len(fields)), *stack_args).alias("scope", "value")
    ).dropna()
    unknown_names = lookup(
        used_names.distinct(), known_names, ["scope", "value"], "left_anti"
    )

    digits = [regexp_replace(name, "[^0-9]", "") for name in ("value", "suggestion")]
    max_distance = (length("suggestion") >= MIN_TYPO_LENGTH).cast("int")
    is_confident = (
        ~col("tied") & (col("distance") <= max_distance) & (digits[0] == digits[1])
    )
    corrections = materialize(
        suggest_names(unknown_names, known_names)
        .where(is_confident)
        .select("scope", "value", "suggestion")
    )
    suggestion = col("suggestion")
    hot_keys = {field: HotKeys(rows, [field], ["row_id"]) for field in fields}
    for field, doctype in fields.items():
        field_corrections = corrections.withColumnRenamed("value", field)
        rows = lookup(
            rows.withColumn("scope", doctype),
            field_corrections,
            ["scope", field],
            hot=hot_keys[field],
        )
        rows = edit(rows, "respell", suggestion.isNotNull(), **{field: suggestion})
        rows = rows.drop("scope", "suggestion")
    return rows
