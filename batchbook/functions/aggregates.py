"""Aggregates that support partial aggregation before the shuffle, replacing window functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    any_value,
    array_size,
    coalesce,
    count,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

MERGE_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return a salt key that spreads a group's sketch merges across tasks before the final merge."""
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def first_filled(value: Column, order: Sequence[str]) -> Column:
    """Return the first non-null value, sorting by ``order`` ascending with nulls first."""
    return min_by(value, when(value.isNotNull(), struct(*order)))


def last_filled(value: Column, order: Sequence[str]) -> Column:
    """Return the last non-null value, sorting by ``order`` ascending with nulls first."""
    return max_by(value, when(value.isNotNull(), struct(*order)))


def single_value_or_null(value: Column) -> Column:
    """Return the value if the group has exactly one row, otherwise null."""
    return when(count("*") == 1, any_value(value))


def array_size_or_zero(values: Column | str) -> Column:
    """Return the array size as a long, or 0 for a null array."""
    return coalesce(array_size(values), lit(0)).cast("long")
