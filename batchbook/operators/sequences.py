"""Running aggregates over sorted groups of any size.

A window function sorts each group in a single task. `scan` does that only for groups within the
session's group limit. It range-partitions larger groups into blocks, runs the window in each block,
and combines the result with the aggregates of the preceding blocks. Both paths give the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from batchbook.functions.aggregates import first_filled, last_filled
from batchbook.observing import write_with_metrics
from batchbook.operators.joins import lookup
from batchbook.sizing import get_group_limit, is_small_input, get_shuffle_partitions
from batchbook.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A value accumulated from the start of a group up to each row.

    Attributes:
        value: The input expression, evaluated for each row.
        accumulate: The window function that accumulates the value.
        summarize: The equivalent aggregate function for a whole block, given the sort columns.
        combine: Merges the aggregate of the preceding blocks with the current block's running value.
        frame_end: The end of the window frame: 0 includes the current row, -1 excludes it.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = 0


def running_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the cumulative sum of a non-null value."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda column, _: F.sum(column),
        combine=lambda preceding, current: coalesce(preceding + current, current),
    )


def position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within the group."""
    return running_sum(lit(1))


def running_first(value: Column) -> RunningAggregate:
    """Return an aggregate for the first non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        accumulate=lambda column: first(column, ignorenulls=True),
        summarize=first_filled,
        combine=coalesce,
    )


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        accumulate=lambda column: last(column, ignorenulls=True),
        summarize=last_filled,
        combine=lambda preceding, current: coalesce(current, preceding),
    )


def previous(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return replace(running_last(value), frame_end=-1)


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and row count (``n_rows``) of each group."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per group of ``keys``, sorted ascending by ``order_by``, nulls first.

    Group sizes are computed first, which takes an extra pass over ``df``. If they are available
    more cheaply, pass ``group_sizes`` with the schema that `compute_group_sizes` returns.
    """
    large_groups, n_rows = _find_large_groups(df, keys, group_sizes)
    if not n_rows:
        return df.withColumns(_build_window_columns(keys, order_by, aggregates))

    small_group_rows = lookup(df, large_groups, keys, "left_anti", match_nulls=True)
    large_group_rows = lookup(df, large_groups, keys, "inner", match_nulls=True)
    return small_group_rows.withColumns(
        _build_window_columns(keys, order_by, aggregates)
    ).unionByName(_scan_in_blocks(large_group_rows, n_rows, order_by, aggregates))


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], group_sizes: DataFrame | None
) -> tuple[DataFrame | None, int]:
    """Return the groups over the group limit, each with a ``_group`` ID, and their total row count."""
    if is_small_input(df):
        return None, 0
    group_sizes = compute_group_sizes(df, keys) if group_sizes is None else group_sizes
    large_groups = group_sizes.where(col("n_rows") > get_group_limit(df.sparkSession))
    large_groups = large_groups.select(
        *keys, "n_rows", monotonically_increasing_id().alias("_group")
    )
    large_groups, metrics = write_with_metrics(
        large_groups, materialize, n_rows=F.sum("n_rows")
    )
    return large_groups.drop("n_rows"), metrics["n_rows"] or 0


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        name: agg.accumulate(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
        )
        for name, agg in aggregates.items()
    }


def _scan_in_blocks(
    df: DataFrame,
    n_rows: int,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # AQE won't coalesce these blocks, and each one costs a task and a file in every later step.
    spark = df.sparkSession
    n_blocks = min(
        math.ceil(n_rows / max(get_group_limit(spark), 1)),
        get_shuffle_partitions(spark),
    )
    # Range boundaries can change between evaluations, so materialize the block assignments.
    partitioned = df.repartitionByRange(n_blocks, "_group", *order_by)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_keys = ["_block", "_group"]

    block_summaries = blocks.groupBy(*block_keys).agg(
        *[
            agg.summarize(agg.value, order_by).alias(f"_before_{name}")
            for name, agg in aggregates.items()
        ]
    )
    preceding_aggs = {
        f"_before_{name}": replace(agg, value=col(f"_before_{name}"), frame_end=-1)
        for name, agg in aggregates.items()
    }
    preceding_values = materialize(
        block_summaries.withColumns(
            _build_window_columns(["_group"], ["_block"], preceding_aggs)
        )
    )

    in_block_cols = _build_window_columns(block_keys, order_by, aggregates)
    combined_cols = {
        name: agg.combine(col(f"_before_{name}"), in_block_cols[name])
        for name, agg in aggregates.items()
    }
    return (
        lookup(blocks, preceding_values, block_keys)
        .repartitionById(n_blocks, "_block")
        .withColumns(combined_cols)
        .drop(*block_keys, *preceding_aggs)
    )
