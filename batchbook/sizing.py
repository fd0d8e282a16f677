"""Size estimates for choosing between a simple plan and one that splits large groups.

These checks only affect the execution plan, never the results.
"""

import math

from pyspark.sql import DataFrame, SparkSession

GROUP_LIMIT_SETTING = "spark.batchbook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 20_000

RANGE_BYTES_SETTING = "spark.batchbook.rangeBytes"
DEFAULT_RANGE_BYTES = 2**20

# The size Spark reports for an input that has no statistics.
UNKNOWN_SIZE = 2**63 - 1

# Sufficient parallelism for input that is small enough to broadcast.
MIN_TASKS = 16

# Target input size per task for CPU-bound work such as decompression.
BYTES_PER_CPU_BOUND_TASK = 2**22

# Target input size per streaming state store partition.
BYTES_PER_STATE_PARTITION = 2**24


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single window or nested array."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_range_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes of an attachment that one task splits into lines."""
    return int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size times ``multiplier`` is within the broadcast threshold."""
    size = multiplier * _estimate_size_bytes(df)
    return size <= _get_bytes_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def fits_one_split(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to fit in one input split."""
    size = _estimate_size_bytes(df)
    return size <= _get_bytes_setting(
        df.sparkSession, "spark.sql.files.maxPartitionBytes"
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input is small enough for Spark to coalesce it into one partition."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") != "true":
        return False
    return sum(_get_input_sizes(df)) <= min(
        _get_bytes_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
        ),
        _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold"),
    )


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate the number of input splits, ignoring inputs of unknown size."""
    size = sum(size for size in _get_input_sizes(df) if size < UNKNOWN_SIZE)
    return math.ceil(
        size / _get_bytes_setting(df.sparkSession, "spark.sql.files.maxPartitionBytes")
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for CPU-bound work that costs much more per byte than a scan."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if fits_broadcast(df):
        return min(n_cores, MIN_TASKS)
    n_waves = max(
        math.ceil(_estimate_size_bytes(df) / (BYTES_PER_CPU_BOUND_TASK * n_cores)), 1
    )
    return min(n_waves * n_cores, get_shuffle_partitions(spark))


def estimate_state_partitions(*tables: DataFrame) -> int:
    """Estimate the number of state partitions for a stream whose only input is ``tables``."""
    spark = tables[0].sparkSession
    size = sum(size for table in tables for size in _get_input_sizes(table))
    needed = max(
        math.ceil(size / BYTES_PER_STATE_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    return min(needed, get_shuffle_partitions(spark))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition broadcast-sized input to use more cores. Tiny or large input is unchanged."""
    if is_small_input(df) or not fits_broadcast(df):
        return df
    return df.repartition(estimate_task_count(df))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_input_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def _get_bytes_setting(spark: SparkSession, key: str) -> int:
    """Return a size setting such as '10MB' in bytes, or -1 if it is disabled."""
    value = spark.conf.get(key)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return -1 if value.startswith("-") else parse_bytes(value)
