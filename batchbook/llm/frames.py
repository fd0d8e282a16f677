"""Shared helpers for corpus operators: table readers, pass-through columns and Python UDFs."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from batchbook.sizing import fits_one_split, is_small_input
from batchbook.sources.scratch import materialize

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Once split into words or tokens, a text batch uses about 20x its original size in Python memory.
TEXT_BATCH_BYTES = "4m"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and apply `prepare_for_text_processing`."""
    return prepare_for_text_processing(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Prepare a file-backed DataFrame for processing that costs far more per byte than a scan.

    A table that a single task would read is repartitioned across all cores, unless it is small.
    Also sets an Arrow batch size suited to text if the session has not configured one.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, TEXT_BATCH_BYTES)
    n_cores = spark.sparkContext.defaultParallelism
    if is_small_input(df) or not fits_one_split(df) or len(df.inputFiles()) >= n_cores:
        return df
    return df.repartition(n_cores)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and let Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    working_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *working_columns)


def unpack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns`, adding or overwriting the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text").cast("string"))


def make_text_udf(
    func: Callable[..., Any], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a function of a text's UTF-8 bytes as an Arrow UDF. Null text is passed as empty bytes.

    Additional columns are passed as Python values. Rows are transferred in Arrow batches, and
    ``return_type`` is the SQL type of the function's result.
    """
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return lambda text, *extra_columns: apply(
        empty_if_null(text).cast("binary"), *extra_columns
    )
