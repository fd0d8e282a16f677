"""Gap-free document numbering that resumes from stored counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from batchbook.functions.amounts import zero_if_null
from batchbook.functions.naming import format_serial_name, parse_serial_name
from batchbook.operators.joins import lookup, not_null, union_all
from batchbook.operators.sequences import position, scan


def number_documents(
    documents: DataFrame, order_by: Sequence[str], counters: DataFrame, digits: int
) -> DataFrame:
    """Add a sequential ``number`` and a ``name`` within each ``prefix``, sorted by ``order_by``.

    ``counters`` holds the last number assigned per prefix; a prefix without a counter starts at 1.
    Skewed prefixes are supported.
    """
    numbered = scan(documents, ["prefix"], order_by, {"number": position()})
    return (
        lookup(numbered, counters, ["prefix"])
        .withColumn("number", col("number") + zero_if_null("last_number"))
        .withColumn("name", format_serial_name(col("prefix"), col("number"), digits))
        .drop("last_number")
    )


def find_stale_counters(counters: DataFrame, documents: DataFrame) -> DataFrame:
    """Return missing or stale counters, set to the highest number used in a document ``name``."""
    numbered = not_null(documents.select(*parse_serial_name(col("name"))), "number")
    stored_counters = counters.withColumnRenamed("last_number", "counted")
    last_used = lookup(get_last_numbers(numbered), stored_counters, ["prefix"])
    return last_used.where(col("last_number") > zero_if_null("counted")).drop("counted")


def merge_counters(counters: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge counter tables, keeping the highest ``last_number`` for each prefix."""
    if not others:
        return counters
    all_counters = union_all(counters, *others)
    return all_counters.groupBy("prefix").agg(F.max("last_number").alias("last_number"))


def get_last_numbers(numbered: DataFrame) -> DataFrame:
    """Return the highest number used for each non-null prefix, as ``last_number``."""
    with_prefix = numbered.where(col("prefix").isNotNull())
    return with_prefix.groupBy("prefix").agg(F.max("number").alias("last_number"))
