"""Detect exact and near duplicates among staged journals, and journals that are already posted.

Journals are compared by their postings. Line order, line numbers and headers are ignored.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from batchbook.functions.amounts import zero_if_null, sum_amounts
from batchbook.functions.fingerprints import group_fingerprint, row_fingerprint
from batchbook.operators.joins import join_many_to_many, salted_lookup
from batchbook.operators.set_similarity import find_similar_sets
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

CONTENT_KEY = ("fingerprint", "n_lines", "debit_sum")
NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def _posting_fingerprint() -> Column:
    key_cols = [col(name) for name in ("account", "party_type", "party")]
    return row_fingerprint(*key_cols, zero_if_null("debit"), zero_if_null("credit"))


def _content_aggregates() -> list[Column]:
    """Return aggregates that are equal for two groups with the same multiset of postings."""
    return [
        group_fingerprint(_posting_fingerprint()).alias("fingerprint"),
        count("*").alias("n_lines"),
        sum_amounts("debit").alias("debit_sum"),
    ]


def duplicate_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged journals that were uploaded in more than one batch."""
    lines = Tables(spark, data_dir).journal_lines
    journals = materialize(lines.groupBy("batch_id").agg(*_content_aggregates()))
    duplicate_groups = (
        journals.groupBy(*CONTENT_KEY)
        .agg(F.min("batch_id").alias("first_batch_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
    )
    return salted_lookup(
        journals, duplicate_groups, CONTENT_KEY, "inner", ["batch_id"]
    ).select("batch_id", "first_batch_id", "group_size", "n_lines", "debit_sum")


def journals_already_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged journal to every voucher whose uncancelled rows have identical postings."""
    tables = Tables(spark, data_dir)
    journals = materialize(
        tables.journal_lines.groupBy("batch_id").agg(*_content_aggregates())
    )
    vouchers = (
        tables.ledger_entries.where(~col("is_cancelled"))
        .groupBy("voucher_no")
        .agg(*_content_aggregates(), F.min("posting_date").alias("posting_date"))
    )
    return join_many_to_many(journals, vouchers, CONTENT_KEY).select(
        "batch_id", "voucher_no", "n_lines", "debit_sum", "posting_date"
    )


def near_duplicate_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of staged journals whose distinct postings have a Jaccard similarity >= 0.8."""
    lines = Tables(spark, data_dir).journal_lines
    postings = lines.select("batch_id", _posting_fingerprint()).toDF("set_id", "member")
    pairs = find_similar_sets(postings, NEAR_DUPLICATE_THRESHOLD)
    return pairs.withColumnsRenamed({"a": "batch_a", "b": "batch_b"})
