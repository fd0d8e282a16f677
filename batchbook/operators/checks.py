"""The violation schema and helpers shared by all validation checks.

Invalid data never raises. It is reported as a *violation*: a row of ``batch_id``, ``rule``, the
offending ``value`` as a string, and ``n_rows``, the number of affected input rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from batchbook.functions.text import empty_if_null

VIOLATION_COLUMNS = ("batch_id", "rule", "value", "n_rows")


def to_violations(
    df: DataFrame,
    rule: Column | str,
    value: Column | str,
    n_rows: Column | str = "n_rows",
) -> DataFrame:
    """Convert each row to a violation. A string ``rule`` is a literal name, not a column."""
    violations = df.select("batch_id", lit(rule), value, n_rows).toDF(
        *VIOLATION_COLUMNS
    )
    return violations.withColumns(
        {"value": col("value").cast("string"), "n_rows": col("n_rows").cast("long")}
    )


def explode_failed_rules(rules: Mapping[str, tuple[Column, Column | None]]) -> Column:
    """Generate a (rule, value) row per failed rule. ``rules`` maps names to (failed, value)."""
    failures = [
        when(
            failed,
            struct(lit(rule).alias("rule"), _to_string_literal(value).alias("value")),
        )
        for rule, (failed, value) in rules.items()
    ]
    return inline(array_compact(array(*failures)))


def _to_string_literal(value: Column | None) -> Column:
    return lit(value).cast("string")


def add_verdicts(batches: DataFrame, violations: DataFrame) -> DataFrame:
    """Add ``accepted`` and the sorted ``failed_rules``. Any violation rejects the whole batch."""
    failures = violations.groupBy("batch_id").agg(
        array_join(sort_array(collect_set("rule")), ",").alias("failed_rules")
    )
    return batches.join(failures, "batch_id", "left").select(
        *batches.columns,
        col("failed_rules").isNull().alias("accepted"),
        empty_if_null("failed_rules").alias("failed_rules"),
    )
