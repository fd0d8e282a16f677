"""String predicates, and normalization for matching near-identical names."""

import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    trim,
)
from pyspark.sql.types import StringType


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ends_with_any(text: Column, suffixes: Sequence[str]) -> Column:
    """Check whether the string ends with any of the suffixes (case-sensitive)."""
    return reduce(operator.or_, [text.endswith(suffix) for suffix in suffixes])


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_case_and_accents(text: Column | str) -> Column:
    """Lowercase the string and strip accents."""

    # Spark has no built-in Unicode normalization, so this step runs as an Arrow kernel.
    @arrow_udf(StringType())
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return lower(regexp_replace(decompose(text), r"\p{Mn}", ""))


def fold_key(text: Column | str) -> Column:
    """Lowercase the string, and strip accents and trailing spaces."""
    return rtrim(normalize_case_and_accents(text))


def fold_name(name: Column | str) -> Column:
    """Lowercase the name, strip accents, collapse repeated spaces and trim it."""
    return trim(regexp_replace(normalize_case_and_accents(name), " {2,}", " "))
