"""Name and ID generation for imported documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    sha1,
    substring,
    substring_index,
    year,
)

from batchbook.functions.text import null_if_empty

VOUCHER_DIGITS = 5
ORDER_DIGITS = 7

ORDER_SERIES_PREFIX = "SO-"

SERIAL_NAME_PATTERN = r"(?s)\A(.*-)([0-9]{1,18})\z"


def voucher_prefix(submitted_at: Column) -> Column:
    """Build a journal's series prefix from the submission year, not the posting year."""
    return format_string("ACC-JV-%d-", year(submitted_at))


def order_prefix(abbr: Column, year_week: Column) -> Column:
    """Build an order's series prefix, or null if its company has no abbreviation."""
    return concat(lit(ORDER_SERIES_PREFIX), abbr, lit("-"), year_week, lit("-"))


def format_serial_name(prefix: Column, number: Column, digits: int) -> Column:
    """Append the number to the prefix, zero-padded to ``digits`` but never truncated."""
    return concat(prefix, format_string(f"%0{digits}d", number))


def parse_serial_name(name: Column) -> tuple[Column, Column]:
    """Split a name into ``prefix`` and ``number``, which is null without a '-<digits>' suffix."""
    prefix, digits = (
        regexp_extract(name, SERIAL_NAME_PATTERN, group) for group in (1, 2)
    )
    return prefix.alias("prefix"), digits.try_cast("long").alias("number")


def line_id(voucher_no: Column, line_no: Column) -> Column:
    """Build a journal line's short ID. It has only 40 bits, so it is never used as a join key."""
    return substring(sha1(concat(lower(voucher_no), line_no.cast("string"))), -10, 10)


def line_index(line_no: Column) -> Column:
    """Return a line's position in its entry. File line numbers start at 2, after the header."""
    return line_no - 1


def warehouse_name(store: Column, abbr: Column) -> Column:
    """Build a warehouse name from a store and company abbreviation, or null if either is missing."""
    return concat(null_if_empty(store), lit(" - "), abbr)


def store_name(warehouse: Column | str) -> Column:
    """Extract the store name that order sheets use to refer to a warehouse."""
    return substring_index(warehouse, " - ", 1)


def item_description(product: Column, category: Column) -> Column:
    """Build an order item's description from its product and category."""
    return concat(lit("PROD: "), product, lit(" - CAT: "), category)
