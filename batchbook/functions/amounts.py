"""Exact decimal arithmetic for amounts and quantities. All rounding is half-up."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, when
from pyspark.sql.types import DecimalType

from batchbook.functions.text import matches

MONEY_TYPE = DecimalType(18, 6)
TOTAL_TYPE = DecimalType(28, 6)
WIDE_TOTAL_TYPE = DecimalType(38, 6)

NUMBER_PATTERN = r"-?[0-9]{1,12}(\.[0-9]+)?"


def parse_number(text: Column) -> Column:
    """Parse a string as a decimal with scale 6, returning null if it is not a valid number."""
    return when(matches(text, NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to two decimal places."""
    return F.round(amount, 2)


def sum_amounts(amount: Column | str) -> Column:
    """Sum a group's amounts without rounding, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def net_amount() -> Column:
    """Return debit minus credit, treating nulls as 0."""
    return zero_if_null("debit") - zero_if_null("credit")


def discount_amount(price: Column, percent: Column) -> Column:
    """Compute the discount on a price to six decimal places. A null percentage counts as 0."""
    # Round to four places, then multiply by 0.01: with division, Spark would round twice.
    return (F.round(price * zero_if_null(percent), 4) * lit(Decimal("0.01"))).cast(
        TOTAL_TYPE
    )


def sum_item_quantities(items: Column | str) -> Column:
    """Sum ``qty`` over an array of order items, returning 0 for an empty or null array."""
    total = aggregate(
        items,
        lit(0).cast(TOTAL_TYPE),
        lambda acc, item: (acc + zero_if_null(item.qty)).cast(TOTAL_TYPE),
    )
    return zero_if_null(total)


def sum_item_values_millionths(items: Column | str) -> Column:
    """Sum ``qty * rate`` over an array of order items, in millionths of the currency unit.

    Each product has twelve decimal places. Scaling to millionths preserves them within Spark's
    38-digit precision limit, so the value is rounded only once, by `millionths_to_cents`.
    """

    def add_item_value(acc: Column, item: Column) -> Column:
        value = (item.qty * 1_000_000).cast(DecimalType(18, 0)) * item.rate
        return (acc + zero_if_null(value)).cast(WIDE_TOTAL_TYPE)

    return zero_if_null(aggregate(items, lit(0).cast(WIDE_TOTAL_TYPE), add_item_value))


def millionths_to_cents(millionths: Column | str) -> Column:
    """Convert millionths to currency units, rounded to two decimal places."""
    return (F.round(millionths, -4) * lit(Decimal("0.000001"))).cast(DecimalType(38, 2))
