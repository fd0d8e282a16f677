"""Test column functions against Python's date and decimal arithmetic."""

import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from batchbook.functions import amounts, naming, periods
from batchbook.functions.fingerprints import row_fingerprint
from batchbook.functions.text import fold_name


def apply(spark, func, schema: str, *inputs) -> list:
    df = spark.createDataFrame(list(zip(*inputs)), schema)
    return [row[0] for row in df.select(func(*map(col, df.columns))).collect()]


def test_week_mondays_match_python_over_fifty_years(spark):
    weeks = [(year, week) for year in range(1990, 2041) for week in range(54)]
    labels = [f"{year}-{week:02d}" for year, week in weeks]
    expected = [datetime.strptime(f"{label}-1", "%Y-%W-%w").date() for label in labels]
    assert apply(spark, periods.week_monday, "label string", labels) == expected

    def get_iso_monday(year: int, week: int) -> date | None:
        is_valid_week = 1 <= week <= date(year, 12, 28).isocalendar().week
        return date.fromisocalendar(year, week, 1) if is_valid_week else None

    expected_iso = [get_iso_monday(*week) for week in weeks]
    assert apply(spark, periods.iso_week_monday, "label string", labels) == expected_iso


def test_delivery_date_accepts_today_through_sunday_across_year_boundary(spark):
    days = [
        date(year, 12, 24) + timedelta(n) for year in (2020, 2024) for n in range(16)
    ]
    current_dates, requested_dates = zip(
        *[(today, day) for today in days for day in days]
    )
    labels = [day.strftime("%G-%V-%u") for day in requested_dates]
    expected = [
        day if 0 <= (day - today).days <= 6 - today.weekday() else None
        for today, day in zip(current_dates, requested_dates)
    ]
    schema = "label string, today date"
    assert (
        apply(spark, periods.delivery_date, schema, labels, current_dates) == expected
    )


def test_parse_number(spark):
    texts = [
        "007",
        "-0.0000005",
        "0.9999995",
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "9" * 13,
    ]
    expected = [7, Decimal("-0.000001"), 1, *[None] * 7]
    assert apply(spark, amounts.parse_number, "text string", texts) == expected


def test_discount_is_rounded_once(spark):
    prices = [Decimal(text) for text in ("0.000001", "0.000001", "999999999999.999999")]
    percents = [Decimal(text) for text in ("49.999999", "50", "33.333333")]
    schema = "price decimal(18,6), percent decimal(18,6)"
    expected = [0, Decimal("0.000001"), Decimal("333333330000")]
    assert apply(spark, amounts.discount_amount, schema, prices, percents) == expected


def test_order_value_is_rounded_once(spark):
    def compute_order_value(items):
        return amounts.millionths_to_cents(amounts.sum_item_values_millionths(items))

    below_half_cent = (Decimal("0.999999"), Decimal("0.005"))
    large = (Decimal(10**11), Decimal(10**11))
    orders = [
        [below_half_cent],
        [below_half_cent, large],
        [(Decimal(-1), Decimal("0.005")), None],
        [],
        None,
    ]
    schema = "items array<struct<qty decimal(18,6), rate decimal(28,6)>>"
    assert apply(spark, compute_order_value, schema, orders) == [
        0,
        10**22,
        Decimal("-0.01"),
        0,
        0,
    ]


def test_format_serial_name_does_not_truncate_long_numbers(spark):
    def format_voucher_name(number):
        return naming.format_serial_name(lit("V-"), number, naming.VOUCHER_DIGITS)

    assert apply(spark, format_voucher_name, "number long", [7, 123456]) == [
        "V-00007",
        "V-123456",
    ]


def test_fold_name_normalizes_case_accents_and_spaces(spark):
    names = [
        "  José   ÑANDÚ ",
        unicodedata.normalize("NFD", "Cía"),
        "İß\t",
        "ΟΔΌΣ",
        "한",
        None,
    ]
    expected = [
        "jose nandu",
        "cia",
        "iß\t",
        "οδος",
        unicodedata.normalize("NFD", "한"),
        None,
    ]
    assert apply(spark, fold_name, "name string", names) == expected


def test_row_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    a_values, b_values = zip(
        (None, "a"), ("a", None), ("a", ""), ("", "a"), ("ab", ""), ("a", "b")
    )
    assert (
        len(
            set(apply(spark, row_fingerprint, "a string, b string", a_values, b_values))
        )
        == 6
    )
