"""Period labels: ``YYYY-WW`` for a week and ``YYYY-WW-D`` for a day, where Monday is 1."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    extract,
    format_string,
    lit,
    make_date,
    substring,
    weekday,
    weekofyear,
    when,
)

from batchbook.functions.text import matches

WEEK_PATTERN = r"[0-9]{4}-(?:[0-4][0-9]|5[0-3])"
DAY_PATTERN = WEEK_PATTERN + "-[1-7]"


def is_week_label(label: Column) -> Column:
    """Check whether the label is a week label with a week number from 00 to 53."""
    return matches(label, WEEK_PATTERN)


def extract_label_year(label: Column) -> Column:
    """Extract the year from a well-formed label."""
    return substring(label, 1, 4).try_cast("int")


def extract_label_week(label: Column) -> Column:
    """Extract the week number from a well-formed label."""
    return substring(label, 6, 2).try_cast("int")


def week_start_date(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def iso_week_label(day: Column) -> Column:
    """Format a date as an ISO week label."""
    return format_string("%04d-%02d", extract(lit("YEAROFWEEK"), day), weekofyear(day))


def iso_day_label(day: Column) -> Column:
    """Format a date as a day label within its ISO week."""
    return format_string("%s-%d", iso_week_label(day), weekday(day) + 1)


def week_monday(label: Column) -> Column:
    """Return the Monday of a week, where week 01 starts on the year's first Monday.

    Week 00 is the week containing 1 January. In a year that starts on a Tuesday, Wednesday or
    Thursday, the result is seven days after the ISO Monday.
    """
    year_start = make_date(extract_label_year(label), lit(1), lit(1))
    first_monday = week_start_date(date_add(year_start, 6))
    week = extract_label_week(label)
    return when(week == 0, week_start_date(year_start)).otherwise(
        date_add(first_monday, (week - 1) * 7)
    )


def iso_week_monday(label: Column) -> Column:
    """Return the Monday of an ISO week, or null if the ISO year has no such week."""
    first_monday = week_start_date(make_date(extract_label_year(label), lit(1), lit(4)))
    monday = date_add(first_monday, (extract_label_week(label) - 1) * 7)
    return when(weekofyear(monday) == extract_label_week(label), monday)


def period_status(label: Column, today: Column, iso_weeks: bool = False) -> Column:
    """Classify the period of an order placed today as ok, past, unresolvable or malformed.

    Weeks are valid from next week onward, and single days from today through this Sunday.
    """
    current_week = iso_week_label(today)
    is_invalid_week = iso_week_monday(label).isNull() if iso_weeks else lit(False)
    week_status = (
        when(label <= current_week, "past")
        .when(is_invalid_week, "unresolvable")
        .otherwise("ok")
    )
    day_status = (
        when(label < iso_day_label(today), "past")
        .when(label.startswith(current_week), "ok")
        .otherwise("unresolvable")
    )
    return (
        when(is_week_label(label), week_status)
        .when(matches(label, DAY_PATTERN), day_status)
        .otherwise("malformed")
    )


def delivery_date(label: Column, today: Column, iso_weeks: bool = False) -> Column:
    """Return the delivery date for a period ordered today, or null unless its status is ok."""
    monday = iso_week_monday(label) if iso_weeks else week_monday(label)
    day = date_add(week_start_date(today), substring(label, 9, 1).try_cast("int") - 1)
    return when(
        period_status(label, today, iso_weeks) == "ok",
        when(is_week_label(label), monday).otherwise(day),
    )
