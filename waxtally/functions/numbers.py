"""Numeric helpers for null handling, percentage change and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from waxtally.functions import to_column


def zero_if_null(number: Column | str) -> Column:
    """Replace a null count or total with 0, e.g. for unmatched rows of an outer join."""
    return coalesce(number, lit(0))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is 0 or null."""
    return try_divide((to_column(current) - to_column(previous)) * 100.0, previous)


def change_pct(current: Column | str, previous: Column | str) -> Column:
    """Return `growth_pct` as shown in reports, with 0 when there is no baseline."""
    return zero_if_null(growth_pct(current, previous))


def format_decimal(number: Column | str, decimals: int) -> Column:
    """Format a number without thousands separators. Unlike '%f', this rounds half to even."""
    return call_function("format_number", to_column(number), lit("0." + "0" * decimals))
