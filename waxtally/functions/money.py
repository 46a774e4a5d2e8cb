"""Monetary helpers. Amounts are summed as integer cents so that totals are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from waxtally.functions import to_column
from waxtally.functions.numbers import zero_if_null


def cents(amount: Column | str) -> Column:
    """Convert a dollar amount to integer cents, rounding half away from zero.

    Only amounts close to a half cent use the slower decimal cast.
    """
    amount = to_column(amount)
    rounded_cents = rint(amount * 100)
    decimal_cents = amount.try_cast("decimal(18,2)") * 100
    return when(
        F.abs(amount * 100 - rounded_cents) < 0.25, rounded_cents.try_cast("bigint")
    ).otherwise(decimal_cents.cast("bigint"))


def cents_to_dollars(amount_in_cents: Column | str) -> Column:
    """Convert cents to dollars, treating null as 0."""
    return zero_if_null(amount_in_cents) / 100
