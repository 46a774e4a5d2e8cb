"""Date parsing expressions. Invalid dates return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, concat_ws, lit, lower, regexp_extract

from waxtally.functions import to_column
from waxtally.functions.times import to_day, from_unix_second

MONTHS = "january february march april may june july august september october november december".split()

_MONTH_NAME_DATE_PATTERN = r"\A([0-9]{1,2})\s+([A-Za-z]+)\s+((?!0000)[0-9]{4})\z"
_DASHED_DATE_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4})\z"


def written_date(text: Column | str) -> Column:
    """Parse a date such as '7 March 2024'. The full month name is required and is case-insensitive."""
    day, month_name, year = (
        regexp_extract(text, _MONTH_NAME_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(MONTHS), lower(month_name))
    return _try_make_date(year, month.cast("string"), day)


def dashed_date(text: Column | str) -> Column:
    """Parse a day-month-year date such as '07-03-2024'."""
    day, month, year = (
        regexp_extract(text, _DASHED_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    return _try_make_date(year, month, day)


def unix_date(text: Column | str) -> Column:
    """Parse integer Unix seconds into a UTC date."""
    return to_day(from_unix_second(to_column(text).try_cast("bigint")))


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return concat_ws("-", year, month, day).try_cast("date")
