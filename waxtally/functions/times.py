"""Date and time arithmetic on naive UTC timestamps (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and similar functions use the session time zone and shift timestamps that fall in
its daylight-saving gaps. These helpers are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    minute,
    second,
    trunc,
    unix_date,
    when,
)

from waxtally.functions import to_column

# Unix timestamps of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_day(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(time).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def hour_number(time: Column | str) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return unix_date(to_day(time)) * 24 + hour(time)


def next_hour_number(time: Column | str) -> Column:
    """Return hours since the Unix epoch, rounded up. A timestamp exactly on the hour maps to that hour."""
    return hour_number(to_column(time) - expr("INTERVAL 1 MICROSECOND")) + 1


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return timestamp_literal(_EPOCH) + expr("INTERVAL 1 HOUR") * to_column(epoch_hour)


def datetime_to_hour_number(time: datetime) -> int:
    """Convert a Python datetime to hours since the Unix epoch, matching `hour_number`."""
    return (time.date() - _EPOCH).days * 24 + time.hour


def hour_number_to_datetime(epoch_hour: int) -> datetime:
    """Convert hours since the Unix epoch to a Python datetime, matching `hour_start`."""
    return datetime.fromordinal(_EPOCH.toordinal()) + timedelta(hours=epoch_hour)


def unix_second(time: Column | str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return hour_number(time).cast("bigint") * 3600 + minute(time) * 60 + second(time)


def from_unix_second(seconds: Column | str) -> Column:
    """Convert Unix seconds to a timestamp, rounded down to the second. Return null outside the years 1 to 9999."""
    seconds = to_column(seconds)
    return when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND),
        timestamp_literal(_EPOCH) + expr("INTERVAL 1 SECOND") * floor(seconds),
    )
