from datetime import UTC, date, datetime

from tests.functions.applying import apply
from waxtally.functions import date_text, money, times


def test_written_date_requires_full_month_name_and_valid_day(spark):
    valid = {
        "1 October 2021": date(2021, 10, 1),
        "29 FEBRUARY 2024": date(2024, 2, 29),
        "07 may 1969": date(1969, 5, 7),
    }
    invalid = [
        "1 Oct 2021",
        "29 February 2023",
        "0 May 2021",
        "1 May 0000",
        "1 May 21",
        "",
        None,
    ]
    assert apply(spark, date_text.written_date, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_dashed_date_parses_day_first_format(spark):
    valid = {
        "01-10-2021": date(2021, 10, 1),
        "31-12-2020": date(2020, 12, 31),
        "1-2-2021": date(2021, 2, 1),
    }
    invalid = ["32-01-2021", "01-13-2021", "2021-10-01", "1 October 2021", "", None]
    assert apply(spark, date_text.dashed_date, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_unix_date_parses_epoch_seconds_in_utc(spark):
    texts = ["1633036800", "-1", "invalid", "9" * 18, "9" * 30]
    assert apply(spark, date_text.unix_date, texts) == [
        date(2021, 9, 30),
        date(1969, 12, 31),
        None,
        None,
        None,
    ]


def test_hour_rounding_ignores_session_time_zone_in_dst_gap(spark):
    texts = [
        "2025-10-05 02:00:00",
        "2025-10-05 02:00:00.000001",
        "1969-12-31 23:59:59.5",
    ]
    timestamps = [datetime.fromisoformat(text) for text in texts]

    def round_to_hour(to_hour_number):
        return apply(
            spark,
            lambda ts: times.hour_start(to_hour_number(ts)),
            texts,
            "timestamp_ntz",
        )

    assert round_to_hour(times.hour_number) == [
        timestamps[0],
        timestamps[0],
        datetime(1969, 12, 31, 23),
    ]
    assert round_to_hour(times.next_hour_number) == [
        timestamps[0],
        datetime(2025, 10, 5, 3),
        datetime(1970, 1, 1),
    ]
    epoch_seconds = [ts.replace(tzinfo=UTC).timestamp() // 1 for ts in timestamps]
    assert apply(spark, times.unix_second, texts, "timestamp_ntz") == epoch_seconds


def test_cents_uses_decimal_half_up_rounding(spark):
    amounts = [0.29, 1.005, 2.675, 0.004, -1.005, 19.99, float("nan"), 1e300, None]
    assert apply(spark, money.cents, amounts, "double") == [
        29,
        101,
        268,
        0,
        -101,
        1999,
        None,
        None,
        None,
    ]
