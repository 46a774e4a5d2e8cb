"""Point-in-time views of the warehouse at past hour boundaries.

Sales have an event time, loaded genre links a poll time, and subscriptions a validity period. A backlog can therefore
be loaded in one batch, while each hour is still evaluated against only the data known at that time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, lit

from waxtally.functions.times import hour_start, hour_number_to_datetime
from waxtally.operators.joins import lookup_join
from waxtally.plans.schedule.excerpt import SalesSlice
from waxtally.plans.subscriptions.records import stored_history
from waxtally.plans.warehouse.genre_variants import get_genre_aliases
from waxtally.scratch import stage
from waxtally.session import run_concurrently
from waxtally.sources.schemas import (
    DATED_GENRES,
    DATED_LINKS,
    SALES,
    SUBSCRIBER_GENRES,
    SUBSCRIBERS,
    Table,
)
from waxtally.sources.store import Snapshot
from waxtally.sources.tables import Tables


def is_valid_at(hour: Column) -> Column:
    """Check whether the given hour number starts within a row's validity period [`valid_from`, `valid_to`)."""
    return ~_is_after("valid_from", hour) & (
        isnull("valid_to") | _is_after("valid_to", hour)
    )


class Timeline:
    """A view of the warehouse over `hours`, a range of hour numbers, with the account `periods` that overlap it.

    `tables` holds the sales for the days of those hours and for every day within `look_back` of the first hour.
    """

    def __init__(self, tables: Snapshot, hours: range, look_back: timedelta):
        self.hours = hours
        first_hour = lit(hours[0])
        last_hour = lit(hours[-1])
        starts_in_range = _is_after("valid_from", first_hour) & ~_is_after(
            "valid_from", last_hour
        )
        self.tables, self.periods = run_concurrently(
            tables.spark,
            lambda: SalesSlice(
                tables,
                (hour_number_to_datetime(hours[0]) - look_back).date(),
                hour_number_to_datetime(hours[-1]).date(),
            ),
            lambda: stage(
                stored_history(tables).where(is_valid_at(first_hour) | starts_in_range)
            ),
        )

    def follows(self) -> DataFrame:
        """Return one row per validity period and followed `genre_id`."""
        exploded = self.periods.withColumn("genre_name", explode("genre_names")).drop(
            "genre_names"
        )
        return lookup_join(exploded, get_genre_aliases(self.tables), "genre_name").drop(
            "genre_name", "known_since"
        )


class TablesAsOf(Tables):
    """The star schema as of the start of a timeline hour, for jobs that stay within the timeline's look-back."""

    def __init__(self, timeline: Timeline, hour: int):
        super().__init__(timeline.tables.spark, timeline.tables.root)
        self._timeline, self._hour = timeline, lit(hour)

    def read(self, table: Table) -> DataFrame:
        tables = self._timeline.tables
        dated_tables = {dated.name: dated for dated in (DATED_GENRES, DATED_LINKS)}
        if table is SALES:
            return tables.sales.where(col("sale_date") <= hour_start(self._hour))
        if table.name in dated_tables:
            return (
                tables.read(dated_tables[table.name])
                .where(~_is_after("known_since", self._hour))
                .select(*table.columns)
            )
        if table in (SUBSCRIBERS, SUBSCRIBER_GENRES):
            periods = (
                self._timeline.periods
                if table is SUBSCRIBERS
                else self._timeline.follows()
            )
            return (
                periods.where(is_valid_at(self._hour)).select(*table.columns).distinct()
            )
        return tables.read(table)


def _is_after(time_column: str, hour: Column) -> Column:
    return coalesce(col(time_column) > hour_start(hour), lit(False))
