"""Explicit schemas for the marketplace's tables. Schemas are never inferred from files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waxtally.functions.times import to_day


@dataclass(frozen=True)
class Table:
    """A table definition: its name, DDL schema and optional date partition column (`day`).

    With `day_from`, the partition column is not in the schema but is derived from that timestamp column.
    With `sorted_by`, a store sorts its files by that column to speed up selective key lookups.
    With `spread_by`, a batch shards a large partition by a hash of that column, so that several tasks write it.
    """

    name: str
    ddl: str
    day: str | None = None
    day_from: str | None = None
    sorted_by: str | None = None
    spread_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the date partition column if it is derived from a timestamp."""
        return df.withColumn(self.day, to_day(self.day_from)) if self.day_from else df


SALES = Table(
    "sale_facts",
    "sale_id bigint, sale_price double, sale_date timestamp_ntz, country_id bigint, release_id bigint",
    day="sale_day",
    day_from="sale_date",
)
RELEASES = Table(
    "releases",
    "release_id bigint, release_name string, release_date date, artist_id bigint, release_type string",
)
ARTISTS = Table("artists", "artist_id bigint, artist_name string")
GENRES = Table("genres", "genre_id bigint, genre_name string")
COUNTRIES = Table("countries", "country_id bigint, country_name string")
RELEASE_GENRES = Table("release_genres", "release_id bigint, genre_id bigint")
SUBSCRIBERS = Table(
    "subscribers",
    "subscriber_id bigint, subscriber_email string, subscribe_alert boolean, subscribe_report boolean",
)
SUBSCRIBER_GENRES = Table(
    "subscriber_genres",
    "subscriber_id bigint, genre_id bigint",
    sorted_by="subscriber_id",
)

STAR_TABLES = (
    SALES,
    RELEASES,
    ARTISTS,
    GENRES,
    COUNTRIES,
    RELEASE_GENRES,
    SUBSCRIBERS,
    SUBSCRIBER_GENRES,
)
# Two of the tables above, extended with the time of the poll that a row was loaded from (null for all other rows).
DATED_GENRES = Table(GENRES.name, f"{GENRES.ddl}, known_since timestamp_ntz")
DATED_LINKS = Table(
    RELEASE_GENRES.name, f"{RELEASE_GENRES.ddl}, known_since timestamp_ntz"
)

FEED_POLLS = Table("feed_polls", "poll_id bigint, polled_at timestamp_ntz, body string")
ITEM_PAGES = Table(
    "item_pages",
    "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
)
PLACE_NAMES = Table("place_names", "place_name string, place_kind string")
SUBSCRIPTION_CHANGES = Table(
    "subscription_changes",
    "change_id bigint, changed_at timestamp_ntz, subscriber_email string, change_type string, "
    "subscribe_alert boolean, subscribe_report boolean, genre_names array<string>",
)
