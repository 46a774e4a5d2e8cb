"""Batch upserts of the dimension tables from validated sale rows.

Existing rows are never updated. A duplicated name or release resolves to its lowest id, and a merged genre
resolves to the id of its survivor.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, isnull, transform

from waxtally.functions.text import title_case
from waxtally.operators.ids import with_new_ids
from waxtally.operators.joins import lookup_join, prefilter_by_keys
from waxtally.plans.warehouse.genre_variants import get_genre_aliases
from waxtally.scratch import stage_with_metrics
from waxtally.sources.schemas import (
    ARTISTS,
    COUNTRIES,
    DATED_GENRES,
    DATED_LINKS,
    GENRES,
    RELEASES,
    Table,
)
from waxtally.sources.store import Batch

# The natural key of a release, in the feed and in the warehouse.
TITLE_KEY = ("release_name", "release_date", "release_type")
SOLD_RELEASE_KEY = ("artist_name", *TITLE_KEY)
STORED_RELEASE_KEY = ("artist_id", *TITLE_KEY)


@dataclass(frozen=True)
class NamedDimension:
    """An (id, name) dimension table and its source column in the sale rows, which holds a name or an array of names."""

    label: str
    table: Table
    source: str
    is_list: bool = False

    def mentions(self, rows: DataFrame, *kept: str) -> DataFrame:
        """Return one row per non-null name in each sale row, passing through the `kept` columns."""
        name = explode(self.source) if self.is_list else col(self.source)
        return rows.select(name.alias(self.table.columns[1]), *kept).dropna(
            subset=self.table.columns[1]
        )

    def ids(self, batch: Batch, rows: DataFrame) -> DataFrame:
        """Return a name-to-id lookup covering at least the existing names that appear in the sale rows."""
        id_column, name_column = self.table.columns
        names = (
            get_genre_aliases(batch) if self.table is GENRES else batch.read(self.table)
        )
        existing = prefilter_by_keys(names, self.mentions(rows))
        return existing.groupBy(name_column).agg(F.min(id_column).alias(id_column))

    def add_missing(self, batch: Batch, rows: DataFrame) -> int:
        """Insert the names missing from the dimension and return the number inserted."""
        id_column, name_column = self.table.columns
        incoming = (
            self.mentions(rows, "sale_date")
            .groupBy(name_column)
            .agg(F.min("sale_date").alias("known_since"))
        )
        new_names = incoming.join(self.ids(batch, rows), name_column, "left_anti")
        with_ids = with_new_ids(
            new_names, id_column, [name_column], batch.marks[id_column]
        )
        metrics = batch.append(
            DATED_GENRES if self.table is GENRES else self.table,
            with_ids,
            highest=F.max(id_column),
        )
        batch.raise_mark(id_column, metrics["highest"])
        return metrics["rows"]


COUNTRY = NamedDimension("country", COUNTRIES, "country")
ARTIST = NamedDimension("artist", ARTISTS, "artist_name")
GENRE = NamedDimension("genre", GENRES, "genre_names", is_list=True)


def with_genre_names(pages: DataFrame) -> DataFrame:
    """Replace each page's raw `genres` with deduplicated `genre_names`, title-cased to match the dimension."""
    return pages.withColumn(
        "genre_names", array_distinct(transform("genres", title_case))
    ).drop("genres")


def resolve_release_ids(batch: Batch, rows: DataFrame) -> DataFrame:
    """Return one row per sold release, with `new_sales`, `stored_id` (null if new) and `release_id`.

    The artists in `rows` must already be in the artist dimension.
    """
    incoming = rows.groupBy(*SOLD_RELEASE_KEY).agg(count("*").alias("new_sales"))
    existing = prefilter_by_keys(batch.releases, rows.select(*TITLE_KEY))
    existing = existing.groupBy(*STORED_RELEASE_KEY).agg(
        F.min("release_id").alias("stored_id")
    )
    joined = lookup_join(incoming, ARTIST.ids(batch, rows), "artist_name").join(
        existing, list(STORED_RELEASE_KEY), "left"
    )

    with_ids = with_new_ids(
        joined,
        "release_id",
        SOLD_RELEASE_KEY,
        batch.marks["release_id"],
        known="stored_id",
    )
    resolved_releases, metrics = stage_with_metrics(
        with_ids, highest=F.max("release_id")
    )
    batch.raise_mark("release_id", metrics["highest"])
    return resolved_releases


def insert_new_releases(batch: Batch, resolved_releases: DataFrame) -> int:
    """Insert the resolved releases that have no `stored_id` and return the number inserted."""
    return batch.append(RELEASES, resolved_releases.where(isnull("stored_id")))["rows"]


def add_genre_links(batch: Batch, rows: DataFrame, resolved_releases: DataFrame) -> int:
    """Insert the missing release-genre links and return the number inserted."""
    genre_lists = rows.groupBy(*SOLD_RELEASE_KEY, "genre_names").agg(
        F.min("sale_date").alias("sale_date")
    )
    release_genres = get_release_genres(
        genre_lists.join(resolved_releases, list(SOLD_RELEASE_KEY)), ["release_id"]
    )
    incoming = lookup_join(release_genres, GENRE.ids(batch, rows), "genre_name")
    existing = prefilter_by_keys(
        batch.release_genres, resolved_releases.select("release_id")
    )
    links = incoming.groupBy(*existing.columns).agg(
        F.min("known_since").alias("known_since")
    )
    return batch.append(
        DATED_LINKS, links.join(existing, existing.columns, "left_anti")
    )["rows"]


def get_release_genres(
    rows: DataFrame, release_key: Sequence[str] = SOLD_RELEASE_KEY
) -> DataFrame:
    """Return one row per `release_key` and `genre_name`, with the earliest sale date as `known_since`."""
    exploded = rows.withColumn("genre_name", explode("genre_names"))
    return exploded.groupBy(*release_key, "genre_name").agg(
        F.min("sale_date").alias("known_since")
    )
