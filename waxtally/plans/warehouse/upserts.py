"""The load's dimension upserts as standalone jobs, each reporting the rows it matched and inserted.

They write to a copy of the stored tables and are idempotent for a given `out_dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count, lit, when

from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.plans.ingest import transform
from waxtally.plans.ingest.pages import page_details, extract_release_dates
from waxtally.plans.warehouse import dimensions
from waxtally.plans.warehouse.dimensions import ARTIST, COUNTRY, GENRE, SOLD_RELEASE_KEY
from waxtally.scratch import new_scratch_path, stage
from waxtally.session import run_concurrently
from waxtally.sources.schemas import ARTISTS, COUNTRIES, GENRES, RELEASES
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables


def name_dimensions_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new countries, artists and genres; return each name's id and its feed row count."""
    source = Tables(spark, data_dir)
    batch, sales = _begin_batch(
        source, out_dir, "names", _stage_pages_with_genres(source)
    )
    name_dimensions = (COUNTRY, ARTIST, GENRE)
    run_concurrently(
        spark,
        *(partial(dimension.add_missing, batch, sales) for dimension in name_dimensions)
    )
    batch.commit()

    entry_dfs = [
        df.withColumn("dimension", lit(dimension.label))
        for dimension in name_dimensions
        for df in (
            batch.read(dimension.table).toDF("entry_id", "entry_name"),
            source.read(dimension.table).toDF("stored_id", "entry_name"),
            dimension.mentions(sales)
            .toDF("entry_name")
            .withColumn("mention", lit(True)),
        )
    ]
    entries = union_all(entry_dfs).groupBy("dimension", "entry_name")
    return entries.agg(
        F.min("entry_id").alias("entry_id"),
        F.min("stored_id").alias("stored_id"),
        count("mention").alias("feed_rows"),
    )


def release_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match sold releases to existing ones on artist, name, date and type, and insert the unmatched ones."""
    source = Tables(spark, data_dir)
    batch, sales = _begin_batch(
        source, out_dir, "releases", extract_release_dates(source.item_pages)
    )
    ARTIST.add_missing(batch, sales)
    releases = dimensions.resolve_release_ids(batch, sales)
    batch.commit(releases_added=dimensions.insert_new_releases(batch, releases))
    return releases.select(*SOLD_RELEASE_KEY, "release_id", "stored_id", "new_sales")


def release_genre_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert sold releases' genre links; label each 'added' (feed only), 'kept' (stored only) or 'confirmed' (both)."""
    source = Tables(spark, data_dir)
    batch, sales = _begin_batch(
        source, out_dir, "genre links", _stage_pages_with_genres(source)
    )
    run_concurrently(
        spark,
        *(partial(dimension.add_missing, batch, sales) for dimension in (ARTIST, GENRE))
    )
    releases = dimensions.resolve_release_ids(batch, sales)
    releases_added, links = run_concurrently(
        spark,
        lambda: dimensions.insert_new_releases(batch, releases),
        lambda: dimensions.add_genre_links(batch, sales, releases),
    )
    batch.commit(releases_added=releases_added, links_added=links)

    existing = lookup_join(
        source.release_genres.join(releases, "release_id"), source.genres, "genre_id"
    )
    incoming = dimensions.get_release_genres(sales)
    links = union_all(
        [
            existing.withColumn("seen", lit(False)),
            incoming.withColumn("seen", lit(True)),
        ]
    )
    link_state = (
        when(bool_and("seen"), "added")
        .when(bool_or("seen"), "confirmed")
        .otherwise("kept")
    )
    return links.groupBy(*SOLD_RELEASE_KEY, "genre_name").agg(
        link_state.alias("link_state")
    )


def _stage_pages_with_genres(source: Tables) -> DataFrame:
    return stage(
        dimensions.with_genre_names(page_details(source.item_pages, source.place_names))
    )


def _begin_batch(
    source: Tables, out_dir: str | None, batch_name: str, pages: DataFrame
) -> tuple[Batch, DataFrame]:
    """Begin a batch on a copy of the stored tables and return it with the feed's valid sale rows."""
    spark = source.spark
    batch = Store(
        spark, out_dir or new_scratch_path(spark, "warehouse"), copy_of=source
    ).begin(batch_name)
    sales = transform.filter_valid_events(
        transform.validate_polls(source.feed_polls, pages)
    )
    key_columns = [
        column
        for column in (*SOLD_RELEASE_KEY, COUNTRY.source, GENRE.source)
        if column in sales.columns
    ]
    sales, _ = run_concurrently(
        spark,
        partial(stage, sales.select(*key_columns, "sale_date")),
        partial(batch.note_highest_ids, RELEASES, ARTISTS, GENRES, COUNTRIES),
    )
    return batch, sales
