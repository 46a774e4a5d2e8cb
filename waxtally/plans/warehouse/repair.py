"""Repair of the key uniqueness and referential integrity the loader relies on, preserving sale counts and revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from waxtally.functions.lists import collect_sorted_list
from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import zero_if_null
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.plans import star
from waxtally.plans.warehouse.dimensions import STORED_RELEASE_KEY
from waxtally.plans.warehouse.load import SALES_WITH_LINEAGE
from waxtally.scratch import new_scratch_path, stage, stage_with_metrics
from waxtally.session import run_concurrently
from waxtally.sources.schemas import RELEASE_GENRES, RELEASES, SALES, Table
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables

# Audit log: the original values of each deleted or updated row, once per reason, with its surviving release id.
REPAIRS = Table(
    "repaired_rows",
    "table_name string, reason string, row string, release_id bigint, survivor_id bigint",
)


class RepairError(ValueError):
    """Raised when a repair would change the sale count or total revenue."""


def repair_catalogue(store: Store) -> None:
    """Clear dangling references and deduplicate releases in a single commit. Skip the commit if nothing needs repair.

    Dangling foreign keys are set to null, and orphaned genre links are deleted. Releases with the same name, date,
    artist and type are then merged into the lowest id, unless artist or type is null. Their sales and links are
    remapped, and the links deduplicated. Only the sales partitions that contain a changed row are rewritten.
    """
    batch = store.begin("catalogue repair")
    releases = stage(_resolve_release_survivors(store))
    repair_logs = run_concurrently(
        store.spark,
        lambda: _repair_sales(
            store, batch, releases.select("release_id", "survivor_id")
        ),
        lambda: _repair_links(
            store, batch, releases.select("release_id", "survivor_id")
        ),
        lambda: _repair_releases(batch, releases),
    )
    if repair_count := batch.append(REPAIRS, union_all(repair_logs))["rows"]:
        batch.commit(repairs=repair_count)


def catalogue_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the tables; return each remaining release with its `merged_ids`, genres and sales totals."""
    store = Store(
        spark,
        out_dir or new_scratch_path(spark, "warehouse"),
        copy_of=Tables(spark, data_dir),
    )
    repair_catalogue(store)
    merged = store.read(REPAIRS).where(col("reason") == "stored_twice")
    array_sources = {
        "merged_ids": merged.select("survivor_id", "release_id"),
        "genre_ids": store.release_genres,
    }
    releases = star.catalogue_totals(store)
    for name, pairs in array_sources.items():
        id_arrays = (
            pairs.toDF("release_id", "id")
            .groupBy("release_id")
            .agg(collect_sorted_list("id").alias(name))
        )
        releases = releases.join(id_arrays, "release_id", "left").withColumn(
            name, coalesce(name, array())
        )
    totals = zero_if_null("units").alias("units"), cents_to_dollars("cents").alias(
        "revenue"
    )
    return releases.select("release_id", "artist_id", *array_sources, *totals)


def _resolve_release_survivors(tables: Tables) -> DataFrame:
    """Return each release with its `survivor_id` and `stored_artist` (its artist id, null if the artist is missing)."""
    natural_key = list(STORED_RELEASE_KEY)
    releases = stage(_with_parent_key(tables.releases, tables.artists, "stored_artist"))
    groups = releases.dropna(subset=["stored_artist", *natural_key]).groupBy(
        *natural_key
    )
    duplicates = groups.agg(
        F.min("release_id").alias("survivor_id"), count("*").alias("copies")
    ).where("copies > 1")
    joined = lookup_join(releases, stage(duplicates), natural_key, "left")
    return joined.withColumn("survivor_id", coalesce("survivor_id", "release_id"))


def _repair_releases(batch: Batch, releases: DataFrame) -> DataFrame:
    is_survivor = col("release_id") == col("survivor_id")
    # Record the high-water mark so that the id of a merged release is never reused.
    batch.note_highest_ids(RELEASES)
    batch.replace(
        RELEASES,
        releases.where(is_survivor).withColumn("artist_id", col("stored_artist")),
    )
    return _build_repair_log(
        RELEASES,
        releases,
        missing_artist=_is_dangling_reference("artist_id", "stored_artist"),
        stored_twice=~is_survivor,
    )


def _repair_links(store: Store, batch: Batch, survivors: DataFrame) -> DataFrame:
    links = _with_parent_key(store.release_genres, store.genres, "stored_genre").join(
        survivors, "release_id", "left"
    )
    staged_links = stage(links)
    remapped = (
        staged_links.dropna()
        .groupBy(col("survivor_id").alias("release_id"), "genre_id")
        .count()
    )
    batch.replace(RELEASE_GENRES, remapped)

    duplicate_ids = explode(array_repeat("release_id", (col("count") - 1).cast("int")))
    conditions = {
        "missing_genre": isnull("stored_genre"),
        **_release_repair_conditions(),
    }
    duplicate_log = _build_repair_log(
        RELEASE_GENRES,
        remapped.withColumn("survivor_id", duplicate_ids),
        repeated_link=lit(True),
    )
    return _build_repair_log(RELEASE_GENRES, staged_links, **conditions).union(
        duplicate_log
    )


def _repair_sales(store: Store, batch: Batch, survivors: DataFrame) -> DataFrame:
    def resolve_foreign_keys(sales: DataFrame) -> DataFrame:
        with_country = _with_parent_key(sales, store.countries, "stored_country")
        return lookup_join(
            with_country, survivors, "release_id", "left", probe=sample_for_skew(sales)
        )

    conditions = {
        "missing_country": _is_dangling_reference("country_id", "stored_country"),
        **_release_repair_conditions(),
    }
    needs_repair = array_contains(array(*conditions.values()), True)
    affected, metrics = stage_with_metrics(
        resolve_foreign_keys(store.sales).where(needs_repair),
        days=collect_set("sale_day"),
    )
    if days := metrics["days"]:
        original = store.read_parts(SALES_WITH_LINEAGE, days)
        repaired_keys = {
            "country_id": col("stored_country"),
            "release_id": col("survivor_id"),
        }
        batch.replace_parts(
            SALES_WITH_LINEAGE,
            resolve_foreign_keys(original).withColumns(repaired_keys),
            days,
        )
        expected, actual = (
            star.aggregate_sales(sales).first()
            for sales in (original, batch.read_parts(SALES, days))
        )
        if actual != expected:
            raise RepairError(f"The repaired days hold {actual} instead of {expected}")
    return _build_repair_log(SALES, affected, **conditions)


def _with_parent_key(df: DataFrame, parent: DataFrame, output_column: str) -> DataFrame:
    """Add `output_column`: a copy of the foreign key to `parent`, or null if `parent` has no such id."""
    join_key = parent.columns[0]
    return lookup_join(
        df,
        parent.select(join_key, col(join_key).alias(output_column)),
        join_key,
        "left",
    )


def _is_dangling_reference(foreign_key: str, parent_key: str) -> Column:
    return col(foreign_key).isNotNull() & isnull(parent_key)


def _release_repair_conditions() -> dict[str, Column]:
    is_merged = col("release_id") != col("survivor_id")
    return {
        "missing_release": _is_dangling_reference("release_id", "survivor_id"),
        "merged_release": is_merged,
    }


def _build_repair_log(table: Table, df: DataFrame, **conditions: Column) -> DataFrame:
    reasons = array_compact(
        array(*(when(condition, reason) for reason, condition in conditions.items()))
    )
    audit_columns = {
        "table_name": lit(table.name),
        "row": to_json(struct(*table.columns)),
    }
    return (
        df.withColumn("reason", explode(reasons))
        .withColumns(audit_columns)
        .select(*REPAIRS.columns)
    )
