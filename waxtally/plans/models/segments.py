"""Cluster artists by the country distribution of their buyers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from waxtally.functions.lists import collect_sorted_set
from waxtally.functions.numbers import zero_if_null
from waxtally.operators.joins import lookup_join
from waxtally.plans import star
from waxtally.scratch import checkpoint, new_scratch_path, stage_with_metrics
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

ARTISTS_PER_TASK = 5000
# Distances to a centroid within this tolerance are treated as floating-point error.
DISTANCE_EPSILON = 1e-12


def artist_audience_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 8,
    min_units: int = 20,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster artists by their sales share per country, and return each one's segment and distance to its centroid.

    The mean share per segment and country is written to `segment_profiles`.
    """
    audiences = _artist_audiences(open_tables(spark, data_dir)).where(
        col("units") >= min_units
    )
    audiences, metrics = stage_with_metrics(audiences, artists=count("*"))
    country_ids = (
        audiences.select(explode("by_country"))
        .agg(collect_sorted_set("key"))
        .first()[0]
    )
    countries = lit(country_ids).cast("array<bigint>")

    assignments = _cluster_profiles(
        _build_profiles(audiences, countries, metrics["artists"]),
        min(segments, metrics["artists"]),
    )
    distances, centroids = _fill_empty_segments(assignments, segments)

    shares = centroids.select(
        "segment",
        explode(map_from_arrays(countries, "mean")).alias("country_id", "share"),
    )
    shares.write.parquet(
        f"{out_dir or new_scratch_path(spark, 'segments')}/segment_profiles"
    )
    return distances.select("artist_name", "units", "segment", "distance")


def _artist_audiences(tables: Tables) -> DataFrame:
    """Return each artist's total `units` and a `by_country` map, excluding sales with no country."""
    releases = star.release_totals(
        tables, tables.sales.where(col("country_id").isNotNull()), "country_id"
    )
    country_totals = star.sum_by_artist(
        tables, releases, "country_id", measures=["units"]
    )
    by_country = map_from_entries(collect_list(struct("country_id", "units")))
    return country_totals.groupBy("artist_name").agg(
        F.sum("units").alias("units"), by_country.alias("by_country")
    )


def _build_profiles(
    audiences: DataFrame, countries: Column, num_artists: int
) -> DataFrame:
    """Build a `features` vector of country shares for each artist.

    K-means initialization samples by row position, so partitioning and row order must depend only on the data.
    """
    shares = transform(
        countries,
        lambda country: zero_if_null(try_element_at("by_country", country))
        / col("units"),
    )
    partitioned = audiences.repartition(
        num_artists // ARTISTS_PER_TASK + 1, "artist_name"
    ).sortWithinPartitions("artist_name")
    return checkpoint(
        partitioned.select(
            "artist_name", "units", array_to_vector(shares).alias("features")
        )
    )


def _cluster_profiles(profiles: DataFrame, segments: int) -> DataFrame:
    if segments < 2:
        return profiles.withColumn("segment", lit(1))
    model = KMeans(k=segments, seed=1, maxIter=50, tol=1e-3).fit(profiles)
    return model.transform(profiles).withColumn("segment", col("prediction") + 1)


def _fill_empty_segments(
    assignments: DataFrame, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments with their `distance` to the centroid, and each segment's centroid as `mean`.

    K-means can leave a segment empty. The profile farthest from its own centroid is then reassigned to it.
    """
    profile = vector_to_array(col("features"))
    squared_diffs = zip_with(
        profile, "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    while True:
        centroids = assignments.groupBy("segment").agg(
            vector_to_array(Summarizer.mean(col("features"))).alias("mean")
        )
        centroids, metrics = stage_with_metrics(
            centroids, segments=collect_set("segment")
        )
        distances = lookup_join(assignments, centroids, "segment").withColumn(
            "distance", distance
        )

        empty_segments = set(range(1, segments + 1)) - set(metrics["segments"])
        farthest = (
            distances.orderBy(desc(F.round("distance", 12)), "artist_name").first()
            if empty_segments
            else None
        )
        if not farthest or farthest.distance <= DISTANCE_EPSILON:
            return distances, centroids
        is_farthest = profile == lit(farthest.features.toArray().tolist())
        assignments = assignments.withColumn(
            "segment", when(is_farthest, min(empty_segments)).otherwise(col("segment"))
        )
