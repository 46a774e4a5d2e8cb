"""Artist entity resolution: merge name variants of one act and separate distinct acts that share a name.

The loader identifies artists by name. This splits an act whose name has two spellings, and cannot determine whether
two stored artists with the same name are the same act. Here a *record* is a stored artist, or a name that appears only
in the feed. A *name group* is a set of records whose names match ignoring case, spacing, punctuation and Unicode form.
Records in a name group resolve to the same act if they are linked, directly or transitively, by any of:

- similar overall genre profiles, where the shared rare genres outweigh both chance and the unmatched genres,
- a shared release title,
- a shared shop host on which each sold one of its own titles.

Within a name group, each record is first compared with one representative per genre, title and host, which links most
of an act in linear time. Records still in different components are then compared exactly, pruning pairs whose genres
rule out a link.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collate,
    collect_list,
    concat,
    count,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.text import normalise_alphanumeric, null_if_empty, url_host
from waxtally.operators import union_all
from waxtally.operators.components import connected_components
from waxtally.operators.joins import lookup_join, num_shuffle_partitions
from waxtally.operators.ranking import first_by
from waxtally.plans import star
from waxtally.scratch import checkpoint, stage, stage_with_metrics
from waxtally.sources import feed
from waxtally.sources.tables import Tables

# Minimum cosine similarity for two genre profiles to match.
MIN_PROFILE_SIMILARITY = 0.3
# Maximum likelihood ratio (different acts vs. same act) for the genres of two records in a name group to match.
CHANCE_MATCH_THRESHOLD = 0.02
# Multiplier on the odds that two records are the same act, applied per tag of a genre the other record never uses.
ODDS_PER_UNMATCHED_TAG = 0.5
# Target block size. Records sharing a name group and genre are split into blocks, and all block pairs are compared.
BLOCK_RECORDS = 500
# Added to upper bounds so that floating-point error cannot prune a valid link.
EPSILON = 1e-9


def artist_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record to an act, identified by the id and name of the act's record with the most releases.

    `artist_id` is null for names that appear only in the feed. `verdict` is one of:

    - 'unique': the only record in its name group.
    - 'linked': linked to other records by genre profile, title or host.
    - 'assumed': has no genres to distinguish it, so it is assigned to the act of its name group's largest record.
    - 'separate': shares a name group with other records but is linked to none of them.
    """
    tables = Tables(spark, data_dir)
    sold_titles = checkpoint(_sold_titles(tables))
    records = stage(
        _with_name_group_stats(checkpoint(_artist_records(tables, sold_titles)))
    )
    ambiguous = records.where(col("alike") > 1)
    profiles = stage(_genre_profiles(tables, ambiguous))
    links = union_all(
        [
            _match_key_links(stage(_match_keys(tables, sold_titles, ambiguous))),
            _leader_links(profiles),
        ]
    )
    members = stage(_with_acts(records, _linked_records(links, profiles), profiles))

    acts = members.groupBy("act").agg(
        F.min(_canonical_record_order()).alias("head"), count("*").alias("act_records")
    )
    return lookup_join(members, acts, "act").select(
        "artist_id",
        "artist_name",
        col("head.artist_id").alias("act_id"),
        col("head.artist_name").alias("act_name"),
        "act_records",
        "verdict",
    )


def _canonical_record_order() -> Column:
    """Return a sort key that orders by release count descending, then stored records before feed-only records."""
    return struct(
        -col("releases"), isnull("artist_id"), "artist_id", "artist_name", "record"
    )


def _is_compilation() -> Column:
    """Check whether the normalised `artist_name` is a compilation placeholder rather than an act."""
    return normalise_alphanumeric("artist_name").isin(
        *(normalise_alphanumeric(lit(name)) for name in star.COMPILATIONS)
    )


def _sold_titles(tables: Tables) -> DataFrame:
    items = feed.explode_items(
        tables.feed_polls, "artist_name", "item_description", "url"
    )
    return (
        items.where((col("artist_name") != "") & ~_is_compilation())
        .select(
            "artist_name",
            col("item_description").alias("release_name"),
            url_host("url").alias("host"),
        )
        .distinct()
    )


def _artist_records(tables: Tables, sold_titles: DataFrame) -> DataFrame:
    release_counts = tables.releases.groupBy("artist_id").agg(
        count("*").alias("releases")
    )
    stored = tables.artists.where(~_is_compilation()).join(
        release_counts, "artist_id", "left"
    )
    feed_only = (
        sold_titles.select("artist_name")
        .distinct()
        .join(tables.artists, "artist_name", "left_anti")
    )
    record_key = coalesce(
        concat(lit("id "), "artist_id"), concat(lit("name "), "artist_name")
    )
    return union_all([stored, feed_only]).withColumns(
        {"record": record_key, "releases": zero_if_null("releases")}
    )


def _with_name_group_stats(records: DataFrame) -> DataFrame:
    """Add the size of each record's name group (`alike`) and the group's canonical record (`largest`)."""
    normalised_name = regexp_replace(lower("artist_name"), r"[^\p{L}\p{M}\p{N}]+", "")
    with_spelling = records.withColumn(
        "spelling", coalesce(null_if_empty(normalised_name), "artist_name")
    )
    spellings = with_spelling.groupBy("spelling").agg(
        count("*").alias("alike"), F.min(_canonical_record_order()).alias("largest")
    )
    # Spark cannot normalise Unicode, so use a collation that treats composed and decomposed accents as equal.
    name_window = Window.partitionBy(collate("spelling", "UNICODE_CI"))
    name_groups = spellings.withColumns(
        {
            "alike": F.sum("alike").over(name_window),
            "largest": F.min("largest").over(name_window)["record"],
        }
    )
    return lookup_join(with_spelling, stage(name_groups), "spelling").drop("spelling")


def _match_keys(
    tables: Tables, sold_titles: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each `record`'s distinct titles and hosts as `kind` and `value`, with its name group key `largest`."""
    releases = lookup_join(tables.releases, records, "artist_id")
    # Records that share a title are already linked, so one representative is enough to match on that title's hosts.
    titles = releases.groupBy("largest", "artist_name", "release_name").agg(
        F.min("record").alias("record")
    )
    feed_only = lookup_join(
        sold_titles, records.where(isnull("artist_id")), "artist_name"
    )
    sources = (
        ("release_name", releases),
        ("release_name", feed_only),
        ("host", sold_titles.join(titles, ["artist_name", "release_name"])),
        ("host", feed_only),
    )
    match_keys = union_all(
        df.select(
            "record",
            "largest",
            lit(kind).alias("kind"),
            col(kind).cast("string").alias("value"),
        )
        for kind, df in sources
    )
    return match_keys.dropna().distinct()


def _match_key_links(match_keys: DataFrame) -> DataFrame:
    join_keys = ["largest", "kind", "value"]
    representatives = match_keys.groupBy(*join_keys).agg(F.min("record").alias("b"))
    return lookup_join(match_keys, representatives, join_keys).select(
        col("record").alias("a"), "b"
    )


def _genre_profiles(tables: Tables, records: DataFrame) -> DataFrame:
    """Build TF-IDF profiles: one row per record and genre, with its IDF (`rarity`) and L2-normalised `weight`.

    `rarity` is based on how many other artists use the genre. Across the record's releases, `count` is the number of
    tags for this genre and `tags` is the total for all genres.
    """
    tagged_releases = tables.releases.join(
        tables.release_genres.distinct(), "release_id"
    )
    tag_counts = stage(
        tagged_releases.groupBy("artist_id", "genre_id").count().dropna()
    )
    artist_count = tag_counts.select("artist_id").distinct().count()
    other_artist_count = greatest(count("*") - 1, lit(1))
    idf = stage(
        tag_counts.groupBy("genre_id").agg(
            log((artist_count + 1) / other_artist_count).alias("rarity")
        )
    )

    weight = col("count") * col("rarity")
    window = Window.partitionBy("record")
    profile_cols = {
        "weight": weight / sqrt(F.sum(weight * weight).over(window)),
        "tags": F.sum("count").over(window),
    }
    with_idf = lookup_join(tag_counts.join(records, "artist_id"), idf, "genre_id")
    return with_idf.withColumns(profile_cols).select(
        "record", "largest", "alike", "genre_id", "rarity", "count", *profile_cols
    )


def _is_link(
    cosine: Column, shared_rarity: Column, unmatched_tags: Column | int = 0
) -> Column:
    """Check whether a pair of records meets the cosine similarity and likelihood ratio thresholds.

    `unmatched_tags` is the lower of the two records' counts, so a small record can match a large one with many genres.
    """
    # The larger the name group, the more likely it is that one of its records shares some genres by chance.
    likelihood_ratio = (col("alike") - 1) * exp(
        -shared_rarity - math.log(ODDS_PER_UNMATCHED_TAG) * unmatched_tags
    )
    return (cosine >= MIN_PROFILE_SIMILARITY) & (
        likelihood_ratio <= CHANCE_MATCH_THRESHOLD
    )


def _leader_links(profiles: DataFrame) -> DataFrame:
    """Match each record's full profile against its name group's highest-weighted record for each of its genres."""
    join_keys = ["largest", "genre_id"]
    leaders = profiles.groupBy(*join_keys).agg(
        first_by("record", -col("weight")).alias("b")
    )
    pairs = (
        lookup_join(profiles, stage(leaders), join_keys)
        .select("record", "b")
        .where("record <> b")
        .distinct()
    )
    others = profiles.select(
        col("record").alias("b"),
        "genre_id",
        struct("weight", "count", "tags").alias("other"),
    )
    by_pair = lookup_join(
        pairs.join(profiles, "record"), others, ["b", "genre_id"]
    ).groupBy("record", "b", "alike")
    unmatched_tags = least(
        F.min("tags") - F.sum("count"), F.min("other.tags") - F.sum("other.count")
    )
    is_link = _is_link(
        F.sum(col("weight") * col("other.weight")), F.sum("rarity"), unmatched_tags
    )
    return (
        by_pair.agg(is_link.alias("is_link"))
        .where("is_link")
        .select(col("record").alias("a"), "b")
    )


def _linked_records(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the connected components (`node`, `component`) over the given links and all genre profile matches.

    Each iteration keeps one link per record, so the link count never grows quadratically with name group size. Each
    also at least halves the number of mergeable groups, and iteration stops when no links between groups remain.
    """
    full_profiles = stage(_whole_profiles(profiles))
    profile_keys = ["largest", "alike", "tags", "genres"]
    deduplicated = stage(
        full_profiles.groupBy(*profile_keys).agg(F.min("record").alias("record"))
    )
    exact_matches = lookup_join(
        full_profiles, deduplicated.withColumnRenamed("record", "b"), profile_keys
    )
    links = stage(
        union_all([links, exact_matches.select(col("record").alias("a"), "b")])
    )
    while True:
        components = stage(connected_components(links.where(col("a") != col("b"))))
        grouped = deduplicated.join(
            components.toDF("record", "group"), "record", "left"
        )
        grouped = stage(grouped.withColumn("group", coalesce("group", "record")))
        new_links, metrics = stage_with_metrics(
            _links_between_groups(_link_candidates(grouped)), links=count("*")
        )
        if not metrics["links"]:
            return components
        links = union_all([components.toDF("a", "b"), new_links])
        # Groups only grow, so a record with no link outside its group can be pruned from later iterations.
        deduplicated = grouped.drop("group").join(
            new_links.select(col("a").alias("record")), "record", "left_semi"
        )


def _sum_over(genres: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(
        genres, lit(0.0), lambda acc, genre: acc + coalesce(term(genre), lit(0.0))
    )


def _could_link(genres: Column) -> Column:
    """Check whether sharing all of `genres` could produce a link. Their L2 norm bounds the cosine similarity."""
    norm = sqrt(_sum_over(genres, lambda genre: genre["weight"] * genre["weight"]))
    return _is_link(
        norm + EPSILON, _sum_over(genres, lambda genre: genre["rarity"]) + EPSILON
    )


def _whole_profiles(profiles: DataFrame) -> DataFrame:
    """Collect each record's `genres`, rarest first, dropping records that would not match even an identical profile."""
    genres = sort_array(
        collect_list(struct("rarity", "genre_id", "weight", "count")), asc=False
    )
    full_profiles = profiles.groupBy("record", "largest", "alike", "tags").agg(
        genres.alias("genres")
    )
    return full_profiles.where(
        _is_link(lit(1.0), _sum_over(col("genres"), lambda genre: genre["rarity"]))
    )


def _link_candidates(grouped: DataFrame) -> DataFrame:
    """Return a row per record and genre that could be the rarest shared genre in a link outside the record's `group`.

    This is prefix filtering: any other shared genres sort later in both profiles, so `genres` is sliced to the suffix
    starting at that genre, which must be sufficient for a link on its own. `blocks` is the number of blocks for the
    name group and genre.
    """
    blocking_keys = ["largest", "genre_id"]
    genre_suffix = F.slice("genres", col("pos") + 1, size("genres"))
    exploded = grouped.select(
        "*", posexplode("genres.genre_id").alias("pos", "genre_id")
    )
    prefixes = stage(
        exploded.where(_could_link(genre_suffix)).select(
            *blocking_keys, "record", "group", "pos"
        )
    )
    key_stats = prefixes.groupBy(*blocking_keys).agg(
        ceil(count("*") / BLOCK_RECORDS).alias("blocks"),
        (F.min("group") != F.max("group")).alias("is_mixed"),
    )
    candidates = lookup_join(
        prefixes, stage(key_stats.where("is_mixed")), blocking_keys
    ).select("record", "genre_id", "pos", "blocks")
    return stage(candidates.join(grouped, "record").withColumn("genres", genre_suffix))


def _links_between_groups(candidates: DataFrame) -> DataFrame:
    """Return each record `a` that matches a record in another group, with the lowest such group id as `b`."""
    join_keys = ["largest", "genre_id", "block", "other_block"]
    block_id = pmod(xxhash64("record"), col("blocks"))
    left = candidates.withColumn("block", block_id).withColumn(
        "other_block", explode(sequence(lit(0), block_id))
    )
    right = candidates.select(
        "largest",
        "genre_id",
        explode(sequence(block_id, col("blocks") - 1)).alias("block"),
        block_id.alias("other_block"),
        col("record").alias("other"),
        col("group").alias("other_group"),
        col("tags").alias("other_tags"),
        map_from_arrays("genres.genre_id", "genres").alias("other_genres"),
    )
    # Block pairs are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = num_shuffle_partitions(candidates)
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )

    def sum_over_shared_genres(term: Callable[[Column, Column], Column]) -> Column:
        def term_if_shared(genre: Column) -> Column:
            other = try_element_at("other_genres", genre["genre_id"])
            return when(other.isNotNull(), term(genre, other))

        return _sum_over(col("genres"), term_if_shared)

    cosine = sum_over_shared_genres(
        lambda genre, other: genre["weight"] * other["weight"]
    )
    rarity = sum_over_shared_genres(lambda genre, _: genre["rarity"])
    unmatched_tags = least(
        col("tags") - sum_over_shared_genres(lambda genre, _: genre["count"]),
        col("other_tags") - sum_over_shared_genres(lambda _, other: other["count"]),
    )
    is_canonical_pair = (col("block") != col("other_block")) | (
        col("record") < col("other")
    )
    links = pairs.where(
        is_canonical_pair
        & (col("group") != col("other_group"))
        & _is_link(cosine, rarity, unmatched_tags)
    )
    directed_links = links.select(
        stack(lit(2), "record", "other_group", "other", "group").alias("a", "b")
    )
    return directed_links.groupBy("a").agg(F.min("b").alias("b"))


def _with_acts(
    records: DataFrame, components: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each record's `verdict` and a label for its `act`."""
    genre_counts = profiles.groupBy("record").agg(count("*").alias("genres"))

    enriched = (
        lookup_join(
            records,
            components.toDF("largest", "component_of_largest"),
            "largest",
            "left",
        )
        .join(components.toDF("record", "component"), "record", "left")
        .join(genre_counts, "record", "left")
    )
    verdict = (
        when(col("alike") == 1, "unique")
        .when(col("component").isNotNull(), "linked")
        .when(isnull("genres") & (col("record") != col("largest")), "assumed")
        .otherwise("separate")
    )
    assumed_act = when(
        verdict == "assumed", coalesce("component_of_largest", "largest")
    )
    return enriched.withColumns(
        {"verdict": verdict, "act": coalesce("component", assumed_act, "record")}
    )
