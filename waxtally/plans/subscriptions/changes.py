"""Validate change events from the sign-up form and replay them in order.

Changes are not processed one at a time per email address. An account always exists after an insert and never after a
delete, and an update does not affect its existence. Whether a change takes effect thus depends only on the preceding
insert or delete. That is a running aggregate, so an address with many changes (a hot key) is spread across tasks.

The replayed *log* contains the accepted changes plus an insert with a null timestamp for each stored account.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from waxtally.functions.lists import empty_array_if_null
from waxtally.functions.numbers import zero_if_null
from waxtally.functions.text import (
    DATABASE_EMAIL_PATTERN,
    FORM_EMAIL_PATTERN,
    is_full_match,
)
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.operators.running import (
    RunningAggregate,
    last_non_null,
    with_running_aggregates,
)
from waxtally.plans.subscriptions.lists import with_followed_genres
from waxtally.scratch import new_scratch_path, stage
from waxtally.sources.schemas import Table
from waxtally.sources.tables import Tables

EMAIL_KEY = ["subscriber_email"]
CHANGE_ORDER = ["changed_at", "change_id"]
OUTCOME_BY_CHANGE_TYPE = {
    "insert": "inserted",
    "update": "updated",
    "delete": "deleted",
}
HISTORY = Table(
    "subscription_history",
    "subscriber_email string, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "subscribe_alert boolean, subscribe_report boolean, genre_names array<string>",
)


def validate_changes(changes: DataFrame, genres: DataFrame) -> DataFrame:
    """Deduplicate changes and add a rejection `reason`: 'bad_email', 'bad_type', 'unknown_genre', or null if valid.

    If `genres` has a `known_since` column, a genre counts as unknown for changes made before that time.
    """
    requested_genres = changes.select(
        "change_id", "changed_at", explode("genre_names").alias("genre_name")
    )
    unknown_genres = lookup_join(requested_genres, genres, "genre_name", "left_anti")
    if "known_since" in genres.columns:
        unknown_genres = union_all(
            [
                unknown_genres,
                lookup_join(requested_genres, genres, "genre_name").where(
                    "changed_at < known_since"
                ),
            ]
        )
    unknown_genres = unknown_genres.groupBy("change_id").count()
    is_valid_email = is_full_match(
        "subscriber_email", FORM_EMAIL_PATTERN
    ) & is_full_match("subscriber_email", DATABASE_EMAIL_PATTERN)
    reason = (
        when(~is_valid_email, "bad_email")
        .when(~col("change_type").isin(*OUTCOME_BY_CHANGE_TYPE), "bad_type")
        .when((col("change_type") != "delete") & (col("count") > 0), "unknown_genre")
    )
    return (
        changes.distinct()
        .join(unknown_genres, "change_id", "left")
        .select(*changes.columns, reason.alias("reason"))
    )


def as_initial_inserts(subscribers: DataFrame) -> DataFrame:
    """Convert stored accounts to log inserts. They have no timestamp, so they sort before all other changes."""
    return subscribers.withColumns(
        {"change_type": lit("insert"), "change_id": col("subscriber_id")}
    )


def with_outcomes(log: DataFrame) -> DataFrame:
    """Add each log entry's `outcome`: a value of `OUTCOME_BY_CHANGE_TYPE`, 'already_exists' or 'no_account'."""
    change_type = col("change_type")
    exists_after = when(change_type != "update", change_type == "insert")
    existed_before = coalesce("last_switch.value", lit(False))
    outcome = (
        when((change_type == "insert") & existed_before, "already_exists")
        .when((change_type != "insert") & ~existed_before, "no_account")
        .otherwise(change_type)
    )
    replayed = with_running_aggregates(
        log,
        EMAIL_KEY,
        CHANGE_ORDER,
        last_switch=last_non_null(exists_after, CHANGE_ORDER),
    )
    return replayed.select(*log.columns, outcome.alias("outcome")).replace(
        OUTCOME_BY_CHANGE_TYPE, subset="outcome"
    )


def account_versions(log: DataFrame) -> DataFrame:
    """Return one row per account version with its validity period (SCD Type 2).

    The current version has a null `valid_to`. An update without genres carries forward the previous version's genres.
    """
    is_insert = col("change_type") == "insert"
    creates_version = col("change_type") != "delete"
    genres = when(
        is_insert | (size("genre_names") > 0), empty_array_if_null("genre_names")
    )
    account_id = when(is_insert, col("subscriber_id"))
    applied_changes = with_running_aggregates(
        with_outcomes(log).where(col("outcome").isin(*OUTCOME_BY_CHANGE_TYPE.values())),
        EMAIL_KEY,
        CHANGE_ORDER,
        earlier_genres=last_non_null(genres, CHANGE_ORDER),
        earlier_id=last_non_null(account_id, CHANGE_ORDER),
        earlier_versions=RunningAggregate(F.sum, creates_version.cast("bigint")),
        valid_to=RunningAggregate(F.min, col("changed_at"), ahead=True),
    )
    return applied_changes.where(creates_version).select(
        "subscriber_email",
        coalesce(account_id, "earlier_id.value").alias("subscriber_id"),
        (zero_if_null("earlier_versions") + 1).cast("int").alias("version_no"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        "subscribe_alert",
        "subscribe_report",
        sort_array(array_distinct(coalesce(genres, "earlier_genres.value"))).alias(
            "genre_names"
        ),
    )


def email_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submitted or stored email address matches each validation pattern and whether it is new."""
    tables = Tables(spark, data_dir)
    submitted = tables.subscription_changes.select(
        "subscriber_email", "change_id"
    ).distinct()
    emails = union_all([submitted, tables.subscribers]).where(
        col("subscriber_email").isNotNull()
    )
    return emails.groupBy("subscriber_email").agg(
        is_full_match("subscriber_email", FORM_EMAIL_PATTERN).alias("passes_form"),
        is_full_match("subscriber_email", DATABASE_EMAIL_PATTERN).alias(
            "passes_database"
        ),
        (count("subscriber_id") == 0).alias("new_user"),
        count("change_id").alias("change_count"),
    )


def subscription_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every change: how it was applied, or why it was not."""
    tables = Tables(spark, data_dir)
    validated = stage(
        validate_changes(tables.subscription_changes, tables.genres).drop("genre_names")
    )
    log = union_all(
        [validated.where(isnull("reason")), as_initial_inserts(tables.subscribers)]
    )
    replayed = with_outcomes(
        log.select(*EMAIL_KEY, *CHANGE_ORDER, "change_type")
    ).where(col("changed_at").isNotNull())
    rejected = validated.where(col("reason").isNotNull()).withColumnRenamed(
        "reason", "outcome"
    )
    return union_all([replayed, rejected]).select(
        "change_id", "subscriber_email", "changed_at", "outcome"
    )


def subscription_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each subscriber's preferences to a new directory as an opt-in audit trail."""
    tables = Tables(spark, data_dir)
    accepted = validate_changes(tables.subscription_changes, tables.genres).where(
        isnull("reason")
    )
    initial_inserts = as_initial_inserts(
        with_followed_genres(tables, tables.subscribers)
    )
    log = stage(union_all([accepted, initial_inserts]).drop("reason", "genre_ids"))
    output_tables = Tables(spark, out_dir or new_scratch_path(spark, "subscriptions"))
    account_versions(log).select(*HISTORY.columns).write.parquet(
        output_tables.path(HISTORY)
    )
    return output_tables.read(HISTORY)
