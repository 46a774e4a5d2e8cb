"""Build the alert messages for multiple hourly runs in a single pass over their sales.

A sale counts toward a genre from the first hour in which both the sale and the release-genre link are known. A link
from a later poll therefore enters the windows like a late-arriving sale and never changes an earlier hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, greatest, lit, struct

from waxtally.functions.lists import empty_array_if_null, collect_sorted_list
from waxtally.functions.times import (
    hour_start,
    next_hour_number,
    hour_number_to_datetime,
)
from waxtally.operators import trailing, union_all
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import top_k
from waxtally.plans import star
from waxtally.plans.alerts.hourly import ARTISTS_PER_ALERT, OUTBOX
from waxtally.plans.alerts.messages import with_messages
from waxtally.plans.alerts.rules import (
    GENRE_GROWTH,
    TOP_ARTIST,
    TOP_GENRE,
    AlertRules,
    growth,
    leader_alerts,
)
from waxtally.plans.schedule.timeline import Timeline, is_valid_at
from waxtally.scratch import stage
from waxtally.session import run_concurrently
from waxtally.sources.schemas import DATED_LINKS
from waxtally.sources.tables import Tables

HOUR_COLUMNS = ("due_hour", "next_hour", "seen_hour")


def due_messages(timeline: Timeline, rules: AlertRules) -> DataFrame:
    """Return the outbox rows for every hour in the timeline, addressed to the subscribers active at that hour."""
    alerts = stage(
        with_messages(_fired_alerts(timeline.tables, timeline.hours, rules), rules)
    )
    period_columns = ("subscriber_email", "valid_from", "valid_to")
    alert_kinds = explode(lit([TOP_ARTIST, TOP_GENRE])).alias("alert_kind")
    alert_subscribers = timeline.periods.where("subscribe_alert").select(
        *period_columns, alert_kinds
    )
    followers = lookup_join(
        timeline.follows(), timeline.tables.genres.toDF("genre_id", "topic"), "genre_id"
    )
    growth_messages = lookup_join(
        followers.select(*period_columns, "topic"),
        alerts.where(col("alert_kind") == GENRE_GROWTH),
        "topic",
    )
    messages = union_all(
        [lookup_join(alert_subscribers, alerts, "alert_kind"), growth_messages]
    ).where(is_valid_at(col("hour")))
    return (
        messages.withColumn("as_of", hour_start("hour"))
        .select(*OUTBOX.columns)
        .distinct()
    )


def _fired_alerts(tables: Tables, hours: range, rules: AlertRules) -> DataFrame:
    """Return one row per triggered alert and `hour`."""
    period_hours, remainder_minutes = divmod(rules.period_minutes, 60)
    if rules.interval_minutes != 60 or remainder_minutes:
        raise ValueError(
            "Hourly runs need an interval of one hour and a period of whole hours"
        )
    sales = trailing.with_hours(
        star.sales_between(
            tables,
            hour_number_to_datetime(hours[0] - period_hours),
            hour_number_to_datetime(hours[-1]),
        ),
        "sale_date",
    )
    release_totals = stage(
        star.release_totals(tables, sales, *HOUR_COLUMNS).select(
            "release_id", "artist_id", *HOUR_COLUMNS, *star.MEASURES
        )
    )
    with_genres = release_totals.join(tables.read(DATED_LINKS), "release_id")
    with_genres = with_genres.withColumn(
        "seen_hour", greatest("due_hour", next_hour_number("known_since"))
    )
    genre_sales = with_genres.where(_is_in_window(col("seen_hour"), period_hours))

    totals_by_kind = {
        TOP_ARTIST: star.sum_by_artist(
            tables, release_totals, *HOUR_COLUMNS
        ).withColumnRenamed("artist_name", "topic"),
        TOP_GENRE: star.sum_by_name(
            genre_sales, tables.genres, *HOUR_COLUMNS
        ).withColumnRenamed("genre_name", "topic"),
    }
    topic_totals = union_all(
        df.withColumn("alert_kind", lit(kind)) for kind, df in totals_by_kind.items()
    )
    flows = stage(
        trailing.hourly_flows(topic_totals, "alert_kind", "topic", units=col("units"))
    )

    def build_leader_alerts() -> DataFrame:
        return leader_alerts(
            trailing.leader_candidate_windows(
                flows, "alert_kind", "topic", period_hours, hours
            ),
            "hour",
        )

    def build_growth_alerts() -> DataFrame:
        windows = trailing.growing_windows(
            flows.where(col("alert_kind") == TOP_GENRE), "topic", [period_hours]
        )
        above_threshold = windows.where(
            col("hour").between(hours[0], hours[-1]) & (growth() > rules.threshold_pct)
        )
        growth_alerts = stage(
            above_threshold.withColumns(
                {"alert_kind": lit(GENRE_GROWTH), "growth_pct": growth()}
            )
        )
        with_artists = growth_alerts.join(
            _top_artists(tables, genre_sales, growth_alerts, period_hours),
            ["topic", "hour"],
            "left",
        )
        return with_artists.withColumn(
            "top_artists", empty_array_if_null("artists.artist_name")
        )

    return union_all(
        run_concurrently(tables.spark, build_leader_alerts, build_growth_alerts)
    )


def _top_artists(
    tables: Tables, genre_sales: DataFrame, growth_alerts: DataFrame, period_hours: int
) -> DataFrame:
    """Return the top `artists` per `topic` and `hour`, aggregating only the genres and hours with a growth alert."""
    alert_keys = stage(
        growth_alerts.select("topic", "hour").join(
            tables.genres.toDF("genre_id", "topic"), "topic"
        )
    )
    window_sales = lookup_join(genre_sales, alert_keys, "genre_id").where(
        _is_in_window(col("hour"), period_hours)
    )
    totals = star.sum_by_artist(tables, window_sales, "topic", "hour")
    top_artists = top_k(
        totals, ["topic", "hour"], [desc("cents"), "artist_name"], ARTISTS_PER_ALERT
    )
    return top_artists.groupBy("topic", "hour").agg(
        collect_sorted_list(struct("pos", "artist_name", "cents")).alias("artists")
    )


def _is_in_window(hour: Column, period_hours: int) -> Column:
    return (col("seen_hour") <= hour) & (hour < col("next_hour") + period_hours)
