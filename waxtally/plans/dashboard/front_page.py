"""Front page queries: daily revenue and leaders, and embedded players for recently sold items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, replace

from waxtally import defaults
from waxtally.functions.markup import escape
from waxtally.functions.money import cents_to_dollars
from waxtally.functions.text import full_url
from waxtally.functions.times import utc_now
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.operators.ranking import top_k
from waxtally.plans import star
from waxtally.plans.ingest.pages import extract_player_ids
from waxtally.sources import feed
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

PLAYER_HTML_TEMPLATE = (
    '<iframe class="player" src="%s/%s=%s/" loading="lazy"><a href="%s">%s</a></iframe>'
)


def overview(tables: Tables, day: date | None = None) -> DataFrame:
    """Return six rows for a day (today by default): its `total_sales` and each chart's leader by revenue.

    A chart without sales has a null leader and a revenue of 0.
    """
    day = day or utc_now().date()
    sales = star.sales_on(tables, day)
    leaders = star.top_entries(
        star.with_placeholder_entries(star.chart_totals(tables, sales)), k=1
    )
    total = star.aggregate_sales(sales).withColumn("chart", lit("total_sales"))
    return union_all(
        [total, leaders.replace(star.LEADER_OF_CHART, subset="chart")]
    ).select(
        lit(day).alias("sale_day"),
        col("chart").alias("metric"),
        col("entry_name").alias("leader"),
        cents_to_dollars("cents").alias("revenue"),
    )


def dashboard_overview(
    spark: SparkSession, data_dir: str, day: date = defaults.DASHBOARD_DAY
) -> DataFrame:
    """Return a day's revenue and its top genre, country, artist, track and album."""
    return overview(open_tables(spark, data_dir), day)


def freshest_items(
    spark: SparkSession, data_dir: str, slots: int = 3, player_url: str = "/player"
) -> DataFrame:
    """Return the first playable albums or tracks of each feed document, with their player embed HTML.

    Unlike the loader, this reads every item of an event. An item is playable if its page contains a player id.
    """
    tables = Tables(spark, data_dir)

    def extract_music_items(polls: DataFrame) -> DataFrame:
        items = feed.explode_items(polls, "item_type", "item_description", "url").where(
            feed.is_music()
        )
        return items.withColumns(
            {"player_kind": feed.release_type(), "full_url": full_url("url")}
        )

    players = (
        extract_player_ids(tables.item_pages)
        .select(col("url").alias("full_url"), "player_id")
        .dropna()
    )
    playable = lookup_join(
        extract_music_items(tables.feed_polls),
        players,
        "full_url",
        probe=extract_music_items(sample_for_skew(tables.feed_polls)),
    )
    first_items = top_k(playable, ["poll_id"], ["event_pos", "item_pos"], slots)

    link = replace("full_url", lit('"'), lit("%22"))
    caption = escape(coalesce("item_description", "full_url"))
    return first_items.select(
        "poll_id",
        col("pos").alias("slot"),
        "player_kind",
        "player_id",
        col("item_description").alias("title"),
        "full_url",
        format_string(
            PLAYER_HTML_TEMPLATE,
            lit(player_url),
            "player_kind",
            "player_id",
            link,
            caption,
        ).alias("embed_html"),
    )
