from datetime import date

import pytest

from tests.building import make_sale_rows
from tests.comparing import assert_matches_spec, collect_sorted_rows
from waxtally.functions.times import utc_now
from waxtally.plans.dashboard.front_page import freshest_items, overview
from waxtally.plans.dashboard.trends_page import trend_charts
from waxtally.sources.tables import Tables


def test_overview_defaults_to_today_and_always_returns_six_rows(spark, tables_of):
    start_date = utc_now().date()
    rows = overview(Tables(spark, tables_of())).collect()
    assert {row.sale_day for row in rows} <= {start_date, utc_now().date()}
    assert [(row.leader, row.revenue) for row in rows] == [(None, 0)] * 6


def test_single_date_range_includes_next_midnight(spark, tables_of):
    timestamps = [
        "2025-11-30 23:59:59",
        "2025-12-01 00:00",
        "2025-12-02 00:00",
        "2025-12-02 00:00:00.000001",
    ]
    tables = Tables(
        spark,
        tables_of(
            sale_facts=make_sale_rows(*((timestamp, 1) for timestamp in timestamps))
        ),
    )
    assert collect_sorted_rows(trend_charts(tables, date(2025, 12, 1))) == [
        ("hours", "2025-12-01 00:00", 1, 1.0),
        ("hours", "2025-12-02 00:00", 2, 1.0),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        trend_charts(tables, date(2025, 12, 2), date(2025, 12, 1))


def test_embed_html_contains_player_id_page_link_and_escaped_title(spark, odd_dir):
    players_df = freshest_items(spark, odd_dir)
    assert_matches_spec(players_df.drop("embed_html"), odd_dir, "playable_items")
    rows = players_df.collect()
    assert all(f"{row.player_kind}={row.player_id}/" in row.embed_html for row in rows)
    assert all(f'href="{row.full_url}"' in row.embed_html for row in rows)
    assert any(">The &quot;B&quot; Side<" in row.embed_html for row in rows)
