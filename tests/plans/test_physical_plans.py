"""Check the physical plan properties that the most frequently used queries need in order to scale."""

import re

import pytest

from tests.comparing import explain_plan
from waxtally.catalog import QUERIES
from waxtally.sources import feed


@pytest.mark.parametrize("name", ["dashboard_overview", "dashboard_trends"])
def test_date_filters_are_pushed_down_to_every_sales_scan(
    spark, odd_dir, scans_of, name
):
    QUERIES[name](spark, odd_dir).collect()
    scans = scans_of("sale_facts")
    assert scans and all(
        "GreaterThanOrEqual(sale_date" in scan and "sale_id" not in scan
        for scan in scans
    )


def test_charts_that_join_releases_share_one_sales_scan(spark, odd_dir, scans_of):
    QUERIES["daily_top_charts"](spark, odd_dir).collect()
    assert sum("release_id" in scan for scan in scans_of("sale_facts")) == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("approx_genre_breadth", 1),
        ("approx_rolling_artist_reach", 1),
        ("daily_report_backfill", 1),
        ("dashboard_trends", 2),
        # One scan to split the sales, one for each of the two merges, and three that stop at the first new sale.
        ("trend_rollup_refresh", 6),
    ],
)
def test_sales_are_not_rescanned_when_broadcasts_are_disabled(
    spark, as_if_large, odd_dir, scans_of, name, scans
):
    QUERIES[name](spark, odd_dir).collect()
    assert len(scans_of("sale_facts")) == scans


@pytest.mark.parametrize("name", ["freshest_items", "feed_transform"])
def test_only_a_feed_sample_is_reparsed_when_broadcasts_are_disabled(
    spark, as_if_large, odd_dir, monkeypatch, name
):
    parser_inputs = []
    original_parser = feed.documents
    monkeypatch.setattr(
        feed,
        "documents",
        lambda polls, fields: parser_inputs.append(polls)
        or original_parser(polls, fields),
    )
    QUERIES[name](spark, odd_dir)
    assert sorted("Sample" in explain_plan(polls) for polls in parser_inputs) == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "feed_all_items",
        "feed_transform",
        "feed_revenue_reconciliation",
        "freshest_items",
    ],
)
def test_documents_are_parsed_once(spark, odd_dir, name):
    assert explain_plan(QUERIES[name](spark, odd_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["page_genre_tags", "page_release_dates", "page_player_ids"]
)
def test_html_is_parsed_in_the_jvm_and_pruned_before_aggregation(spark, odd_dir, name):
    plan = explain_plan(QUERIES[name](spark, odd_dir))
    assert "Python" not in plan
    assert not re.search(r"Aggregate.*html#", plan)
