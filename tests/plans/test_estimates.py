from bisect import bisect_left, bisect_right

from tests.comparing import select
from waxtally.plans.estimates.best_sellers import approx_best_sellers
from waxtally.plans.estimates.distinct_counts import (
    approx_genre_breadth,
    approx_rolling_artist_reach,
)
from waxtally.plans.estimates.prices import approx_price_quantiles
from waxtally.sql_specs import render_sql_spec


def assert_close_counts(estimated, exact) -> None:
    """Assert that the first three columns match exactly and the remaining estimates are within tolerance."""
    estimated, exact = (
        {row[:3]: row[3:] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    pairs = (
        pair for key in exact for pair in zip(estimated[key], exact[key], strict=True)
    )
    errors = [(abs(estimate - count), count) for estimate, count in pairs]
    assert all(error <= max(0.2 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_genre_breadth_is_within_tolerance_of_exact_counts(spark, either_dir):
    exact_sql = f"""SELECT genre_name, week_start, count(*), count(DISTINCT release_id), count(DISTINCT artist)
                FROM ({render_sql_spec("genre_sales")}) GROUP BY ALL"""
    assert_close_counts(
        approx_genre_breadth(spark, either_dir).collect(), select(either_dir, exact_sql)
    )


def test_rolling_reach_is_within_tolerance_of_exact_counts(spark, either_dir):
    exact_sql = f"""WITH sales AS (FROM ({render_sql_spec("named_sales")}) WHERE artist IS NOT NULL)
                SELECT d.country_name, d.sale_day, count(*), count(DISTINCT artist)
                FROM (SELECT DISTINCT country_name, sale_day FROM sales) d
                JOIN sales s ON s.country_name = d.country_name AND d.sale_day - s.sale_day BETWEEN 0 AND 6
                GROUP BY ALL"""
    assert_close_counts(
        approx_rolling_artist_reach(spark, either_dir).collect(),
        select(either_dir, exact_sql),
    )


def test_price_quantiles_are_observed_prices_at_expected_ranks(spark, either_dir):
    exact_sql = f"""SELECT genre_name, release_type, list(sale_price ORDER BY sale_price)
                FROM ({render_sql_spec("genre_sales")}) WHERE release_type IS NOT NULL GROUP BY ALL"""
    prices_by_group = {row[:2]: row[2] for row in select(either_dir, exact_sql)}
    for row in approx_price_quantiles(spark, either_dir).collect():
        prices = prices_by_group.pop(row[:2])
        assert (row.units, row.max_price) == (len(prices), prices[-1])
        for percentile, price in ((50, row.p50), (90, row.p90), (99, row.p99)):
            assert (
                100 * bisect_left(prices, price)
                < percentile * len(prices)
                <= 100 * bisect_right(prices, price)
            )
    assert not prices_by_group


def test_best_sellers_include_all_heavy_hitters_and_exclude_low_volume_releases(
    spark, either_dir
):
    exact_sql = f"""SELECT week_start, release_id, release_name, sum(count(*)) OVER (PARTITION BY week_start), count(*)
                FROM ({render_sql_spec("named_sales")}) WHERE release_id IS NOT NULL GROUP BY 1, 2, 3"""
    estimates = {
        row[:4]: row.estimated_units
        for row in approx_best_sellers(spark, either_dir).collect()
    }
    for *release_key, week_units, units in select(either_dir, exact_sql):
        estimate = estimates.pop((*release_key, week_units), None)
        if estimate is None:
            assert units < 0.005 * week_units
        else:
            assert (
                units >= 0.004 * week_units
                and abs(estimate - units) <= 0.001 * week_units
            )
    assert not estimates
