import json
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.building import RELEASE_DATE, TABLES, parse_timestamp
from tests.comparing import connect_duckdb, collect_sorted_rows, select
from waxtally.plans.models.anomalies import hourly_volume_anomalies
from waxtally.plans.models.breakouts import breakout_artist_prediction
from waxtally.plans.models.forecast import genre_sales_forecast
from waxtally.plans.models.genre_suggestions import (
    release_genre_prediction,
    subscriber_genre_recommendations,
)
from waxtally.plans.models.segments import artist_audience_segments
from waxtally.sql_specs import render_sql_spec


@pytest.fixture
def altered_sample(sample_dir, tmp_path_factory):
    """Return a factory that copies the sample tables in descending row order, with optional per-table SQL overrides."""

    def build(**sql_overrides: str) -> str:
        altered_dir = tmp_path_factory.mktemp("altered")
        with connect_duckdb(sample_dir) as connection:
            for table in TABLES:
                relation = connection.sql(
                    f"FROM ({sql_overrides.get(table.name, f'FROM {table.name}')}) ORDER BY ALL DESC"
                )
                relation.write_parquet(str(altered_dir / f"{table.name}.parquet"))
        return str(altered_dir)

    return build


def quality(out_dir: str) -> dict:
    return json.loads(Path(out_dir, "quality.json").read_text())


def test_forecast_beats_previous_week_baseline_without_data_leakage(
    spark, sample_dir, altered_sample, out_dir
):
    forecast_df = genre_sales_forecast(spark, sample_dir, out_dir=out_dir)
    daily_sales = select(
        sample_dir,
        f"SELECT genre_name, sale_day, count(*) FROM ({render_sql_spec('genre_sales')}) GROUP BY ALL",
    )
    units = Counter({row[:2]: row[2] for row in daily_sales})
    rows = forecast_df.collect()
    assert len(rows) == 7 * len(
        {genre for genre, day in units if day.isoformat() < "2025-12-22"}
    )
    for genre, day, actual, baseline, predicted in rows:
        assert (actual, baseline) == (
            units[genre, day],
            units[genre, day - timedelta(days=7)],
        ) and predicted >= 0

    metrics = quality(out_dir)
    assert metrics["forecast_error"] == pytest.approx(
        sum(abs(row.forecast_units - row.actual_units) for row in rows)
    )
    assert metrics["forecast_error"] < metrics["baseline_error"]
    history_only_df = genre_sales_forecast(
        spark,
        altered_sample(sale_facts="FROM sale_facts WHERE sale_date < '2025-12-22'"),
    )
    assert collect_sorted_rows(
        history_only_df.drop("actual_units")
    ) == collect_sorted_rows(forecast_df.drop("actual_units"))


def test_breakout_scores_meet_auc_threshold_without_data_leakage(
    spark, sample_dir, altered_sample, out_dir
):
    scored_df = breakout_artist_prediction(spark, sample_dir, out_dir=out_dir)
    outcomes_sql = f"""SELECT artist, count(*) FILTER (sale_day BETWEEN '2025-12-01' AND '2025-12-14') AS recent,
                          count(*) FILTER (sale_day BETWEEN '2025-12-15' AND '2025-12-28') AS later, later >= 2 * recent
                   FROM ({render_sql_spec("named_sales")}) WHERE artist IS NOT NULL GROUP BY artist HAVING recent >= 5"""
    rows = scored_df.collect()
    assert sorted(row[:4] for row in rows) == sorted(select(sample_dir, outcomes_sql))
    assert all(0 <= row.score <= 1 for row in rows)

    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row.broke_out == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.58 and quality(out_dir)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    history_dir = altered_sample(
        sale_facts="FROM sale_facts WHERE sale_date < '2025-12-15'",
        releases="FROM releases WHERE release_date < '2025-12-15'",
    )
    history_only_scores = {
        row.artist_name: row.score
        for row in breakout_artist_prediction(spark, history_dir).collect()
    }
    assert (
        history_only_scores
        and history_only_scores.items()
        <= {row.artist_name: row.score for row in rows}.items()
    )


def test_flags_outages_and_surges_with_few_false_positives(spark, sample_dir):
    hours = hourly_volume_anomalies(spark, sample_dir).collect()
    units_by_hour = dict(
        select(
            sample_dir,
            "SELECT date_trunc('hour', sale_date), count(*) FROM sale_facts GROUP BY ALL",
        )
    )
    assert (
        len(hours)
        == (max(units_by_hour) - min(units_by_hour)) // timedelta(hours=1) + 1
    )
    units_by_hour_of_week = defaultdict(list)
    for hour in hours:
        units_by_hour_of_week[hour.sale_hour.strftime("%a %H")].append(
            units_by_hour.get(hour.sale_hour, 0)
        )

    other_verdicts = []
    for sale_hour, units, median_units, expected, verdict in hours:
        assert (units, median_units) == (
            units_by_hour.get(sale_hour, 0),
            statistics.median(units_by_hour_of_week[sale_hour.strftime("%a %H")]),
        )
        assert verdict in ("normal", "surge" if units > expected else "drop")
        if median_units >= 20 and not 0 < units <= 4 * median_units:
            assert verdict == ("surge" if units else "drop")
        else:
            other_verdicts.append(verdict)
    assert (
        0.9 * len(other_verdicts)
        <= other_verdicts.count("normal")
        <= len(other_verdicts)
        < len(hours)
    )
    mean_units = sum(units_by_hour.values()) / len(hours)
    assert sum(abs(hour.units - hour.expected_units) for hour in hours) < sum(
        abs(hour.units - mean_units) for hour in hours
    )


def test_genre_suggestions_beat_baseline_without_label_leakage(
    spark, sample_dir, altered_sample, out_dir
):
    suggestions_df = release_genre_prediction(spark, sample_dir, out_dir=out_dir)
    target_releases_sql = """SELECT release_id, list(genre_name)
               FROM releases LEFT JOIN release_genres USING (release_id) LEFT JOIN genres USING (genre_id)
               WHERE day(release_date) % 5 = 0 OR genre_id IS NULL GROUP BY ALL"""
    genres = dict(select(sample_dir, target_releases_sql))
    rows = suggestions_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (release, rank) for release in sorted(genres) for rank in (1, 2, 3)
    ]
    assert len({(row.release_id, row.genre_name) for row in rows}) == len(rows)
    for row in rows:
        assert row.held_out == (genres[row.release_id] != [None])
        assert row.is_hit == (row.genre_name in genres[row.release_id])
    metrics = quality(out_dir)
    assert (
        sum(row.is_hit for row in rows)
        == metrics["model_hits"]
        >= 2 * metrics["baseline_hits"]
        > 0
    )

    masked_labels_sql = """SELECT DISTINCT release_id, if(day(release_date) % 5 = 0, 1, genre_id) AS genre_id
                   FROM release_genres JOIN releases USING (release_id)"""
    masked_result_df = release_genre_prediction(
        spark, altered_sample(release_genres=masked_labels_sql)
    )
    assert collect_sorted_rows(masked_result_df.drop("is_hit")) == collect_sorted_rows(
        suggestions_df.drop("is_hit")
    )


def test_recommendations_recover_held_out_genres_without_label_leakage(
    spark, sample_dir, altered_sample, out_dir
):
    recommendations_df = subscriber_genre_recommendations(
        spark, sample_dir, out_dir=out_dir
    )
    recommended_genres = defaultdict(set)
    for row in recommendations_df.collect():
        recommended_genres[row.subscriber_id, row.hidden_genre].add(row.genre_name)
    followed_genres_sql = """SELECT subscriber_id, list(genre_name ORDER BY genre_name)
                 FROM subscribers LEFT JOIN subscriber_genres USING (subscriber_id) LEFT JOIN genres USING (genre_id)
                 GROUP BY ALL"""
    hits = 0
    for subscriber_id, genre_names in select(sample_dir, followed_genres_sql):
        held_out = genre_names.pop() if len(genre_names) >= 3 else None
        assert (
            len(recommended_genres[subscriber_id, held_out].difference(genre_names))
            == 5
        )
        hits += held_out in recommended_genres[subscriber_id, held_out]
    assert (
        hits
        == quality(out_dir)["model_hits"]
        >= 1.5 * quality(out_dir)["baseline_hits"]
        > 0
    )

    masked_labels_sql = """SELECT subscriber_id,
                          if(count(*) OVER own >= 3 AND genre_name = max(genre_name) OVER own,
                             (SELECT arg_max(genre_id, genre_name) FROM genres), genre_id) AS genre_id
                   FROM subscriber_genres JOIN genres USING (genre_id) WINDOW own AS (PARTITION BY subscriber_id)"""
    masked_result_df = subscriber_genre_recommendations(
        spark, altered_sample(subscriber_genres=masked_labels_sql)
    )
    assert collect_sorted_rows(
        masked_result_df.drop("hidden_genre")
    ) == collect_sorted_rows(recommendations_df.drop("hidden_genre"))


def test_segments_are_compact_converged_and_deterministic(
    spark, sample_dir, altered_sample, out_dir
):
    rows = collect_sorted_rows(
        artist_audience_segments(spark, sample_dir, out_dir=out_dir)
    )
    buyer_countries_sql = f"""SELECT artist, list(country_id) FROM ({render_sql_spec("named_sales")})
                 WHERE artist IS NOT NULL AND country_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    countries = dict(select(sample_dir, buyer_countries_sql))
    assert {name: units for name, units, *_ in rows} == {
        name: len(ids) for name, ids in countries.items()
    }

    num_features = max(map(max, countries.values())) + 1
    profiles = np.array(
        [
            np.bincount(countries[name], minlength=num_features) / units
            for name, units, *_ in rows
        ]
    )
    segments = np.array([row[2] for row in rows]) - 1
    assert set(segments) == set(range(8))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    for segment, country_id, share in spark.read.parquet(
        f"{out_dir}/segment_profiles"
    ).collect():
        assert share == pytest.approx(centroids[segment - 1, country_id])
    assert [
        row[:3]
        for row in collect_sorted_rows(
            artist_audience_segments(spark, altered_sample())
        )
    ] == [row[:3] for row in rows]


@pytest.mark.parametrize(("profiles", "expected"), [(1, 1), (3, 3), (9, 8)])
def test_segment_count_equals_distinct_profile_count_capped_at_eight(
    spark, tables_of, profiles, expected
):
    artist_ids = range(40)
    input_dir = tables_of(
        artists=[(i, f"Artist {i}") for i in artist_ids],
        releases=[(i, "Tides", RELEASE_DATE, i, "album") for i in artist_ids],
        sale_facts=[
            (i, 1.0, parse_timestamp("2025-12-01"), min(i, profiles - 1), i)
            for i in artist_ids
        ],
    )
    assert (
        len(
            {
                row.segment
                for row in artist_audience_segments(
                    spark, input_dir, min_units=1
                ).collect()
            }
        )
        == expected
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "model",
    [
        genre_sales_forecast,
        breakout_artist_prediction,
        hourly_volume_anomalies,
        release_genre_prediction,
        subscriber_genre_recommendations,
        artist_audience_segments,
    ],
)
def test_models_return_rows_without_nulls_on_edge_case_data(spark, odd_dir, model):
    result_df = model(spark, odd_dir).drop("hidden_genre")
    assert result_df.dropna().count() == result_df.count() > 0
