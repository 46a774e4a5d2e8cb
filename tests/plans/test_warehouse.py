import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import RELEASE_DATE, parse_timestamp, make_sale_rows
from tests.comparing import assert_matches_spec, collect_sorted_rows
from waxtally.plans.trends.charts import daily_top_charts
from waxtally.plans.warehouse.audit import OFFENDING_ROWS, star_integrity_audit
from waxtally.plans.warehouse.bootstrap import BootstrapError, bootstrap
from waxtally.plans.warehouse.genre_variants import merge_genre_variants
from waxtally.plans.warehouse.repair import REPAIRS, RepairError, catalogue_repair
from waxtally.sources.schemas import STAR_TABLES
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables


def test_bootstrap_overwrites_warehouse_with_queryable_tables(
    spark, tables_of, odd_dir, out_dir
):
    bootstrap(Tables(spark, tables_of(artists=[(77, "Gone")])), out_dir)
    source = Tables(spark, odd_dir)
    store = bootstrap(source, out_dir)
    for table in STAR_TABLES:
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            source.read(table)
        )
    assert_matches_spec(daily_top_charts(spark, out_dir), odd_dir, "daily_top_charts")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"artist_id": [1]}, "artist_name must be string but is missing"),
        ({"artist_id": ["1"]}, "must be bigint"),
    ],
)
def test_bootstrap_rejects_invalid_schema(
    spark, tables_of, out_dir, columns, complaint
):
    data_dir = tables_of()
    pq.write_table(pa.table(columns), f"{data_dir}/artists.parquet")
    with pytest.raises(BootstrapError, match=complaint):
        bootstrap(Tables(spark, data_dir), out_dir)
    assert Store(spark, out_dir).state.version == 0


def test_audit_counts_and_stores_constraint_violations(spark, tables_of, out_dir):
    noon = parse_timestamp("2025-12-01 12:00")
    just_after_noon = parse_timestamp("2025-12-01 12:00:00.000001")
    data_dir = tables_of(
        artists=[
            (1, "Moth"),
            (1, "Moth"),
            (1, "Moth"),
            (1, "Owl"),
            (None, None),
            (None, None),
        ],
        genres=[(10, "Folk"), (9, "Folk"), (2, "folk")],
        sale_facts=[
            (1, 1.0, noon, 7, None),
            (2, 1.0, noon, None, 7),
            (3, 1.0, just_after_noon, 7, None),
            (4, None, noon, 7, 7),
        ],
        release_genres=[(1, 2), (1, 2), (2, 1), (None, 2)],
        # Fictitious email addresses.
        subscribers=[
            (1, "a@b.c", True, None),
            (2, "a@b.c", None, None),
            (3, None, None, None),
        ],
    )
    assert_matches_spec(
        star_integrity_audit(spark, data_dir, out_dir), data_dir, "star_integrity_audit"
    )
    violations = (
        Tables(spark, out_dir)
        .read(OFFENDING_ROWS)
        .where("table_name = 'genres'")
        .collect()
    )
    assert [
        (violation.rule_name, json.loads(violation.row)) for violation in violations
    ] == [("repeated_content", {"genre_id": 10, "genre_name": "Folk"})]


def test_genre_merge_leaves_no_stale_or_duplicate_links(spark, tables_of, out_dir):
    data_dir = tables_of(
        genres=[(1, "Hip Hop"), (2, "Hip-Hop"), (3, "!!!"), (4, "???")],
        release_genres=[(1, 1), (1, 2), (2, 2), (2, 4)],
        subscriber_genres=[(1, 1), (2, 1), (2, 2)],
    )
    store = Store(spark, out_dir, copy_of=Tables(spark, data_dir))
    for _ in range(2):
        merge_genre_variants(store)
        assert collect_sorted_rows(store.genres) == [
            (2, "Hip-Hop"),
            (3, "!!!"),
            (4, "???"),
        ]
        assert collect_sorted_rows(store.release_genres) == [(1, 2), (2, 2), (2, 4)]
        assert collect_sorted_rows(store.subscriber_genres) == [(1, 2), (2, 2)]


@pytest.fixture
def damaged(tables_of) -> str:
    noon = parse_timestamp("2025-12-01 12:00")
    next_day = parse_timestamp("2025-12-02")
    artist_by_release = {1: 1, 2: 1, 3: 9, 4: 9, 5: None}
    return tables_of(
        artists=[(1, "Moth")],
        countries=[(1, "Norland")],
        genres=[(1, "Folk"), (2, "Jazz")],
        releases=[
            (release, "Tides", RELEASE_DATE, artist, "album")
            for release, artist in artist_by_release.items()
        ],
        release_genres=[(1, 1), (2, 1), (2, 2), (3, 2), (3, 2), (1, 7), (8, 1)],
        sale_facts=[
            (1, 0.1, noon, 1, 1),
            (2, 0.2, noon, 6, 2),
            (3, 5.0, noon, None, 8),
            (4, 1.0, next_day, 1, 3),
        ],
    )


def test_repair_preserves_sales_and_logs_reason_for_each_change(
    spark, damaged, out_dir
):
    for _ in range(2):
        assert collect_sorted_rows(catalogue_repair(spark, damaged, out_dir)) == [
            (1, 1, [2], [1, 2], 2, 0.3),
            (3, None, [], [2], 1, 1.0),
            (4, None, [], [], 0, 0.0),
            (5, None, [], [], 0, 0.0),
        ]
    store = Store(spark, out_dir)
    assert store.state.version == 1
    sales = store.sales.select("sale_id", "country_id", "release_id")
    assert collect_sorted_rows(sales) == [
        (1, 1, 1),
        (2, None, 1),
        (3, None, None),
        (4, 1, 3),
    ]
    assert collect_sorted_rows(
        store.read(REPAIRS).groupBy("table_name", "reason").count()
    ) == [
        ("release_genres", "merged_release", 2),
        ("release_genres", "missing_genre", 1),
        ("release_genres", "missing_release", 1),
        ("release_genres", "repeated_link", 2),
        ("releases", "missing_artist", 2),
        ("releases", "stored_twice", 1),
        ("sale_facts", "merged_release", 1),
        ("sale_facts", "missing_country", 1),
        ("sale_facts", "missing_release", 1),
    ]


def test_repair_that_duplicates_sales_is_not_committed(spark, tables_of, out_dir):
    data_dir = tables_of(
        countries=[(1, "Norland"), (1, "Twin")],
        sale_facts=make_sale_rows(("2025-12-01", 8)),
    )
    with pytest.raises(RepairError):
        catalogue_repair(spark, data_dir, out_dir)
    assert Store(spark, out_dir).state.version == 0
