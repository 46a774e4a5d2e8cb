"""Compare queries with their SQL specs of the same name on the edge-case tables."""

import re

import pytest

from tests.comparing import assert_matches_spec, explain_plan
from waxtally.catalog import QUERIES
from waxtally.sql_specs import SPEC_FILES

# The SQL specs omit these columns because surrogate keys only need to be unique.
SURROGATE_KEYS = {
    "feed_to_star_load": "sale_id",
    "name_dimensions_upsert": "entry_id",
    "release_upsert": "release_id",
}
QUERY_NAMES = [name for name in QUERIES if name in SPEC_FILES]


def assert_query_matches_spec(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|Python", explain_plan(result_df))
    assert_matches_spec(result_df.drop(SURROGATE_KEYS.get(name, "")), data_dir, name)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_spec_on_edge_case_tables(spark, odd_dir, name):
    assert_query_matches_spec(spark, odd_dir, name)


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {"feed_extract", "feed_to_star_load"})
)
def test_query_handles_empty_tables(spark, tables_of, name):
    if name in QUERY_NAMES:
        assert_query_matches_spec(spark, tables_of(), name)
    else:
        # Reports are also published for days without sales: two listed reports of 11 rows each.
        assert len(QUERIES[name](spark, tables_of()).collect()) == (
            22 if name == "daily_report_publish" else 0
        )
