import pytest

from tests.building import parse_timestamp
from tests.by_hand import SubscriptionSimulator
from tests.comparing import sort_rows, collect_sorted_rows
from waxtally.plans.subscriptions.changes import (
    subscription_change_outcomes,
    subscription_history,
)
from waxtally.plans.subscriptions.merge import subscription_merge
from waxtally.plans.subscriptions.records import REJECTED
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables


@pytest.fixture(params=["sample", "odd, as if large"])
def folder(request):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


def test_outcomes_match_sequential_reference(spark, folder):
    assert collect_sorted_rows(
        subscription_change_outcomes(spark, folder)
    ) == sort_rows(SubscriptionSimulator(folder).outcomes)


def test_history_matches_sequential_reference(spark, folder):
    assert collect_sorted_rows(subscription_history(spark, folder)) == sort_rows(
        SubscriptionSimulator(folder).history()
    )


def test_merge_matches_sequential_reference(spark, folder, out_dir):
    simulator = SubscriptionSimulator(folder)
    merged = subscription_merge(spark, folder, out_dir).collect()
    assert sort_rows((row[0], *row[3:]) for row in merged) == sort_rows(
        simulator.accounts()
    )
    assert {
        row.subscriber_email: row.subscriber_id for row in merged if row.stored_id
    } == simulator.stored_ids
    assert len({row.subscriber_id for row in merged}) == len(merged)

    store = Store(spark, out_dir)
    reasons = [
        (row[0], row[3])
        for row in simulator.outcomes
        if row[3] in ("bad_email", "bad_type", "unknown_genre")
    ]
    assert collect_sorted_rows(
        store.read(REJECTED).select("change_id", "reason")
    ) == sort_rows(reasons)
    deleted = Tables(spark, folder).subscribers.join(
        store.subscribers, "subscriber_id", "left_anti"
    )
    assert (
        not deleted.isEmpty()
        and deleted.join(store.subscriber_genres, "subscriber_id").isEmpty()
    )
