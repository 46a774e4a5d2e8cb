"""Tests for subscriber data erasure. All email addresses are fictitious."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tests.building import parse_timestamp
from tests.by_hand import SubscriptionSimulator, read_distinct_changes
from tests.comparing import sort_rows, collect_sorted_rows, rows_written
from waxtally.plans.subscriptions.merge import merge_changes
from waxtally.plans.subscriptions.service import live_unsubscribe_job
from waxtally.plans.warehouse.bootstrap import bootstrap
from waxtally.sources.address_book import AddressBook
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables

ADA, BEN, CAT = (f"{name}@post.example" for name in ("ada", "ben", "cat"))
INITIAL_TABLES = {
    "genres": [(1, "Folk"), (2, "Jazz")],
    "subscribers": [(1, ADA, True, True), (2, BEN, True, False), (3, CAT, None, True)],
    "subscriber_genres": [(1, 1), (2, 1), (3, 2)],
}


def make_subscription_change(
    change_id: int, day: int, address: str, change_type: str, *genres: str
) -> tuple:
    return (
        change_id,
        parse_timestamp(f"2026-01-{day:02d}"),
        address,
        change_type,
        False,
        False,
        list(genres),
    )


def read_all_files(*directories) -> str:
    """Return the contents of every file under the directories as one string, including stale and metadata files."""
    files = [
        file
        for directory in directories
        for file in Path(directory).rglob("*")
        if file.is_file()
    ]
    contents = [
        (
            pq.ParquetFile(file).read().to_pylist()
            if file.match("*.parquet")
            else file.read_bytes()
        )
        for file in files
    ]
    return str(contents)


def test_restart_completes_erasure_after_losing_a_partition_replica(
    spark, tables_of, tmp_path, out_dir, monkeypatch
):
    subscribers = [(i, f"fan{i}@post.example", True, True) for i in range(400)]
    source = Tables(
        spark,
        tables_of(
            subscribers=subscribers,
            subscription_changes=[
                make_subscription_change(1, 1, subscribers[7][1], "delete")
            ],
        ),
    )
    store = bootstrap(source, out_dir, subscribers=20_000)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AddressBook, "strike", lambda *_: 1 / 0)
        merge_changes(store, source.subscription_changes, erase=True)
    # Simulate a crash after Spark drops a partition but before it moves the replacement into place.
    (partition,) = (
        partition
        for partition in Path(out_dir).glob("address_book/copy=1/*")
        if subscribers[7][1] in read_all_files(partition)
    )
    partition.rename(tmp_path / "lost page")
    remaining = sort_rows(subscribers[:7] + subscribers[8:])
    assert collect_sorted_rows(Store(spark, out_dir).subscribers) == remaining

    with rows_written(out_dir) as write_counts:
        merge_changes(Store(spark, out_dir), source.subscription_changes, erase=True)
    assert (
        subscribers[7][1] not in read_all_files(out_dir)
        and collect_sorted_rows(Store(spark, out_dir).subscribers) == remaining
    )
    # Only one of the ten partitions is rewritten, in both replicas.
    assert (
        write_counts.keys() == {"address_book"}
        and write_counts.total() < 140
        and partition.exists()
    )


@pytest.mark.parametrize(
    "is_large", [False, pytest.param(True, marks=pytest.mark.exhaustive)]
)
def test_unsubscribe_job_matches_reference_replay_of_each_run(
    spark, odd_dir, out_dir, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    changes = read_distinct_changes(odd_dir)
    run_by_change_id = {
        change_id: 1 + 4 * i // len(changes)
        for i, (change_id, *_) in enumerate(changes)
    }
    deleted, erased_in_run = set(), {}
    for run in (1, 2, 3, 4):
        processed = [change for change in changes if run_by_change_id[change[0]] <= run]
        simulator = SubscriptionSimulator(
            odd_dir,
            [
                change
                for change in processed
                if change[0] not in erased_in_run or change[3] == "delete"
            ],
        )
        deleted |= simulator.deleted()
        erased_addresses = deleted - set(simulator.open)
        erased_in_run = {
            change_id: run
            for change_id, _, address, *_ in processed
            if address in erased_addresses
        } | erased_in_run

    def get_final_state(address: str | None) -> tuple:
        return (
            address,
            address in simulator.open,
            *simulator.open.get(address, [None] * 5)[2:],
        )

    expected = [
        (
            change_id,
            run_by_change_id[change_id],
            erased_in_run.get(change_id),
            *([None] * 5 if change_id in erased_in_run else get_final_state(address)),
        )
        for change_id, _, address, *_ in changes
    ]
    assert collect_sorted_rows(
        live_unsubscribe_job(spark, odd_dir, out_dir=out_dir)
    ) == sort_rows(expected)
    file_contents = read_all_files(out_dir)
    assert set(erased_in_run.values()) == {1, 2, 3, 4} and not [
        address for address in erased_addresses if repr(address) in file_contents
    ]


def test_large_subscriber_batch_is_not_broadcast(
    spark, tables_of, out_dir, monkeypatch
):
    addresses = [f"fan{i}@post.example" for i in range(70_000)]
    changes = [
        make_subscription_change(change_id, 1, address, "insert", "Folk")
        for change_id, address in enumerate(addresses)
    ]
    source = Tables(
        spark,
        tables_of(
            **INITIAL_TABLES,
            subscription_changes=[
                *changes,
                make_subscription_change(len(addresses), 2, ADA, "delete"),
            ],
        ),
    )
    store = Store(spark, out_dir, copy_of=source)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    broadcast_row_counts = []
    original_broadcast = broadcast
    with monkeypatch.context() as patch:
        patch.setattr(
            F,
            "broadcast",
            lambda df: broadcast_row_counts.append(df.count())
            or original_broadcast(df),
        )
        merge_changes(store, source.subscription_changes, erase=True)
    assert max(broadcast_row_counts) < len(addresses)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
    assert {row.subscriber_email for row in store.subscribers.collect()} == {
        *addresses,
        BEN,
        CAT,
    }
