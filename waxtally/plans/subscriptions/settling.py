"""Full rewrites of the subscriber tables, used for warehouse bootstrap and for compacting appended versions."""

from pyspark.sql import DataFrame

from waxtally.operators.joins import lookup_join
from waxtally.scratch import temporary_stages
from waxtally.session import run_concurrently
from waxtally.sources.accounts import ACCOUNTS, ACCOUNT_VERSIONS
from waxtally.sources.schemas import SUBSCRIBER_GENRES, SUBSCRIBERS
from waxtally.sources.store import Batch


def write_baseline_subscribers(
    batch: Batch, subscribers: DataFrame, expected_count: int | None = None
) -> None:
    """Write `subscribers` as the baseline accounts. A new address book is sized by `expected_count` or the row count."""
    address_book = batch.address_book
    if not address_book.exists():
        address_book.create(expected_count or subscribers.count())
    with temporary_stages(batch.spark):
        batch.replace(
            ACCOUNTS,
            lookup_join(
                subscribers, address_book.enrol(subscribers), "subscriber_email", "left"
            ),
        )
    batch.clear(SUBSCRIBERS)


def settle_versions(batch: Batch) -> None:
    """Compact appended versions into the baseline accounts and genre links without changing query results."""
    if batch.holds(ACCOUNT_VERSIONS):
        subscribers = batch.subscribers
        genre_links = batch.subscriber_genres
        run_concurrently(
            batch.spark,
            lambda: write_baseline_subscribers(batch, subscribers),
            lambda: batch.replace(SUBSCRIBER_GENRES, genre_links),
        )
        batch.clear(ACCOUNT_VERSIONS)
