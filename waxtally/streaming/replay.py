"""Replay stored tables through a stream in several deliveries, to backfill it or test restart recovery."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions import to_column
from waxtally.scratch import new_scratch_path
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import Table
from waxtally.sources.tables import Tables

DELIVERIES = 3


def split_into_ranges(
    df: DataFrame, order: Column | str, num_ranges: int
) -> list[DataFrame]:
    """Split `df` on the integer column `order` into `num_ranges` consecutive ranges with similar row counts."""
    order = to_column(order)
    quantiles = percentile_approx(
        order, [index / num_ranges for index in range(num_ranges + 1)], 100
    )
    bounds = (df.agg(quantiles).first()[0] or [0] * (num_ranges + 1))[1:-1]
    bound_conditions = [lit(True), *(order > bound for bound in bounds), lit(False)]
    return [
        df.where(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(bound_conditions)
    ]


def replay(
    source: Tables,
    sort_keys: Mapping[Table, Column | str],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = DELIVERIES,
) -> None:
    """Deliver each table in ranges of its sort key, running `start_query` on the streams after every delivery.

    The query stops once it has processed all available data, and the next run resumes from its checkpoint.
    """
    inboxes = {
        table: Inbox(source.spark, new_scratch_path(source.spark, "inbox"), table)
        for table in sort_keys
    }
    chunks = {
        table: split_into_ranges(source.read(table), order, deliveries)
        for table, order in sort_keys.items()
    }
    for delivery in range(deliveries):
        for table, inbox in inboxes.items():
            inbox.deliver(chunks[table][delivery])
        start_query(*(inbox.stream() for inbox in inboxes.values())).awaitTermination()
