"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waxtally.scratch import temporary_stages
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables

# Writes one micro-batch to an open store batch and optionally returns metrics to record with the commit.
BatchHandler = Callable[[Batch, DataFrame], dict[str, int] | None]


def start_stream(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    out_dir: str,
    every: str | None = None,
    copy_of: Tables | None = None,
    after_commit: Callable[[Store], None] | None = None,
) -> StreamingQuery:
    """Apply `handler` to each micro-batch, at interval `every` (e.g. '10 minutes') or, if unset, until caught up.

    The micro-batch ID is committed atomically with its output. If Spark replays a committed micro-batch after a
    restart, it is skipped; uncommitted output is never visible. `after_commit` also runs for skipped micro-batches.
    """
    spark = stream.sparkSession
    mark_key = f"{name} micro-batch"

    def commit_micro_batch(df: DataFrame, batch_id: int) -> None:
        store = Store(spark, out_dir, copy_of)
        if batch_id > store.marks.get(mark_key, -1):
            batch = store.begin(f"{mark_key} {batch_id}")
            with temporary_stages(spark):
                metrics = handler(batch, df)
            batch.raise_mark(mark_key, batch_id)
            batch.commit(**metrics or {})
        else:
            # Spark saves the state of a stateful stream only if its output is consumed.
            df.write.format("noop").mode("append").save()
        if after_commit:
            after_commit(store)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_micro_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{out_dir}/checkpoints/{name}").start()
