"""Find connected components of linked documents and label each with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waxtally.llm.side_tables import SideTable
from waxtally.operators.components import connected_components
from waxtally.scratch import stage


def find_connected_components(edges: SideTable) -> SideTable:
    """Return each `node` in the edge list (`a`, `b`), with the minimum reachable node id as its `component`.

    A small edge table is processed in a single task. Larger ones use iterative distributed graph contraction.
    """
    if edges.is_short:
        return SideTable.of(
            edges.rows.coalesce(1).mapInArrow(
                _label_partition_components, "node bigint, component bigint"
            )
        )
    members_df = stage(connected_components(edges.rows))
    labels = SideTable.of(
        members_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return SideTable.of(
        labels.joined_to(members_df, "component").select(
            "node", col("smallest").alias("component")
        )
    )


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the minimum node reachable from each, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        yield pa.record_batch(
            list(label_components(edges["a"].to_numpy(), edges["b"].to_numpy())),
            names=["node", "component"],
        )
