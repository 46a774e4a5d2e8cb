"""Connected components by repeated contraction.

Each step merges every node into the neighbour, or itself, with the smallest hash, and keeps the edges
between the merged nodes. With a new hash seed for each step, any graph shrinks by a constant factor on
average, so even a long chain takes a logarithmic number of steps, and only the first step processes all edges
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from waxtally.operators.joins import is_broadcastable, lookup_join
from waxtally.scratch import checkpoint, checkpoint_with_metrics, stage

ENDPOINT_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the edges (`a`, `b`) with its `component`, identified by one of the component's nodes."""
    mappings = []
    for step in count():
        mappings.append(stage(_merge_targets(edges, step)))
        edges, metrics = checkpoint_with_metrics(
            _contract_edges(edges, mappings[-1]), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    components = mappings[0].withColumnRenamed("target", "component")
    for mapping in mappings[1:]:
        joined = lookup_join(
            components,
            mapping.withColumnRenamed("node", "component"),
            "component",
            "left",
        )
        components = joined.select(
            "node", coalesce("target", "component").alias("component")
        )
        if not is_broadcastable(mapping):
            components = checkpoint(components)
    return components


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to the `target` that it is merged into."""
    endpoints = (
        struct(xxhash64(lit(step), c).alias("hash"), col(c).alias("node"))
        for c in ENDPOINT_COLUMNS
    )
    candidates = edges.select(
        least(*endpoints).alias("offer"),
        explode(array(*ENDPOINT_COLUMNS)).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        edges = lookup_join(edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return edges.where(col("new_a") != col("new_b")).select(*endpoints).distinct()
