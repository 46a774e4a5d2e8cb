"""Communities of a weighted graph, found by raising its modularity step by step.

`edges` holds every link in both directions as `node`, `neighbour` and `weight`. A node's `strength` is the sum of
its weights, a community's `volume` the sum of its strengths, and a node's `pull` towards a `target` community the
weight of its links into it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct, when

from waxtally.operators.components import connected_components
from waxtally.operators.joins import lookup
from waxtally.operators.ranking import first_by
from waxtally.scratch import checkpoint_measured, stage, stage_measured
from waxtally.session import run_together


@dataclass(frozen=True)
class _Grouping:
    """One grouping with its modularity, and what single steps would add to that."""

    members: DataFrame
    modularity: float
    # Each node's best `target` with its `gain`, and the highest such gain.
    moves: DataFrame
    move_gain: float
    # The best pair of `community` and `target` to merge with its `gain`; none if no two are linked.
    merge: Row | None

    @property
    def best_gain(self) -> float:
        return max(self.move_gain, self.merge.gain if self.merge else 0)


def communities(edges: DataFrame, tolerance: float) -> DataFrame:
    """Each node's `strength` and `community`, such that no move of a node and no merge gains over `tolerance`.

    Every node starts out with its most heavily linked neighbour. Each pass then makes all promising moves at once.
    Should they cancel out, only the single best step is taken, so modularity rises by over `tolerance` every time.
    """
    closest = first_by("neighbour", -col("weight")).alias("closest")
    nodes = stage(edges.groupBy("node").agg(F.sum("weight").alias("strength"), closest))
    groups = connected_components(nodes.select("node", "closest").toDF("a", "b"))
    grouping = _rate(
        edges, nodes.join(groups, "node").withColumnRenamed("component", "community")
    )

    while grouping.best_gain > tolerance:
        after_all_moves = _rate(edges, _moved(grouping.members, grouping.moves))
        if after_all_moves.modularity > grouping.modularity + tolerance:
            grouping = after_all_moves
        else:
            grouping = _rate(edges, _after_best_step(grouping))
    return grouping.members.drop("volume")


def _moved(members: DataFrame, moves: DataFrame) -> DataFrame:
    gainful = moves.where(col("gain") > 0)
    return members.join(gainful, "node", "left").withColumn(
        "community", coalesce("target", "community")
    )


def _after_best_step(grouping: _Grouping) -> DataFrame:
    if grouping.move_gain == grouping.best_gain:
        return _moved(
            grouping.members, grouping.moves.orderBy(desc("gain"), "node").limit(1)
        )
    return grouping.members.replace(
        grouping.merge.community, grouping.merge.target, "community"
    )


def _rate(edges: DataFrame, members: DataFrame) -> _Grouping:
    members = members.select("node", "strength", "community")
    volumes = members.groupBy("community").agg(F.sum("strength").alias("volume"))
    members, whole = stage_measured(
        members.join(volumes, "community"), weight=F.sum("strength")
    )
    total = float(whole["weight"] or 1)

    far_ends = members.select("node", "community", "volume").toDF(
        "neighbour", "target", "target_volume"
    )
    pulls = (
        lookup(edges, far_ends, "neighbour")
        .groupBy("node", "target", "target_volume")
        .agg(F.sum("weight").alias("pull"))
    )
    pulls = lookup(pulls, members, "node").withColumn(
        "at_home", col("target") == col("community")
    )
    (moves, best_move), (merge, modularity) = run_together(
        edges.sparkSession,
        lambda: checkpoint_measured(_best_moves(pulls, total), gain=F.max("gain")),
        lambda: _best_merge_and_modularity(pulls, members, total),
    )
    return _Grouping(members, modularity, moves, best_move["gain"] or 0, merge)


def _best_moves(pulls: DataFrame, total: float) -> DataFrame:
    """A community's appeal to a node is its pull beyond what chance would give it."""
    share = col("strength") / total
    appeal = struct(
        (col("pull") - share * col("target_volume")).alias("appeal"), "target"
    )
    options = pulls.groupBy("node", "strength", "volume").agg(
        F.max(when(~col("at_home"), appeal)).alias("best"),
        F.sum(when(col("at_home"), col("pull")).otherwise(0)).alias("home_pull"),
    )
    home_appeal = col("home_pull") - share * (col("volume") - col("strength"))
    return options.select(
        "node",
        "best.target",
        (2 * (col("best.appeal") - home_appeal) / total).alias("gain"),
    )


def _best_merge_and_modularity(
    pulls: DataFrame, members: DataFrame, total: float
) -> Row:
    pairs = pulls.groupBy(
        "community", "volume", "target", "target_volume", "at_home"
    ).agg(F.sum("pull").alias("pull"))
    gain = 2 * (col("pull") - col("volume") / total * col("target_volume")) / total
    rated = pairs.agg(
        F.max(
            when(~col("at_home"), struct(gain.alias("gain"), "community", "target"))
        ).alias("merge"),
        F.sum(when(col("at_home"), col("pull")).otherwise(0)).alias("inside"),
    )
    inside_by_chance = members.agg(
        F.sum(col("strength") / total * col("volume"))
    ).scalar()
    return rated.select("merge", (col("inside") - inside_by_chance) / total).first()
