"""Community detection on weighted graphs, using the Louvain method with synchronous updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, max_by, struct, when, xxhash64

from linernotes.operators.graphs import relabel_edges
from linernotes.operators.joins import balanced_join
from linernotes.sources.scratch import materialize_and_aggregate, drop_materialized


def find_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Return ``(node, label)`` for ``(node, neighbour, weight)`` edges listed in both directions.

    Nodes move to the neighbouring community with the highest modularity gain. When an iteration
    gains less than ``min_gain``, each community is collapsed into one node and the process repeats
    on the coarsened graph (Blondel et al., "Fast unfolding of communities in large networks").
    The result is deterministic.
    """
    labels, previous_level = None, []
    while True:
        level_edges, total_weight = materialize_and_aggregate(edges, F.sum("weight"))
        drop_materialized(*previous_level)
        previous_level = [level_edges]
        level_labels, improved = _run_local_moving(
            level_edges, total_weight or 1, min_gain
        )
        if labels is None:
            labels = level_labels
        elif improved:
            joined = balanced_join(
                labels, level_labels.toDF("label", "merged"), ["label"]
            )
            labels = joined.select("node", col("merged").alias("label"))
        if not improved:
            return labels
        grouped_edges = relabel_edges(level_edges, level_labels).groupBy(
            "node", "neighbour"
        )
        edges = grouped_edges.agg(F.sum("weight").alias("weight"))


def _run_local_moving(
    edges: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, bool]:
    """Run local moving from singleton communities. Return the labels and whether any merged.

    Synchronous updates can oscillate, so the loop also stops when an assignment repeats.
    """
    nodes = edges.groupBy("node").agg(
        F.sum("weight").alias("strength"), col("node").alias("label")
    )
    metrics = struct(F.sum("gain"), bit_xor(xxhash64("node", "label")))
    seen_hashes = set()
    while True:
        updated, (gain, assignment_hash) = materialize_and_aggregate(
            _reassign_nodes(edges, nodes, total_weight), metrics
        )
        drop_materialized(nodes)
        nodes = updated
        if (gain or 0) / total_weight < min_gain or assignment_hash in seen_hashes:
            merged_communities = nodes.groupBy("label").count().filter(col("count") > 1)
            return (
                nodes.select("node", "label"),
                bool(seen_hashes) and not merged_communities.isEmpty(),
            )
        seen_hashes.add(assignment_hash)


def _reassign_nodes(edges: DataFrame, nodes: DataFrame, total_weight: int) -> DataFrame:
    """Reassign all nodes at once, moving only to a higher ``(volume, label)`` to prevent swaps."""
    targets = nodes.select(col("node").alias("neighbour"), col("label").alias("target"))
    volumes = nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
    candidates = (
        balanced_join(
            edges.filter(col("node") != col("neighbour")), targets, ["neighbour"]
        )
        .select("node", "target", "weight")
        .union(nodes.select("node", "label", lit(0)))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
        .join(volumes.toDF("target", "target_volume"), "target")
        .join(nodes.join(volumes, "label"), "node")
    )
    is_current = col("target") == col("label")
    volume_without_node = col("target_volume") - when(
        is_current, col("strength")
    ).otherwise(0)
    score = col("weight") - col("strength") / total_weight * volume_without_node
    is_allowed = struct("target_volume", "target") >= struct("volume", "label")
    return (
        candidates.filter(is_allowed)
        .groupBy("node", "strength")
        .agg(
            max_by("target", struct(score, is_current, "target")).alias("label"),
            (F.max(score) - F.max(when(is_current, score))).alias("gain"),
        )
    )
