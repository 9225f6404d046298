"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate state is materialized to shared storage. This truncates the lineage, so losing an
executor only requires recomputing the current iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    min_by,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from linernotes.functions.expressions import struct_of
from linernotes.operators.joins import balanced_join, repeated_join
from linernotes.operators.membership import NeighbourGraph
from linernotes.operators.revisions import MergeOnReadTable
from linernotes.sources.scratch import materialize, drop_materialized

DAMPING_FACTOR = 0.85
ITERATIONS_PER_PLAN = 10


class WeightedGraph:
    """A graph of ``(node, neighbour, weight)`` edges, given in both directions."""

    def __init__(self, edges: DataFrame):
        self._edges = materialize(edges)

    def degrees(self) -> DataFrame:
        """Return ``(node, degree)``, where the degree is the total weight of the node's edges."""
        return self._edges.groupBy("node").agg(F.sum("weight").alias("degree"))

    @contextmanager
    def neighbour_sums(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that computes weighted sums of neighbours' columns for each ``node``."""

        def sum_neighbours(values: DataFrame) -> DataFrame:
            messages = join_edges(values.withColumnRenamed("node", "neighbour"))
            value_columns = values.drop("node").columns
            return messages.groupBy("node").agg(
                *(
                    F.sum(col("weight") * col(name)).alias(name)
                    for name in value_columns
                )
            )

        with repeated_join(self._edges, ["neighbour"]) as join_edges:
            yield sum_neighbours


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every ``(node, neighbour, ...)`` edge and its reverse, in a single pass."""
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    attributes = edges.drop("node", "neighbour").columns
    return edges.select(
        inline(array(struct("node", "neighbour"), reverse_edge)), *attributes
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label`` from the ``(node, label)`` table."""
    relabelled = edges
    for endpoint in ("node", "neighbour"):
        endpoint_labels = labels.select(col("node").alias(endpoint), "label")
        joined = balanced_join(relabelled, endpoint_labels, [endpoint], keys_like=edges)
        relabelled = joined.withColumn(endpoint, col("label")).select(*edges.columns)
    return relabelled


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for non-isolated nodes, with one arbitrary label per component.

    Each iteration contracts every node into the neighbour with the lowest hash, using a new seed
    each time. This shrinks any graph by a constant factor, so even a long chain converges in a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis"). Alternate iterations use the lowest id instead, which immediately collapses a star
    centred on its lowest node.
    """

    def materialize_edges(df: DataFrame) -> DataFrame:
        return materialize(symmetrize_edges(df.filter("node <> neighbour")).distinct())

    remaining, mappings = materialize_edges(edges), []
    while not mappings or not remaining.isEmpty():
        mappings.append(
            materialize(_min_neighbour_labels(remaining, step=len(mappings)))
        )
        previous = remaining
        remaining = materialize_edges(relabel_edges(remaining, mappings[-1]))
        drop_materialized(previous)

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        merged = balanced_join(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = merged.select("node", coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    drop_materialized(remaining, *mappings)
    return labels


def _min_neighbour_labels(edges: DataFrame, step: int) -> DataFrame:
    # xxhash64 is a bijection on 64-bit integers, so no tiebreaker is needed.
    candidates = edges.select(
        "node", explode(array("node", "neighbour")).alias("candidate")
    )
    sort_key = xxhash64(lit(step), "candidate") if step % 2 else "candidate"
    return candidates.groupBy("node").agg(min_by("candidate", sort_key).alias("label"))


def pagerank(graph: WeightedGraph | NeighbourGraph, iterations: int) -> DataFrame:
    """Return ``(node, degree, score)`` after exactly ``iterations`` steps from uniform scores."""
    uniform_score = 1 / max(graph.degrees().count(), 1)
    scores = checkpoint = graph.degrees().withColumn("score", lit(uniform_score))
    # Summing a constant 1 alongside each contribution recomputes the degree without a join.
    message = [(col("score") / col("degree")).alias("share"), lit(1).alias("degree")]
    score = (
        (1 - DAMPING_FACTOR) * uniform_score + DAMPING_FACTOR * col("share")
    ).alias("score")
    with graph.neighbour_sums() as sum_neighbours:
        for remaining_iterations in reversed(range(iterations)):
            scores = sum_neighbours(scores.select("node", *message)).select(
                "node", "degree", score
            )
            if remaining_iterations % ITERATIONS_PER_PLAN == 0:
                previous, checkpoint = checkpoint, materialize(scores)
                drop_materialized(previous)
                scores = checkpoint
    return scores


def core_numbers(graph: NeighbourGraph) -> DataFrame:
    """Return ``(node, degree, core)``, with the largest k whose k-core contains each node.

    Estimates start at the node degrees. Each is lowered to the largest k for which k neighbours
    have an estimate of at least k, until convergence (Montresor, De Pellegrini and Miorandi,
    "Distributed k-core decomposition"). Each node keeps a histogram of its neighbours' estimates,
    with fewer than sqrt(4 m) distinct values for m edges. Only nodes whose estimate changed send
    messages, and only their neighbours are recomputed and rewritten.
    """
    empty_histogram = create_map().cast("map<long,long>")
    initial = {
        "core": col("degree"),
        "told": lit(0).cast("long"),
        "tally": empty_histogram,
    }
    estimates = MergeOnReadTable(graph.degrees().withColumns(initial), "node")
    adjustments = array(
        struct_of(estimate=col("core"), votes=lit(1)),
        struct_of(estimate=col("told"), votes=lit(-1)),
    )
    histogram = map_zip_with(
        "tally", "news", lambda _, count, delta: zeroifnull(count) + zeroifnull(delta)
    )
    updates = {
        "told": col("core"),
        "tally": map_filter(histogram, lambda _, count: count > 0),
    }
    core = _h_index(col("tally"))
    with graph.neighbour_sums(by=["estimate"]) as sum_neighbours:
        while not (
            changed := estimates.last_revision().filter("core <> told")
        ).isEmpty():
            messages = changed.select("node", inline(adjustments)).filter(
                "estimate > 0"
            )
            deltas = sum_neighbours(messages).groupBy("node")
            deltas = deltas.agg(
                map_from_entries(collect_list(struct("estimate", "votes")))
            )
            deltas = materialize(deltas.toDF("node", "news"))
            estimates.revise(
                deltas, lambda df: df.withColumns(updates).withColumn("core", core)
            )
            drop_materialized(deltas)
    return estimates.current().select("node", "degree", "core")


def _h_index(histogram: Column) -> Column:
    """Return the largest k for which the counts of all keys >= k sum to at least k."""

    def merge(acc: Column, entry: Column) -> Column:
        total = acc["votes"] + entry["value"]
        return struct_of(
            votes=total, best=greatest(acc["best"], least(total, entry["key"]))
        )

    zero = lit(0).cast("long")
    entries_desc = sort_array(map_entries(histogram), asc=False)
    return aggregate(entries_desc, struct_of(votes=zero, best=zero), merge)["best"]
