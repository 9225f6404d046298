"""Co-membership graphs, in which two members are neighbours if they share a group.

A group of n members implies n² edges, so large groups must never be expanded into an edge list.
Shortest paths and connected components operate directly on the membership rows. Metrics that count
each distinct neighbour once use ``NeighbourGraph``.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    when,
    xxhash64,
)

from linernotes.functions.expressions import struct_of
from linernotes.operators.joins import balanced_join, repeated_join
from linernotes.operators.pairs import member_pairs
from linernotes.operators.rows import union_all
from linernotes.sources.scratch import (
    materialize,
    materialize_and_aggregate,
    drop_materialized,
    union_materialized,
)

LARGE_GROUP_THRESHOLD = 64
HOPS_PER_PLAN = 5


class Membership:
    """The distinct ``(group, member)`` rows of all groups with at least two members.

    The materialized ``rows`` also include each group's ``size`` and its lowest member id, as
    ``leader``.
    """

    def __init__(self, members: DataFrame):
        distinct_members = members.select("group", "member").distinct()
        group_stats = (
            distinct_members.groupBy("group")
            .agg(count("*").alias("size"), F.min("member").alias("leader"))
            .filter(col("size") > 1)
        )
        rows = balanced_join(
            distinct_members, group_stats, ["group"], keys_like=members
        )
        self.rows, max_size = materialize_and_aggregate(rows, F.max("size"))
        self.largest_group = max_size or 0

    def spanning_edges(self) -> DataFrame:
        """Return sparse member-to-leader ``(node, neighbour)`` edges that preserve connectivity."""
        return self.rows.select(
            col("member").alias("node"), col("leader").alias("neighbour")
        )

    def shortest_paths(self, sources: DataFrame) -> DataFrame:
        """Return ``(node, hops, via)`` for every node reachable from a source ``node``.

        ``via`` is the lowest-id predecessor on a shortest path. The breadth-first search alternates
        between members and groups. It shuffles only recently visited vertices, and materializes
        them every ``HOPS_PER_PLAN`` hops.
        """
        member = struct_of(is_group=lit(False), id=col("member"))
        group = struct_of(is_group=lit(True), id=col("group"))
        # Zero-length self-loops carry vertices forward, so no plan references its state twice.
        arcs = [
            (member, group, 1),
            (group, member, 1),
            (member, member, 0),
            (group, group, 0),
        ]
        arcs = (
            struct_of(vertex=src, next=dst, length=lit(length))
            for src, dst, length in arcs
        )
        edges = materialize(self.rows.select(inline(array(*arcs))).distinct())
        visited = sources.withColumnRenamed("node", "member").select(
            member.alias("vertex"),
            lit(0).alias("depth"),
            lit(None).cast("long").alias("via"),
            lit(True).alias("new"),
        )
        checkpoints = [materialize(visited.withColumn("known", lit(-1)))]
        with repeated_join(edges, ["vertex"]) as join_edges:
            while not checkpoints[-1].filter("new").isEmpty():
                explored_depth = 2 * HOPS_PER_PLAN * (len(checkpoints) - 1)
                visited = checkpoints[-1].filter(col("depth") >= explored_depth - 1)
                for _ in range(2 * HOPS_PER_PLAN):
                    visited = _expand_frontier(join_edges(visited))
                checkpoints.append(
                    materialize(visited.withColumn("known", lit(explored_depth)))
                )
        drop_materialized(edges)
        return (
            union_materialized(checkpoints)
            .filter(~col("vertex.is_group") & (col("depth") > col("known")))
            .select("vertex.id", (col("depth") / 2).cast("int"), "via")
            .toDF("node", "hops", "via")
        )


class NeighbourGraph:
    """Exact sums over each node's distinct neighbours, without expanding large groups into pairs.

    Groups of up to ``crowd_size`` members are expanded into edges. For larger groups, nodes with
    identical large-group memberships form a cohort, and values propagate from each node to its
    cohort, then to overlapping cohorts, then to their nodes. Edges between nodes that already share
    a large group are excluded to avoid double counting.
    """

    def __init__(self, membership: Membership, crowd_size: int = LARGE_GROUP_THRESHOLD):
        is_large = col("size") > crowd_size
        self._edges = materialize(
            _edges_within_groups(membership.rows.filter(~is_large))
        )
        self._crowds = None
        if membership.largest_group > crowd_size:
            self._crowds = _LargeGroups(membership.rows.filter(is_large))
            self._edges = materialize(self._crowds.between_strangers(self._edges))

    def degrees(self) -> DataFrame:
        """Return ``(node, degree)``, where the degree is the number of distinct neighbours."""
        unit_degree = lit(1).alias("degree")
        terms = [self._edges.select("node", unit_degree)]
        if self._crowds:
            joins = [
                partial(balanced_join, rows, on=on) for rows, on in self._crowds.route()
            ]
            terms += _large_group_sum_terms(
                self._crowds.nodes.select("node", unit_degree), joins, by=()
            )
        return _sum_by(union_all(terms), "node")

    @contextmanager
    def neighbour_sums(
        self, by: Sequence[str] = ()
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that computes sums of neighbours' columns for each ``node``.

        Columns in ``by`` are used as grouping keys instead of being summed. Materialize the results
        before the context exits.
        """
        materialized_inputs = []

        def sum_neighbours(values: DataFrame) -> DataFrame:
            terms = []
            if self._crowds:
                values = materialize(values)
                materialized_inputs.append(values)
                terms = _large_group_sum_terms(values, joins, by)
            messages = join_edges(values.withColumnRenamed("node", "neighbour")).drop(
                "neighbour"
            )
            return _sum_by(union_all([messages, *terms]), "node", *by)

        join_specs = [
            (self._edges, ["neighbour"]),
            *(self._crowds.route() if self._crowds else []),
        ]
        with ExitStack() as stack:
            join_edges, *joins = (
                stack.enter_context(repeated_join(*spec)) for spec in join_specs
            )
            yield sum_neighbours
        drop_materialized(*materialized_inputs)


class _LargeGroups:
    """The node-to-cohort mapping for large groups, and the cohort pairs that share such a group."""

    def __init__(self, rows: DataFrame):
        rows = rows.select("group", col("member").alias("node"))
        self._cohorts = materialize(
            rows.groupBy("node").agg(_fingerprint("group").alias("cohort"))
        )
        self.nodes = self._cohorts.select("node")
        joined = balanced_join(rows, self._cohorts, ["node"])
        group_cohorts = materialize(
            joined.select("group", col("cohort").alias("member")).distinct()
        )
        pairs = member_pairs(group_cohorts)
        overlaps = (
            pairs.select("first", "second")
            .union(pairs.select("second", "first"))
            .union(group_cohorts.select("member", "member"))
        )
        self._overlaps = materialize(overlaps.toDF("cohort", "other").distinct())

    def route(self) -> list[tuple[DataFrame, list[str]]]:
        """Return the tables and join keys for node -> cohort -> overlapping cohorts -> nodes."""
        return [
            (self._cohorts, ["node"]),
            (self._overlaps, ["other"]),
            (self._cohorts, ["cohort"]),
        ]

    def between_strangers(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose endpoints do not share a large group."""
        with_cohort = balanced_join(edges, self._cohorts, ["node"], "left")
        lookup = self._cohorts.toDF("neighbour", "other")
        joined = materialize(
            balanced_join(with_cohort, lookup, ["neighbour"], "left", keys_like=edges)
        )
        non_overlapping = balanced_join(
            joined, self._overlaps, ["cohort", "other"], "left_anti"
        )
        return non_overlapping.select("node", "neighbour")


def _large_group_sum_terms(
    values: DataFrame,
    joins: Sequence[Callable[[DataFrame], DataFrame]],
    by: Sequence[str],
) -> list[DataFrame]:
    """Return two terms per node: the sum over nodes in its large groups, and its own value negated.

    ``joins`` contains one join function for each table in ``_LargeGroups.route``.
    """
    join_cohorts, join_overlaps, join_nodes = joins
    joined = join_cohorts(values)
    cohort_sums = _sum_by(
        joined.drop("node").withColumnRenamed("cohort", "other"), "other", *by
    )
    totals = join_nodes(
        _sum_by(join_overlaps(cohort_sums).drop("other"), "cohort", *by)
    )
    negated = joined.withColumns(
        {name: -col(name) for name in values.drop("node", *by).columns}
    )
    return [totals.drop("cohort"), negated.drop("cohort")]


def _expand_frontier(edges: DataFrame) -> DataFrame:
    """Follow the edges from the ``new`` vertices and keep the shortest path to each vertex."""
    advances = col("length") > 0
    via = when(advances & ~col("vertex.is_group"), col("vertex.id")).otherwise(
        col("via")
    )
    candidate = struct_of(depth=col("depth") + col("length"), via=via, new=advances)
    return (
        edges.filter(col("new") | ~advances)
        .groupBy(col("next").alias("vertex"))
        .agg(F.min(candidate).alias("arrival"))
        .select("vertex", "arrival.*")
    )


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


def _edges_within_groups(rows: DataFrame) -> DataFrame:
    """Expand groups into distinct edges in both directions. Only use this for small groups."""
    return (
        rows.groupBy("group")
        .agg(collect_list("member").alias("members"))
        .select("members", explode("members").alias("node"))
        .select("node", explode("members").alias("neighbour"))
        .filter(col("node") != col("neighbour"))
        .distinct()
    )


def _fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit hash without collecting them."""
    hashes = (bit_xor(xxhash64(lit(seed), column)) for seed in (1, 2))
    return concat_ws(":", *map(F.hex, hashes))
