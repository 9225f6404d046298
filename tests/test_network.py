"""Tests comparing band network queries with reference graph algorithms."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from linernotes.operators import graphs
from linernotes.operators.membership import Membership, NeighbourGraph
from linernotes.queries import network
from linernotes.session import run_concurrently
from tests.support import brute_force
from tests.support.catalogue import write_tables
from tests.support.frames import assert_rows, get_formatted_plan, settings

CREDITS_SQL = "SELECT source_album_id, source_band_id FROM album_rows"


def build_partner_graph(credits):
    weighted = brute_force.build_cooccurrence_graph(
        brute_force.sets_by_key(credits).values()
    )
    return {band: dict.fromkeys(neighbours, 1) for band, neighbours in weighted.items()}


def expected_cores(graph):
    cores = brute_force.core_numbers(graph)
    return [(band, len(graph[band]), cores[band]) for band in graph]


def test_connected_components_match_brute_force(spark, catalogue):
    credits = catalogue.query(CREDITS_SQL)
    graph, expected = build_partner_graph(credits), {}
    for band in sorted({band for _, band in credits}):
        if band not in expected:
            members = brute_force.shortest_distances(graph, band)
            expected |= {member: (member, band, len(members)) for member in members}
    assert_rows(
        network.band_network_components(spark, catalogue.folder), expected.values()
    )


def test_pagerank_matches_brute_force(spark, catalogue):
    expected = brute_force.pagerank(
        build_partner_graph(catalogue.query(CREDITS_SQL)), 20
    )
    assert_rows(network.band_network_rank(spark, catalogue.folder), expected)


def test_shortest_paths_match_brute_force(spark, catalogue):
    graph = build_partner_graph(catalogue.query(CREDITS_SQL))
    hops = brute_force.shortest_distances(
        graph, min(graph, key=lambda band: (-len(graph[band]), band))
    )
    expected = [
        (
            band,
            n,
            min((node for node in graph[band] if hops[node] == n - 1), default=None),
        )
        for band, n in hops.items()
    ]
    assert_rows(network.band_network_hops(spark, catalogue.folder), expected)


def test_core_numbers_match_brute_force(spark, catalogue):
    expected = expected_cores(build_partner_graph(catalogue.query(CREDITS_SQL)))
    assert_rows(network.band_network_cores(spark, catalogue.folder), expected)


def test_overlapping_large_groups_count_each_neighbour_once(spark):
    rng = random.Random(3)
    sizes = [15, 12, 9, 6, *[2, 3] * 15]
    credits = [
        (n, band)
        for n, size in enumerate(sizes)
        for band in rng.sample(range(45), size)
    ]
    reference_graph = build_partner_graph(credits)
    members = spark.createDataFrame(credits * 2, "group long, member long")
    graph = NeighbourGraph(Membership(members), crowd_size=4)
    assert_rows(graphs.pagerank(graph, 3), brute_force.pagerank(reference_graph, 3))
    assert_rows(graphs.core_numbers(graph), expected_cores(reference_graph))


def test_large_group_sums_stay_exact_after_broadcast_budget_is_exhausted(spark):
    credits = [(0, band) for band in range(5)] + [(1, band) for band in range(3, 8)]
    credits += [(2, 0), (2, 7), (3, 7), (3, 8)]
    members = spark.createDataFrame(credits, "group long, member long").coalesce(1)
    graph = NeighbourGraph(Membership(members), crowd_size=4)
    values = spark.range(9, numPartitions=1).selectExpr("id AS node", "id AS total")
    low_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "1500"}
    with settings(spark, low_threshold_conf), graph.neighbour_sums() as neighbour_sums:
        *_, last_sums = (neighbour_sums(values) for _ in range(4))
        assert_rows(
            last_sums,
            [
                (band, sum(neighbours))
                for band, neighbours in build_partner_graph(credits).items()
            ],
        )
        assert "BroadcastExchange" not in get_formatted_plan(last_sums)


def test_core_numbers_with_state_too_large_to_rewrite(spark, no_broadcast):
    credits = [(0, band) for band in range(5)] + [(1, 4), (1, 5), (1, 6)]
    credits += [(edge, edge + offset) for edge in range(6, 10) for offset in (0, 1)]
    members = spark.createDataFrame(credits, "group long, member long")
    cores = graphs.core_numbers(NeighbourGraph(Membership(members)))
    assert_rows(cores, expected_cores(build_partner_graph(credits)))


def test_large_group_is_not_expanded_into_pairs(spark):
    members = spark.range(200_000).select(
        lit(1).alias("group"), col("id").alias("member")
    )
    degrees = NeighbourGraph(Membership(members)).degrees()
    assert_rows(degrees.groupBy("degree").count(), [(199_999, 200_000)])


@pytest.mark.parametrize("length", [0, 300])
def test_path_graph_is_one_component(spark, length):
    edges = spark.range(length).selectExpr("id AS node", "id + 1 AS neighbour")
    sizes = graphs.connected_components(edges).groupBy("label").count().select("count")
    assert_rows(sizes, [(length + 1,)] if length else [])


def test_long_path_truncates_lineage_and_cleans_up_scratch_tables(spark, tmp_path):
    def count_scratch_tables():
        return len([*Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scratch-*")])

    credits = [(edge + offset, edge) for edge in range(300) for offset in (0, 1)]
    rows = [(band, "B", album, "A", None, None, None, "u") for band, album in credits]
    data_dir = write_tables(tmp_path, {"album_rows": rows}).folder
    initial_count = count_scratch_tables()
    hops, cores = run_concurrently(
        spark,
        lambda: network.band_network_hops(spark, data_dir),
        lambda: network.band_network_cores(spark, data_dir),
    )
    assert_rows(
        hops, [(0, 1, 1), (1, 0, None), *((n, n - 1, n - 1) for n in range(2, 301))]
    )
    assert_rows(
        cores,
        expected_cores(build_partner_graph((album, band) for band, album in credits)),
    )
    assert (
        get_formatted_plan(hops).count("ReadSchema")
        == get_formatted_plan(cores).count("ReadSchema")
        == 1
    )
    assert count_scratch_tables() - initial_count < 70
