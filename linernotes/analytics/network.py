"""The band collaboration graph, in which two bands are partners if they share a release.

``albums`` is the albums extract, with one row per band and release. Only ``partners``, which
returns the pairs themselves, is quadratic in the number of bands per release.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc

from linernotes.operators import graphs
from linernotes.operators.joins import balanced_join
from linernotes.operators.membership import Membership, NeighbourGraph
from linernotes.operators.pairs import member_pairs
from linernotes.sources.scratch import materialize


def partners(albums: DataFrame) -> DataFrame:
    """Return all partner pairs with their shared release count and release Jaccard similarity."""
    edges = _album_band_edges(albums)
    shared_edges = Membership(edges).rows
    release_counts = edges.groupBy("member").agg(count_distinct("group"))
    pairs = member_pairs(shared_edges).groupBy("first", "second").count()
    for side in ("first", "second"):
        join_keys = shared_edges.select(col("member").alias(side))
        pairs = balanced_join(
            pairs,
            release_counts.toDF(side, f"{side}_output"),
            [side],
            keys_like=join_keys,
        )
    shared_count = col("count")
    return pairs.select(
        col("first").alias("band_a"),
        col("second").alias("band_b"),
        shared_count.alias("shared_releases"),
        (
            shared_count / (col("first_output") + col("second_output") - shared_count)
        ).alias("jaccard"),
    )


def components(albums: DataFrame) -> DataFrame:
    """Return the id (smallest band id) and size of each band's connected component."""
    labels = graphs.connected_components(
        Membership(_album_band_edges(albums)).spanning_edges()
    )
    bands = materialize(
        albums.select("source_band_id")
        .distinct()
        .join(labels.toDF("source_band_id", "label"), "source_band_id", "left")
        .withColumn("label", coalesce("label", "source_band_id"))
    )
    component_stats = bands.groupBy("label").agg(
        F.min("source_band_id").alias("component_id"),
        count("*").alias("component_size"),
    )
    return balanced_join(bands, component_stats, ["label"]).drop("label")


def rank(albums: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every band with at least one partner."""
    scores = graphs.pagerank(
        NeighbourGraph(Membership(_album_band_edges(albums))), iterations
    )
    return scores.toDF("source_band_id", "partners", "score")


def hops(albums: DataFrame) -> DataFrame:
    """Compute shortest paths from the highest-degree band to every reachable band."""
    membership = Membership(_album_band_edges(albums))
    hub = NeighbourGraph(membership).degrees().orderBy(desc("degree"), "node").limit(1)
    return membership.shortest_paths(hub).toDF("source_band_id", "hops", "via_band_id")


def compute_core_numbers(albums: DataFrame) -> DataFrame:
    """For every band with a partner, compute the largest k for which it belongs to a k-core."""
    core_numbers = graphs.core_numbers(
        NeighbourGraph(Membership(_album_band_edges(albums)))
    )
    return core_numbers.select(
        col("node").alias("source_band_id"),
        col("degree").alias("partners"),
        col("core").cast("int").alias("core_number"),
    )


def _album_band_edges(albums: DataFrame) -> DataFrame:
    return albums.select("source_album_id", "source_band_id").toDF("group", "member")
