"""Genre analytics: band profiles, country distributions and genre co-occurrence.

``tags`` is the bridge table ``(band_id, genre_name, phase_name)``. Per-band arrays hold distinct
names only, so their size is bounded by the vocabulary regardless of a band's row count.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    length,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from linernotes.functions.genres import PHASES
from linernotes.operators.communities import find_communities
from linernotes.operators.graphs import WeightedGraph, symmetrize_edges, pagerank
from linernotes.operators.joins import balanced_join
from linernotes.operators.pairs import count_item_pairs
from linernotes.operators.rows import first_per_group, top_per_group
from linernotes.operators.spelling import join_near_spellings
from linernotes.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
)


def genres_by_band(tags: DataFrame) -> DataFrame:
    """Return ``(band_id, genres)`` with each band's sorted, distinct genres across all phases."""
    return tags.groupBy("band_id").agg(
        sort_array(collect_set("genre_name")).alias("genres")
    )


class GenreSets:
    """Distinct ``genres`` arrays, materialized with the number of ``bands`` for each.

    Most bands share their genre set with many others, so this is a compact aggregate of the tags.
    """

    def __init__(self, band_genres: DataFrame):
        set_counts = band_genres.groupBy("genres").agg(count("*").alias("bands"))
        self.sets, total_bands = materialize_and_aggregate(set_counts, F.sum("bands"))
        self.band_total = total_bands or 0

    def genre_sizes(self) -> DataFrame:
        """Return the band count per genre as ``(node, bands)``."""
        exploded = self.sets.select(explode("genres").alias("node"), "bands")
        return exploded.groupBy("node").agg(F.sum("bands").alias("bands"))

    def edges(self) -> DataFrame:
        """Return symmetric ``(node, neighbour, weight)`` edges weighted by shared band count."""
        pairs = count_item_pairs(self.sets, "genres", copies="bands")
        return symmetrize_edges(pairs.toDF("node", "neighbour", "weight"))


def build_phase_profiles(tags: DataFrame) -> DataFrame:
    """For each band and phase, list the core genres followed by the phase-specific genres."""
    phase = col("phase_name")
    core_genres = _collect_genres_where(phase.isNull())
    return tags.groupBy("band_id").agg(
        *(
            concat(core_genres, _collect_genres_where(phase == name)).alias(
                f"{name}_phase"
            )
            for name in PHASES
        )
    )


def count_genre_transitions(tags: DataFrame) -> DataFrame:
    """Count bands that dropped one genre and added another between their early and later phases."""
    phase = col("phase_name")
    phase_genres = (
        tags.filter(phase.isNull() | phase.isin("early", "later"))
        .groupBy("band_id")
        .agg(
            _collect_genres_where(~phase.eqNullSafe("later")).alias("early"),
            _collect_genres_where(~phase.eqNullSafe("early")).alias("later"),
        )
    )
    transitions = (
        phase_genres.select(
            array_except("later", "early").alias("gained"),
            explode(array_except("early", "later")).alias("from_genre"),
        )
        .groupBy("from_genre", "gained")
        .count()
        .withColumn("to_genre", explode("gained"))
        .groupBy("from_genre", "to_genre")
        .agg(F.sum("count").alias("band_count"))
    )
    outgoing_total = F.sum("band_count").over(Window.partitionBy("from_genre"))
    return transitions.withColumn("share", col("band_count") / outgoing_total)


def find_related_genres(tags: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each genre's ``top_n`` co-occurring genres, with Jaccard similarity and lift."""
    genre_sets = GenreSets(genres_by_band(tags))
    genre_counts = genre_sets.genre_sizes()
    shared = col("weight")
    node_bands = col("bands")
    other_bands = col("other_bands")
    return (
        top_per_group(genre_sets.edges(), ["node"], [shared.desc(), "neighbour"], top_n)
        .join(genre_counts, "node")
        .join(genre_counts.toDF("neighbour", "other_bands"), "neighbour")
        .select(
            col("node").alias("genre_name"),
            col("neighbour").alias("related_genre"),
            "rank",
            shared.alias("shared_bands"),
            (shared / (node_bands + other_bands - shared)).alias("jaccard"),
            (
                shared
                * float(genre_sets.band_total)
                / (node_bands.cast("double") * other_bands)
            ).alias("lift"),
        )
    )


def find_overrepresented_genres(
    countries: DataFrame,
    bands: DataFrame,
    tags: DataFrame,
    top_n: int = 3,
    min_bands: int = 3,
) -> DataFrame:
    """Return each country's ``top_n`` genres by lift over the global distribution."""
    # Also count every band under a null genre, so the same aggregation produces the totals.
    counts = (
        genres_by_band(tags)
        .join(bands, "band_id")
        .select("country_id", explode(array_append("genres", None)).alias("genre_name"))
        .groupBy("country_id", "genre_name")
        .agg(count("*").alias("band_count"))
        .join(countries, "country_id")
        .withColumn(
            "world_count", F.sum("band_count").over(Window.partitionBy("genre_name"))
        )
    )
    local_count = col("band_count")
    world_count = col("world_count")
    by_country = Window.partitionBy("country_name")
    lift = (local_count / F.max(local_count).over(by_country)) / (
        world_count / F.max(world_count).over(by_country)
    )
    eligible = counts.withColumn("lift", lift).filter(
        col("genre_name").isNotNull() & (local_count >= min_bands)
    )
    # 26 decimal places distinguish any two different count ratios, which a double cannot.
    exact_share = local_count.cast("decimal(12,0)") / world_count.cast("decimal(25,0)")
    top_genres = top_per_group(
        eligible, ["country_name"], [exact_share.desc(), "genre_name"], top_n
    )
    return top_genres.select("country_name", "genre_name", "rank", "band_count", "lift")


def find_frequent_genre_sets(
    tags: DataFrame, min_bands: int = 3, support_divisor: int = 500
) -> DataFrame:
    """Mine frequent itemsets of two or more genres with FP-growth.

    An itemset needs at least ``min_bands`` bands and a support of at least ``1 / support_divisor``.
    """
    baskets, total_bands = materialize_and_count(genres_by_band(tags).select("genres"))
    min_count = max(min_bands, -(-total_bands // support_divisor))
    # FP-growth uses ceil(support * total_bands); subtracting 0.5 makes that exactly min_count.
    min_support = (min_count - 0.5) / max(total_bands, min_count)
    itemsets = (
        FPGrowth(itemsCol="genres", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("genres"),
        size("items").alias("set_size"),
        col("freq").alias("band_count"),
        (col("freq") / total_bands).alias("support"),
    )


def find_likely_misspellings(
    tags: DataFrame,
    min_length: int = 5,
    max_distance: int = 2,
    min_band_ratio: int = 10,
) -> DataFrame:
    """Return tags that fuzzy-match a tag with at least ``min_band_ratio`` times as many bands."""
    genre_counts = materialize(
        tags.groupBy("genre_name").agg(count_distinct("band_id").alias("band_count"))
    )
    candidates = genre_counts.filter(length("genre_name") >= min_length)
    suggestions = genre_counts.filter(col("band_count") >= min_band_ratio).toDF(
        "suggestion", "suggestion_bands"
    )
    matches = join_near_spellings(
        candidates, "genre_name", suggestions, "suggestion", max_distance
    ).filter(
        (col("distance") > 0)
        & (col("suggestion_bands") >= min_band_ratio * col("band_count"))
    )
    sort_order = ["distance", desc("suggestion_bands"), "suggestion"]
    return first_per_group(matches, ["genre_name"], sort_order)


def compute_genre_pagerank(tags: DataFrame, iterations: int = 30) -> DataFrame:
    """Compute PageRank on the genre co-occurrence graph, weighted by shared band count."""
    graph = WeightedGraph(GenreSets(genres_by_band(tags)).edges())
    return pagerank(graph, iterations).toDF("genre_name", "strength", "score")


def cluster_genre_families(tags: DataFrame) -> DataFrame:
    """Cluster all genres into families by community detection on the co-occurrence graph.

    A ``family`` is named after its most common genre. ``affinity`` is the fraction of a genre's
    edge weight that falls within its family. A genre that never co-occurs with another forms a
    singleton family with null affinity.
    """
    genre_sets = GenreSets(genres_by_band(tags))
    edges = materialize(genre_sets.edges())
    members = materialize(
        genre_sets.genre_sizes()
        .join(find_communities(edges), "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    families = members.groupBy("label").agg(
        min_by("node", struct(-col("bands"), "node")).alias("family"),
        count("*").alias("family_size"),
    )
    labels = members.select("node", "label")
    internal_weight = when(col("label") == col("other_label"), col("weight")).otherwise(
        0
    )
    affinities = (
        balanced_join(edges, labels.toDF("neighbour", "other_label"), ["neighbour"])
        .join(labels, "node")
        .groupBy("node")
        .agg((F.sum(internal_weight) / F.sum("weight")).alias("affinity"))
    )
    return (
        balanced_join(members, families, ["label"])
        .join(affinities, "node", "left")
        .withColumnsRenamed({"node": "genre_name", "bands": "band_count"})
        .select("genre_name", "family", "family_size", "band_count", "affinity")
    )


def _collect_genres_where(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("genre_name"))))
