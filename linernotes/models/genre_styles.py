"""Genre co-occurrence models that cluster bands into broad styles and suggest missing tags."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    sequence,
    size,
)

from linernotes.analytics.genres import GenreSets, genres_by_band
from linernotes.models import UNTIL_CONVERGED
from linernotes.models.features import fit_count_vectoriser
from linernotes.models.holdout import is_held_out
from linernotes.operators.joins import balanced_join, disable_broadcast
from linernotes.operators.numbering import distinct_with_id, add_sequential_ids
from linernotes.operators.rows import spread, top_per_group, union_all
from linernotes.sources.scratch import materialize

# Pseudocount added to each genre's band count to downweight pairs seen in only one or two bands.
SMOOTHING_BANDS = 10


def cluster_bands(
    tags: DataFrame, num_clusters: int = 8, max_genres: int = 2**18
) -> DataFrame:
    """Return ``(band_id, tag_count, cluster)`` using k-means on L2-normalised genre vectors.

    The model is fitted to convergence on the distinct genre sets, weighted by band count. Centroids
    have one dimension per genre. Raises ``ValueError`` if there are more than ``max_genres``.
    """
    bands = materialize(genres_by_band(tags))
    genre_sets = GenreSets(bands)
    tag_count = size("genres").cast("long").alias("tag_count")
    if not genre_sets.band_total:
        return bands.select("band_id", tag_count, lit(0).alias("cluster"))

    vectoriser = fit_count_vectoriser(genre_sets.sets, "genres", "held", max_genres)

    def vectorise(df: DataFrame) -> DataFrame:
        return Normalizer(inputCol="held", outputCol="features").transform(
            vectoriser.transform(df)
        )

    model = KMeans(
        k=num_clusters,
        weightCol="bands",
        predictionCol="cluster",
        maxIter=UNTIL_CONVERGED,
        seed=1,
    ).fit(vectorise(genre_sets.sets))
    return model.transform(vectorise(bands)).select("band_id", tag_count, "cluster")


def mask_holdout_genres(bands: DataFrame) -> DataFrame:
    """Remove the last entry of ``genres`` for each held-out band that has more than one.

    Suggestions made from the result can be evaluated by how often they recover the masked genre.
    """
    num_genres = size("genres")
    num_masked = (is_held_out("band_id") & (num_genres > 1)).cast("int")
    return bands.withColumn("genres", F.slice("genres", 1, num_genres - num_masked))


def suggest_genres(bands: DataFrame, count: int = 5) -> DataFrame:
    """Suggest additional genres for ``(band_id, genres)`` rows, as ``(band_id, rank, genre_name)``.

    A genre's score is its highest conditional probability given any one of the band's genres.
    Popularity breaks ties and pads short lists. A band with n genres therefore needs only the top
    n + ``count`` co-occurring genres of each, so the ranking is exact without scoring every genre.
    """
    bands = materialize(bands)
    genre_sets = GenreSets(bands)
    indexed_sets = materialize(
        distinct_with_id(genre_sets.sets.select("genres"), "set")
    )
    scored = (
        _candidate_genres(
            indexed_sets.withColumn("depth", size("genres") + count), genre_sets
        )
        .groupBy("set", "genre_name")
        .agg(*(F.max(name).alias(name) for name in ("score", "place", "held")))
        .filter(col("held").isNull())
    )
    top_genres = top_per_group(
        scored, ["set"], [desc_nulls_last("score"), "place"], count
    )
    suggestions = balanced_join(bands, top_genres.join(indexed_sets, "set"), ["genres"])
    return suggestions.select("band_id", "rank", "genre_name")


def _candidate_genres(indexed_sets: DataFrame, genre_sets: GenreSets) -> DataFrame:
    """Return each set's existing genres (flagged ``held``), plus co-occurring and popular ones."""
    popularity = add_sequential_ids(
        genre_sets.genre_sizes(), "place", [desc("bands"), "node"], 1
    )
    popular = popularity.selectExpr("place AS rank", "node AS genre_name", "place")
    existing = spread(
        indexed_sets.select("set", "depth", explode("genres").alias("node")),
        "set",
        "node",
    )
    ranks = explode(sequence(lit(1), "depth")).alias("rank")
    set_ranks = disable_broadcast(indexed_sets.select("set", ranks))
    genre_ranks = disable_broadcast(existing.select("set", "node", ranks))
    return union_all(
        [
            existing.select(
                "set", col("node").alias("genre_name"), lit(True).alias("held")
            ),
            balanced_join(
                genre_ranks,
                _cooccurring_genres(genre_sets, popularity),
                ["node", "rank"],
            ),
            balanced_join(set_ranks, popular, ["rank"]),
        ]
    )


def _cooccurring_genres(genre_sets: GenreSets, popularity: DataFrame) -> DataFrame:
    """Return ``(node, rank, genre_name, place, score)``, ranked per genre by co-occurrence."""
    edges = genre_sets.edges().withColumnRenamed("neighbour", "genre_name")
    rank_window = Window.partitionBy("node").orderBy(desc("weight"), "place")
    return materialize(
        edges.join(
            popularity.select(col("node").alias("genre_name"), "place"), "genre_name"
        )
        .join(popularity.select("node", "bands"), "node")
        .select(
            "node",
            row_number().over(rank_window).alias("rank"),
            "genre_name",
            "place",
            (col("weight") / (col("bands") + SMOOTHING_BANDS)).alias("score"),
        )
    )
