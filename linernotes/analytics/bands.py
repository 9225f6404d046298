"""Band similarity by name and genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from linernotes.analytics.genres import genres_by_band
from linernotes.functions.text import fold_name
from linernotes.operators.joins import balanced_join
from linernotes.operators.nearest_sets import find_nearest_neighbours
from linernotes.sources.scratch import materialize


def find_bands_with_shared_names(bands: DataFrame) -> DataFrame:
    """Return bands that share a name with a different band, ignoring case and accents.

    Aggregates by name and joins the result back to avoid a pairwise self-join.
    """
    normalised_bands = materialize(
        bands.select(
            "band_id",
            "band_name",
            "source_band_id",
            "country_id",
            fold_name(col("band_name")).alias("folded"),
        )
    )
    shared_names = (
        normalised_bands.groupBy("folded")
        .agg(
            F.min("band_id").alias("group_id"),
            count_distinct("source_band_id").alias("group_bands"),
        )
        .filter(col("group_bands") > 1)
    )
    same_country_names = (
        normalised_bands.groupBy("folded", "country_id")
        .agg((F.min("source_band_id") < F.max("source_band_id")).alias("same_country"))
        .filter("same_country")
    )
    matched = balanced_join(normalised_bands, shared_names, ["folded"])
    return (
        balanced_join(
            matched,
            same_country_names,
            ["folded", "country_id"],
            "left",
            keys_like=normalised_bands,
        )
        .fillna({"same_country": False})
        .select("band_id", "band_name", "group_id", "group_bands", "same_country")
    )


def find_similar_bands(
    tags: DataFrame, top_n: int = 5, exact: bool = False
) -> DataFrame:
    """Return each band's ``top_n`` nearest neighbours by Jaccard similarity of genre sets."""
    neighbours = find_nearest_neighbours(
        genres_by_band(tags).toDF("owner", "elements"), top_n, exact
    )
    return neighbours.toDF("band_id", "rank", "similar_band_id", "jaccard")
