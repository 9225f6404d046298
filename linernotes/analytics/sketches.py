"""Approximate aggregations over the full tracks table that shuffle sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from linernotes.analytics.genres import genres_by_band
from linernotes.analytics.tracks import with_normalised_title, with_duration_seconds
from linernotes.functions.fields import normalise_track_title
from linernotes.operators.joins import balanced_join
from linernotes.schemas import BAND_KEY
from linernotes.sources.scratch import materialize_and_aggregate

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
SKETCH_GROUPS = 1024


def estimate_titles_by_genre(
    tracks: DataFrame, bands: DataFrame, tags: DataFrame
) -> DataFrame:
    """Estimate distinct title and release counts per genre with HyperLogLog.

    Builds sketches per band, then joins and explodes the sketches by genre instead of the tracks.
    """
    measures = {
        "approx_titles": normalise_track_title(col("track_name")),
        "approx_releases": col("source_album_id"),
    }
    sketches = (
        hll_sketch_agg(measures[name], HLL_PRECISION).alias(name) for name in measures
    )
    return (
        tracks.groupBy(*BAND_KEY)
        .agg(*sketches)
        .join(bands.join(genres_by_band(tags), "band_id"), BAND_KEY)
        .withColumn("genre_name", explode("genres"))
        .groupBy("genre_name")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in measures)
        )
    )


def estimate_length_quantiles(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of track length, in seconds, per release type."""
    album_types = albums.select("source_album_id", "album_type").dropna().distinct()
    durations = with_duration_seconds(tracks).select("source_album_id", "seconds")
    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        balanced_join(durations, album_types, ["source_album_id"], keys_like=tracks)
        .groupBy("album_type")
        .agg(
            count("seconds").alias("track_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(col("track_count") > 0)
    )


def find_frequent_titles(tracks: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Find titles with a support of at least ``1 / support_divisor`` using frequent-items sketches.

    Computes the approximate top-k titles for each group of input partitions and sums the counts.
    The error is under 25% of the threshold, so filtering at 75% of it includes every title that
    meets the threshold and none below half of it.
    """
    top_k = lit(8 * support_divisor)
    max_items_tracked = lit(16 * support_divisor)
    top_titles = call_function("approx_top_k", col("title"), top_k, max_items_tracked)
    partial_counts, total_tracks = materialize_and_aggregate(
        with_normalised_title(tracks)
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(top_titles.alias("commonest"), count("*").alias("tracks")),
        F.sum("tracks"),
    )
    return (
        partial_counts.select(inline("commonest").alias("title", "tracks"))
        .groupBy("title")
        .agg(F.sum("tracks").alias("approx_count"))
        .filter(col("approx_count") >= 0.75 * (total_tracks or 0) / support_divisor)
    )
