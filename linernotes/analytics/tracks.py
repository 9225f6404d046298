"""Track analytics: durations, titles and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    spark_partition_id,
    trim,
)

from linernotes.functions.fields import normalise_track_title, track_seconds
from linernotes.operators.rows import top_per_group
from linernotes.operators.similar_sets import similar_set_pairs


def with_duration_seconds(tracks: DataFrame) -> DataFrame:
    """Add each track's duration as ``seconds``, or null if its length is missing or malformed."""
    return tracks.withColumn("seconds", track_seconds(col("track_length")))


def with_normalised_title(tracks: DataFrame) -> DataFrame:
    """Drop tracks with a null or blank name and add a normalised ``title`` for matching."""
    name = col("track_name")
    return tracks.filter(trim(name) != "").withColumn(
        "title", normalise_track_title(name)
    )


def compute_album_runtimes(tracks: DataFrame) -> DataFrame:
    """Compute each release's runtime, deduplicating its tracks within and across bands."""
    album_tracks = tracks.select(
        "source_album_id", "track_number", "track_name", "track_length"
    )
    return (
        with_duration_seconds(album_tracks.distinct())
        .groupBy("source_album_id")
        .agg(
            count("*").alias("track_count"),
            count("seconds").alias("timed_tracks"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


def find_rerecorded_tracks(tracks: DataFrame) -> DataFrame:
    """Return titles that appear on multiple releases by one band, with min and max duration."""
    return (
        with_duration_seconds(with_normalised_title(tracks))
        .groupBy("source_band_id", "title")
        .agg(
            count_distinct("source_album_id").alias("releases"),
            F.min("source_album_id").alias("first_album_id"),
            F.min("seconds").alias("shortest_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
        .filter(col("releases") > 1)
    )


def find_longest_tracks(tracks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each band's ``top_n`` longest distinct tracks.

    Prunes to each band's top N within every input partition first, leaving few rows to deduplicate.
    """
    track_key = ["source_album_id", "track_number", "track_name"]
    sort_order = [desc("seconds"), *map(asc_nulls_last, track_key)]
    local_rank = dense_rank().over(
        Window.partitionBy("source_band_id", "origin").orderBy(*sort_order)
    )
    candidates = (
        with_duration_seconds(tracks)
        .withColumn("origin", spark_partition_id())
        .filter(col("seconds").isNotNull())
        .withColumn("local_rank", local_rank)
        .filter(col("local_rank") <= top_n)
        .select("source_band_id", *track_key, "seconds")
        .distinct()
    )
    ranked = top_per_group(candidates, ["source_band_id"], sort_order, top_n)
    return ranked.select("source_band_id", "rank", *track_key, "seconds")


def find_duplicate_releases(tracks: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find near-duplicate release pairs by Jaccard similarity of titles (at least four each)."""
    titles = (
        with_normalised_title(tracks)
        .select("source_album_id", "title")
        .toDF("owner", "element")
    )
    return similar_set_pairs(titles, threshold).toDF("album_a", "album_b", "jaccard")
