"""Maintain tracks, the largest table: clustering for lookups, a wide fact table, and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    lit,
    spark_partition_id,
    when,
)

from linernotes.functions.fields import decade, track_seconds
from linernotes.operators.joins import balanced_join, many_to_many_join
from linernotes.operators.rows import first_per_group
from linernotes.plans.lookups import with_country_name
from linernotes.schemas import BAND_KEY, RELEASE_KEY, TRACK_ROWS
from linernotes.sources.scratch import materialize
from linernotes.sources.store import TableStore, replace_table

_TRACK_COLUMNS = ["track_number", "track_name", "track_length"]


def clustered_store(spark: SparkSession, root: str) -> TableStore:
    """Return the store at ``root`` for the clustered copy of the tracks."""
    return TableStore(spark, root, {"tracks": TRACK_ROWS})


def write_clustered_tracks(tracks: DataFrame, root: str) -> DataFrame:
    """Write the tracks clustered by band and album, and return the written table.

    Each file and row group covers a narrow id range, so filters on band, or on band and album, can
    skip the rest using Parquet statistics. The input partition id is the last range key, which
    allows a single very large release to be split across files.
    """
    clustered = (
        tracks.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*RELEASE_KEY, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*RELEASE_KEY, "track_number")
    )
    return replace_table(clustered, root, "tracks")


def find_tracks(
    spark: SparkSession,
    root: str,
    source_band_id: int,
    source_album_id: int | None = None,
) -> DataFrame:
    """Read the tracks of a band, or of one of its albums, from the clustered table at ``root``."""
    tracks = clustered_store(spark, root).current().read("tracks")
    predicate = col("source_band_id") == source_band_id
    if source_album_id is not None:
        predicate &= col("source_album_id") == source_album_id
    return tracks.filter(predicate)


def track_list_sizes(tracks: DataFrame) -> DataFrame:
    """Return the track count and the min and max track number per band and album."""
    return tracks.groupBy(*RELEASE_KEY).agg(
        count("*").alias("track_count"),
        F.min("track_number").alias("first_number"),
        F.max("track_number").alias("last_number"),
    )


def track_facts(
    tracks: DataFrame, bands: DataFrame, countries: DataFrame, albums: DataFrame
) -> DataFrame:
    """Enrich each track with its duration in seconds and its band, country and album attributes."""
    album_key = ["source_band_id", "album_url"]
    band_lookup = with_country_name(
        bands.select(*BAND_KEY, "band_id", "country_id"), countries
    )
    album_lookup = first_per_group(albums, album_key, ["album_id"]).select(
        *album_key, "album_type", "year"
    )
    # Join albums first so that the long URL column is shuffled only once.
    with_albums = balanced_join(tracks, album_lookup, album_key, "left")
    return balanced_join(
        with_albums, band_lookup, BAND_KEY, "left", keys_like=tracks
    ).select(
        *RELEASE_KEY,
        "track_number",
        "track_name",
        "band_id",
        "country_name",
        "album_type",
        "year",
        decade(col("year")).alias("decade"),
        track_seconds(col("track_length")).alias("seconds"),
    )


def write_track_facts(facts: DataFrame, root: str) -> DataFrame:
    """Write the facts partitioned by decade, and return the written table.

    Each task writes its own rows for each decade; repartitioning by decade would concentrate all
    the work in a few tasks.
    """
    return replace_table(facts, root, "track_facts", partition_by="decade")


def backfill_tracks(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the tracks a band is missing because a shared release was saved under another band.

    Tracks are copied from the band with the lowest id that has them, given as ``donor_band_id``.
    """
    release_coverage = materialize(
        tracks.select(*RELEASE_KEY, lit(True).alias("saved"))
        .union(albums.select(*RELEASE_KEY, lit(False)))
        .groupBy(*RELEASE_KEY)
        .agg(bool_or("saved").alias("saved"))
    )
    has_tracks = col("saved")
    donor_keys = materialize(
        release_coverage.groupBy("source_album_id")
        .agg(
            F.min(when(has_tracks, col("source_band_id"))).alias("source_band_id"),
            bool_and(has_tracks).alias("complete"),
        )
        .filter(~col("complete"))
        .select(*RELEASE_KEY)
    )
    donor_tracks = materialize(
        balanced_join(
            tracks.select(*RELEASE_KEY, *_TRACK_COLUMNS), donor_keys, RELEASE_KEY
        )
        .distinct()
        .withColumnRenamed("source_band_id", "donor_band_id")
    )
    missing_keys = release_coverage.filter(~has_tracks).select(*RELEASE_KEY)
    return many_to_many_join(donor_tracks, missing_keys, ["source_album_id"]).select(
        *RELEASE_KEY, "donor_band_id", *_TRACK_COLUMNS
    )
