"""Release and track analytics: histories, rankings, runtimes and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.analytics import releases, sketches, tracks
from linernotes.sources.tables import read_table, read_tables

_TAGGED_ALBUMS = ("wh_albums", "wh_bands", "wh_band_genres")


def band_discography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each band's releases, active years and reviews."""
    return releases.summarise_discographies(
        *read_tables(spark, data_dir, "wh_bands", "wh_albums")
    )


def top_rated_albums_by_genre(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top-rated releases in each genre."""
    return releases.top_rated_by_genre(
        *read_tables(spark, data_dir, *_TAGGED_ALBUMS), count
    )


def genre_release_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly release trends for each genre."""
    return releases.compute_genre_trends(*read_tables(spark, data_dir, *_TAGGED_ALBUMS))


def band_active_periods(
    spark: SparkSession, data_dir: str, max_gap: int = 5
) -> DataFrame:
    """Find each band's active periods and the gaps between them."""
    return releases.find_active_periods(
        read_table(spark, data_dir, "wh_albums"), max_gap
    )


def release_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases and bands by country, release type and decade, with all subtotals."""
    tables = read_tables(spark, data_dir, "wh_albums", "wh_bands", "wh_countries")
    return releases.build_release_cube(*tables)


def album_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total runtime and longest track of each release."""
    return tracks.compute_album_runtimes(read_table(spark, data_dir, "track_rows"))


def rerecorded_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that appear on multiple releases by the same band."""
    return tracks.find_rerecorded_tracks(read_table(spark, data_dir, "track_rows"))


def longest_tracks_per_band(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each band's longest tracks."""
    return tracks.find_longest_tracks(read_table(spark, data_dir, "track_rows"), count)


def approx_duplicate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find release pairs with near-identical track lists, such as reissues and duplicates."""
    return tracks.find_duplicate_releases(read_table(spark, data_dir, "track_rows"))


def approx_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct song titles and releases per genre."""
    tables = read_tables(spark, data_dir, "track_rows", "wh_bands", "wh_band_genres")
    return sketches.estimate_titles_by_genre(*tables)


def approx_track_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate track length quantiles for each release type."""
    return sketches.estimate_length_quantiles(
        *read_tables(spark, data_dir, "track_rows", "album_rows")
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent song titles."""
    return sketches.find_frequent_titles(read_table(spark, data_dir, "track_rows"))
