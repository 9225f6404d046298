"""Queries that train models on the catalogue and run batch inference over all of it."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.analytics.genres import genres_by_band
from linernotes.models import album_type, band_activity, genre_styles, review_score
from linernotes.sources.tables import read_table, read_tables


def predict_band_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each band is still active, to impute unknown statuses."""
    tables = read_tables(spark, data_dir, "wh_bands", "wh_albums", "wh_band_genres")
    return band_activity.predict_band_activity(*tables)


def predict_album_type(
    spark: SparkSession, data_dir: str, max_types: int = 1000
) -> DataFrame:
    """Predict each release's type from its track list, to detect missing or incorrect types."""
    tracks, albums = read_tables(spark, data_dir, "track_rows", "album_rows")
    return album_type.predict_album_type(tracks, albums, max_types)


def predict_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the review score of every album."""
    return review_score.predict_review_score(read_table(spark, data_dir, "wh_albums"))


def cluster_bands_by_genre(
    spark: SparkSession, data_dir: str, styles: int = 8
) -> DataFrame:
    """Cluster all tagged bands into broad styles by genre."""
    return genre_styles.cluster_bands(
        read_table(spark, data_dir, "wh_band_genres"), styles
    )


def suggest_band_genres(
    spark: SparkSession, data_dir: str, count: int = 5, hold_out: bool = True
) -> DataFrame:
    """Suggest missing tags for each band. ``hold_out`` masks some known tags for evaluation."""
    bands = genres_by_band(read_table(spark, data_dir, "wh_band_genres"))
    model_input = genre_styles.mask_holdout_genres(bands) if hold_out else bands
    return genre_styles.suggest_genres(model_input, count)
