"""Queries that parse genre descriptions into tags and analyse the tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from linernotes.analytics import bands, genres
from linernotes.functions import genres as rules
from linernotes.plans.staging import band_tags
from linernotes.sources.tables import read_table, read_tables


def genre_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct genre description into clauses with their career phases."""
    descriptions = read_table(spark, data_dir, "band_rows").select("genre").distinct()
    return descriptions.select("genre", inline(rules.parse_genre_clauses(col("genre"))))


def genre_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rewrite rules to each distinct clause."""
    clauses = genre_clauses(spark, data_dir).select("clause").distinct()
    return clauses.withColumn("rewritten", rules.rewrite_clause(col("clause")))


def band_genres_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's distinct normalised genre tags and phases across all its rows."""
    return band_tags(
        read_table(spark, data_dir, "band_rows"), "source_band_id"
    ).distinct()


def genre_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's genres by career phase (early, mid, later)."""
    return genres.build_phase_profiles(_read_tags(spark, data_dir))


def related_genres(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top co-occurring genres for each genre, with their association strength."""
    return genres.find_related_genres(_read_tags(spark, data_dir), count)


def genre_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count band transitions from one genre to another."""
    return genres.count_genre_transitions(_read_tags(spark, data_dir))


def country_signature_genres(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the most overrepresented genres in each country."""
    tables = read_tables(spark, data_dir, "wh_countries", "wh_bands", "wh_band_genres")
    return genres.find_overrepresented_genres(*tables, count)


def genre_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's PageRank in the genre co-occurrence graph."""
    return genres.compute_genre_pagerank(_read_tags(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent genre itemsets across bands."""
    return genres.find_frequent_genre_sets(_read_tags(spark, data_dir))


def genre_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster genres into families by co-occurrence."""
    return genres.cluster_genre_families(_read_tags(spark, data_dir))


def approx_similar_bands(
    spark: SparkSession, data_dir: str, count: int = 5, exact: bool = False
) -> DataFrame:
    """Find each band's nearest neighbours by genre similarity."""
    return bands.find_similar_bands(_read_tags(spark, data_dir), count, exact)


def _read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_band_genres")
