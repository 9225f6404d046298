"""Data quality checks for duplicates, orphaned records, misspellings and pending changes."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.analytics.bands import find_bands_with_shared_names
from linernotes.analytics.genres import find_likely_misspellings
from linernotes.plans import audits, changes, extract, staging
from linernotes.sources.deliveries import delivery_report
from linernotes.sources.scratch import materialize
from linernotes.sources.tables import read_table, read_tables

_EXTRACTS = ("band_rows", "album_rows", "track_rows")


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find band and album keys with conflicting rows in an extract."""
    return audits.conflicting_keys(
        *read_tables(spark, data_dir, "band_rows", "album_rows")
    )


def audit_prefix_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries, genres and tags that would collide in a prefix index."""
    bands = read_table(spark, data_dir, "band_rows")
    tags = materialize(
        audits.long_tags(staging.band_tags(bands, "source_band_id")).distinct()
    )
    return audits.colliding_prefixes(staging.country_names(bands), tags)


def audit_country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that are spelling variants of a more common name."""
    return audits.country_variants(read_table(spark, data_dir, "band_rows"))


def audit_page_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parsing coverage and failure reasons for each type of fetched page."""
    return extract.parse_report(read_table(spark, data_dir, "responses"))


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected record counts and rejection reasons for each delivered CSV file."""
    return delivery_report(read_table(spark, data_dir, "csv_files"))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums without a band, tracks without an album and bands without an album."""
    return audits.orphans(*read_tables(spark, data_dir, *_EXTRACTS))


def audit_track_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track lists whose numbering suggests a partial or duplicate extraction."""
    return audits.irregular_track_numbers(read_table(spark, data_dir, "track_rows"))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column for nulls, distinct values and maximum string length."""
    return audits.profile_columns(
        {name: read_table(spark, data_dir, name) for name in _EXTRACTS}
    )


def band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the bands extract against the warehouse."""
    tables = read_tables(spark, data_dir, "band_rows", "wh_bands", "wh_countries")
    return changes.band_changes(*tables)


def genre_tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the warehouse's tags against those the current rules derive from its descriptions."""
    return changes.tag_drift(
        *read_tables(spark, data_dir, "wh_bands", "wh_band_genres")
    )


def band_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct bands that share a name, ignoring case and accents."""
    return find_bands_with_shared_names(read_table(spark, data_dir, "wh_bands"))


def genre_spelling_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare tags that are likely misspellings of common ones, as candidates for new aliases."""
    return find_likely_misspellings(read_table(spark, data_dir, "wh_band_genres"))
