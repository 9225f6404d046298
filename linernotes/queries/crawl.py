"""Crawl progress and request planning queries."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans import crawl
from linernotes.site import DEFAULT_SITE
from linernotes.sources.tables import read_optional_table, read_table


def choose_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful response per URL, falling back to the latest attempt."""
    return crawl.choose_responses(read_table(spark, data_dir, "responses"))


def plan_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing page required for a full crawl and whether it has been fetched."""
    return crawl.plan_listing_requests(read_table(spark, data_dir, "responses"))


def plan_discography_requests(
    spark: SparkSession,
    data_dir: str,
    site: str = DEFAULT_SITE,
    extracts: str | None = None,
) -> DataFrame:
    """Return each saved band's discography URL and whether it has been fetched."""
    bands = read_table(spark, extracts or data_dir, "band_rows")
    return crawl.plan_discography_requests(
        bands, read_table(spark, data_dir, "responses"), site
    )


def plan_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed requests by whether they should be retried."""
    return crawl.plan_retries(read_table(spark, data_dir, "responses"))


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's fetched band count with its reported total."""
    return crawl.listing_completeness(read_table(spark, data_dir, "responses"))


def pending_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums whose tracks have not been fetched, flagging previous failures."""
    return crawl.pending_albums(
        read_table(spark, data_dir, "album_rows"),
        read_optional_table(spark, data_dir, "track_rows"),
        read_optional_table(spark, data_dir, "failed_albums"),
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report track extraction progress and the estimated final track count."""
    return crawl.ingest_progress(
        read_table(spark, data_dir, "album_rows"),
        read_optional_table(spark, data_dir, "track_rows"),
    )
