"""Build the band, album and track extracts from crawled pages and delivered files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linernotes.functions.fields import parse_year
from linernotes.plans import cycle, extract
from linernotes.plans.staging import BAND_COLUMN_NAMES
from linernotes.plans.tracks import backfill_tracks
from linernotes.site import DEFAULT_SITE
from linernotes.sources import csv
from linernotes.sources.deliveries import read_deliveries
from linernotes.sources.scratch import new_folder
from linernotes.sources.store import TableStore, replace_table
from linernotes.sources.tables import (
    EXTRACT_NAMES,
    read_optional_table,
    read_table,
    read_tables,
)


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw listing entry and whether it is a valid band record."""
    return extract.listing_entries(
        extract.listing_pages(read_table(spark, data_dir, "responses"))
    )


def ingest_bands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw and cleaned band CSVs from the listing pages."""
    return extract.ingest_bands(
        read_table(spark, data_dir, "responses"), _extract_store(spark, output)
    )


def ingest_albums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Write the albums CSV from the discography pages of the saved bands."""
    bands, responses = read_tables(spark, data_dir, "band_rows", "responses")
    return extract.ingest_albums(bands, responses, _extract_store(spark, output), site)


def ingest_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tracks CSV, combining saved tracks with those from newly fetched album pages."""
    albums, responses = read_tables(spark, data_dir, "album_rows", "responses")
    progress = _read_saved_progress(spark, data_dir)
    return extract.ingest_tracks(
        albums, responses, _extract_store(spark, output), progress
    ).tracks


def ingest_failed_albums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record albums with unreadable pages as failed, and remove those that have recovered."""
    albums, responses = read_tables(spark, data_dir, "album_rows", "responses")
    progress = _read_saved_progress(spark, data_dir)
    return extract.update_failure_ledger(
        albums, responses, _extract_store(spark, output), progress
    )


def extract_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = DEFAULT_SITE,
    bands: bool = True,
    albums: bool = True,
    tracks: bool = True,
) -> DataFrame:
    """Run the enabled extraction stages and return output row counts per band."""
    responses = read_table(spark, data_dir, "responses")
    extracts = extract.extract_catalog(
        responses,
        _extract_store(spark, output),
        site,
        bands=bands,
        albums=albums,
        tracks=tracks,
    )
    return extract.rows_per_band(extracts)


def crawl_round(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Ingest fetched pages into the saved extracts and return the pages still to fetch."""
    responses = read_table(spark, data_dir, "responses")
    existing = _read_saved_extracts(spark, data_dir)
    return cycle.advance_crawl(
        responses, _extract_store(spark, output), existing, site
    ).read("work_list")


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = DEFAULT_SITE,
    cut_offs: str = "2024-03-08,2024-03-14",
    rest: bool = True,
    costs: bool = False,
) -> DataFrame:
    """Run one crawl round per cutoff and return ingestion metrics for each round.

    With ``rest``, a final round processes the remaining responses. Rounds already completed in
    ``output`` are skipped. With ``costs``, the result also includes the number of pages parsed
    and rows appended per round.
    """
    responses = read_table(spark, data_dir, "responses")
    existing = _read_saved_extracts(spark, data_dir)
    cutoff_times = [
        datetime.fromisoformat(text.strip())
        for text in cut_offs.split(",")
        if text.strip()
    ]
    extracts = cycle.run_rounds(
        responses, _extract_store(spark, output), existing, cutoff_times, site, rest
    )
    rounds = extracts.read("rounds")
    return rounds if costs else rounds.drop("parsed_pages", "added_rows")


def shared_release_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to backfill so that every band on a shared release has its tracks."""
    return backfill_tracks(*read_tables(spark, data_dir, "album_rows", "track_rows"))


def read_bands_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid records from the delivered band files and quarantine invalid ones."""
    records = _ingest_deliveries(spark, data_dir, csv.BANDS_CSV, output)
    return records.withColumnsRenamed(BAND_COLUMN_NAMES)


def read_albums_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid records from the delivered album files and quarantine invalid ones."""
    records = _ingest_deliveries(spark, data_dir, csv.ALBUMS_CSV, output)
    return records.withColumn("year", parse_year(col("year")))


def read_tracks_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid records from the delivered track files and quarantine invalid ones."""
    return _ingest_deliveries(spark, data_dir, csv.TRACKS_CSV, output)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the albums extract as CSV and read it back to show the round trip is lossless."""
    albums = read_table(spark, data_dir, "album_rows")
    return replace_table(
        albums, output or new_folder(spark, "extracts"), "albums", csv.CSV
    )


def _extract_store(spark: SparkSession, output: str | None) -> TableStore:
    return csv.extract_store(spark, output or new_folder(spark, "extracts"))


def _read_saved_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        extract_name: read_optional_table(spark, data_dir, name)
        for name, extract_name in EXTRACT_NAMES.items()
    }


def _read_saved_progress(spark: SparkSession, data_dir: str) -> extract.TrackProgress:
    return extract.TrackProgress(
        read_optional_table(spark, data_dir, "track_rows"),
        read_optional_table(spark, data_dir, "failed_albums"),
    )


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, layout: csv.CsvLayout, output: str | None
) -> DataFrame:
    records = read_deliveries(read_table(spark, data_dir, "csv_files"), layout)
    root = output or new_folder(spark, "deliveries")
    replace_table(records.rejected, root, f"{layout.kind}_quarantine")
    return records.accepted
