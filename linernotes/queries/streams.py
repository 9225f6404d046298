"""Streaming jobs. Each stops after the available data, or runs indefinitely with ``interval``.

When restarted with the same ``output``, a job reads only files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from linernotes.schemas import INPUT_TABLES
from linernotes.sources.scratch import new_folder
from linernotes.sources.tables import (
    files_fingerprint,
    read_optional_table,
    read_table,
    table_path,
)
from linernotes.streaming import catalog, crawl
from linernotes.streaming.job import read_stream


def stream_track_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Extract tracks for pending albums as their pages arrive."""
    responses = _read_landing_stream(spark, data_dir, "responses")
    albums = read_table(spark, data_dir, "album_rows")
    tracks = read_optional_table(spark, data_dir, "track_rows")
    root = _output_root(spark, output)
    version = files_fingerprint(albums, tracks) if output else None
    return catalog.build_track_ingest_job(responses, albums, tracks, root, version).run(
        interval
    )


def stream_band_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each band's latest listing record, with first-seen and last-seen timestamps."""
    responses = _read_landing_stream(spark, data_dir, "responses")
    return catalog.band_upsert(responses, _output_root(spark, output)).run(interval)


def stream_genre_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running band counts per country and genre as band rows arrive."""
    bands = _read_landing_stream(spark, data_dir, "band_rows")
    return catalog.genre_counts(bands, _output_root(spark, output)).run(interval)


def stream_retry_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the state of every request so the crawler can determine which to retry."""
    responses = _read_landing_stream(spark, data_dir, "responses")
    return crawl.retry_queue(responses, _output_root(spark, output)).run(interval)


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count requests and failures per hour and page type."""
    responses = _read_landing_stream(spark, data_dir, "responses")
    return crawl.build_crawl_health_job(responses, _output_root(spark, output)).run(
        interval
    )


def stream_album_fetch_lag(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Measure each album's fetch lag from its discography page, for lags of up to one day."""
    responses = _read_landing_stream(spark, data_dir, "responses")
    return crawl.album_fetch_lag(responses, _output_root(spark, output)).run(interval)


def _read_landing_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), INPUT_TABLES[name])


def _output_root(spark: SparkSession, output: str | None) -> str:
    return output or new_folder(spark, "stream")
