"""Streaming jobs that monitor a running crawl: retry queue, health metrics and fetch lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import BooleanType

from linernotes import site
from linernotes.functions import pages
from linernotes.operators.joins import many_to_many_join
from linernotes.plans import crawl
from linernotes.schemas import INT, LONG, TEXT, TIME, table
from linernotes.sources.scratch import materialize_and_aggregate
from linernotes.sources.store import Draft, TableStore
from linernotes.streaming.job import StreamJob, deduplicate_stream

_MICROS_PER_SECOND = 1_000_000

_REQUESTS_SCHEMA = table(
    url=TEXT,
    attempts=LONG,
    last_attempt=INT,
    last_status=INT,
    last_fetched_at=TIME,
    done=BooleanType(),
)
_HEALTH_SCHEMA = table(
    hour_start=TIME, kind=TEXT, requests=LONG, connection_errors=LONG, http_errors=LONG
)
# Each row is a fetch of album_url or its listing on discography_url; micros is the event time.
_URL_REFERENCES_SCHEMA = table(
    album_url=TEXT, discography_url=TEXT, attempt=INT, micros=LONG
)
_FETCH_LAG_SCHEMA = table(
    discography_url=TEXT,
    discography_attempt=INT,
    album_url=TEXT,
    album_attempt=INT,
    lag_seconds=LONG,
)


def retry_queue(
    responses: DataFrame, root: str, kinds: tuple[site.PageKind, ...] = site.PAGE_KINDS
) -> StreamJob:
    """Build a job that tracks each URL's state: ``done``, ``retry``, ``exhausted`` or ``failed``."""

    def add_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append("requests", crawl.attempt_summaries(batch_df))

    def merge(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("url").agg(
            F.sum("attempts").alias("attempts"),
            F.max("last_attempt").alias("last_attempt"),
            max_by("last_status", "last_attempt").alias("last_status"),
            max_by("last_fetched_at", "last_attempt").alias("last_fetched_at"),
            bool_or("done").alias("done"),
        )

    def derive_state(requests_df: DataFrame) -> DataFrame:
        decision = site.retry_decision(
            col("url"), col("attempts"), col("last_status"), kinds
        )
        state = when(col("done"), "done").otherwise(coalesce(decision, lit("failed")))
        return requests_df.select(
            "url", state.alias("state"), "attempts", "last_status", "last_fetched_at"
        )

    store = TableStore(responses.sparkSession, root, {"requests": _REQUESTS_SCHEMA})
    attempts_df = deduplicate_stream(responses.drop("body"))
    return StreamJob(attempts_df, store, add_batch, "requests", merge, derive_state)


def build_crawl_health_job(responses: DataFrame, root: str) -> StreamJob:
    """Build a job that counts requests and errors per UTC hour and page kind."""
    count_columns = _HEALTH_SCHEMA.names[2:]

    def merge(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("hour_start", "kind").agg(
            *(F.sum(c).alias(c) for c in count_columns)
        )

    def add_batch(batch_df: DataFrame, draft: Draft) -> None:
        status = col("status")
        hourly_df = batch_df.groupBy(
            window("fetched_at", "1 hour"), site.page_kind(col("url")).alias("kind")
        ).agg(
            count("*").alias("requests"),
            count_if(status.isNull()).alias("connection_errors"),
            count_if(status != site.HTTP_OK).alias("http_errors"),
        )
        draft.append("health", hourly_df.withColumn("hour_start", col("window.start")))

    def add_error_rate(hourly_df: DataFrame) -> DataFrame:
        errors = col("connection_errors") + col("http_errors")
        return hourly_df.withColumn("error_share", errors / col("requests"))

    store = TableStore(responses.sparkSession, root, {"health": _HEALTH_SCHEMA})
    attempts_df = deduplicate_stream(responses.drop("body"))
    return StreamJob(attempts_df, store, add_batch, "health", merge, add_error_rate)


def album_fetch_lag(
    responses: DataFrame, root: str, within_hours: int = 24
) -> StreamJob:
    """Build a job that joins discography pages to album fetches up to ``within_hours`` later.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state.
    Both sides are persisted to a table instead, and each batch reads only the time range it can
    match.
    """
    max_lag_micros = within_hours * 3600 * _MICROS_PER_SECOND
    is_listing = col("discography_url").isNotNull()

    def add_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_df, (min_ts, max_ts) = materialize_and_aggregate(
            batch_df, struct(F.min("micros"), F.max("micros"))
        )
        if min_ts is None:
            return
        existing_df = draft.read("mentions").filter(
            col("micros").between(min_ts - max_lag_micros, max_ts + max_lag_micros)
        )
        new_page_lags_df = _join_by_time_bucket(
            new_df.filter(is_listing),
            existing_df.unionByName(new_df).filter(~is_listing),
            max_lag_micros,
        )
        existing_page_lags_df = _join_by_time_bucket(
            existing_df.filter(is_listing), new_df.filter(~is_listing), max_lag_micros
        )
        draft.append_all(
            mentions=new_df, lags=new_page_lags_df.union(existing_page_lags_df)
        )

    store = TableStore(
        responses.sparkSession,
        root,
        {"mentions": _URL_REFERENCES_SCHEMA, "lags": _FETCH_LAG_SCHEMA},
    )
    return StreamJob(
        deduplicate_stream(_extract_url_references(responses)), store, add_batch, "lags"
    )


def _extract_url_references(responses: DataFrame) -> DataFrame:
    """Return a row for each successful response's URL and each album URL a discography lists."""
    url = col("url")
    releases = when(
        site.DISCOGRAPHY.matches(url), pages.discography_entries(col("body"))
    )
    album_urls = F.filter(releases, lambda release: release["verdict"] == pages.OK)[
        "album_url"
    ]
    urls = array_prepend(coalesce(album_urls, array()), url)
    return (
        responses.filter(crawl.is_successful())
        .select(
            url,
            "attempt",
            "fetched_at",
            posexplode(urls).alias("position", "album_url"),
        )
        .select(
            "album_url",
            when(col("position") > 0, url).alias("discography_url"),
            "attempt",
            unix_micros("fetched_at").alias("micros"),
        )
    )


def _join_by_time_bucket(
    listings_df: DataFrame, fetches_df: DataFrame, max_lag_micros: int
) -> DataFrame:
    """Join on album URL and time bucket, so that only rows close in time are compared."""
    bucket = col("micros") - pmod("micros", lit(max_lag_micros))
    bucketed_listings_df = listings_df.select(
        "discography_url",
        col("attempt").alias("discography_attempt"),
        "album_url",
        col("micros").alias("listed_at"),
        explode(array(bucket, bucket + max_lag_micros)).alias("slot"),
    )
    bucketed_fetches_df = fetches_df.select(
        "album_url",
        col("attempt").alias("album_attempt"),
        "micros",
        bucket.alias("slot"),
    )
    lag_micros = col("micros") - col("listed_at")
    return (
        many_to_many_join(
            bucketed_listings_df, bucketed_fetches_df, ["album_url", "slot"]
        )
        .filter(lag_micros.between(0, max_lag_micros))
        .withColumn("lag_seconds", floor(lag_micros / _MICROS_PER_SECOND))
        .select(*_FETCH_LAG_SCHEMA.names)
    )
