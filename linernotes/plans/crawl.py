"""Crawl planning: track fetched and missing pages and determine what to fetch next.

The crawler itself is not part of this library. It writes one ``responses`` row per attempt, and
these jobs turn that log into its next work list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    try_divide,
)

from linernotes import site
from linernotes.functions.pages import parse_listing_envelope
from linernotes.operators.joins import balanced_join, flag_matches
from linernotes.operators.numbering import expand_range
from linernotes.operators.rows import first_per_group, union_all
from linernotes.sources.scratch import materialize

ALBUM_COLUMNS = (
    "source_band_id",
    "band_name",
    "source_album_id",
    "album_name",
    "album_url",
)


def is_successful() -> Column:
    """Return whether a response has status 200. The result is never null."""
    return col("status").eqNullSafe(site.HTTP_OK)


def best_responses(responses: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return each request's latest successful attempt, or its latest attempt if none succeeded."""
    return first_per_group(responses, keys, [is_successful().desc(), desc("attempt")])


def latest_pages(responses: DataFrame, kind: site.PageKind) -> DataFrame:
    """Return ``(url, body)`` from the latest successful attempt for each page of the given kind."""
    pages = responses.filter(is_successful() & kind.matches(col("url")))
    return first_per_group(pages, ["url"], [desc("attempt")]).select("url", "body")


def choose_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate to the best response per URL and add its number of ``attempts``."""
    attempt_counts = responses.groupBy("url").agg(
        count_distinct("attempt").alias("attempts")
    )
    return best_responses(responses).join(attempt_counts, "url")


def attempt_summaries(responses: DataFrame) -> DataFrame:
    """Summarize each URL's attempt count, latest attempt and whether any attempt succeeded."""
    return responses.groupBy("url").agg(
        count_distinct("attempt").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        max_by("status", "attempt").alias("last_status"),
        max_by("fetched_at", "attempt").alias("last_fetched_at"),
        bool_or(is_successful()).alias("done"),
    )


def plan_retries(
    responses: DataFrame, kinds: tuple[site.PageKind, ...] = site.PAGE_KINDS
) -> DataFrame:
    """Return failed requests retryable for their page kind, marked ``retry`` or ``exhausted``."""
    url = col("url")
    decision = site.retry_decision(url, col("attempts"), col("last_status"), kinds)
    return (
        attempt_summaries(responses)
        .filter(~col("done") & decision.isNotNull())
        .select(
            "url",
            site.page_kind(url, kinds).alias("kind"),
            "attempts",
            "last_status",
            decision.alias("decision"),
        )
    )


def plan_listing_requests(responses: DataFrame) -> DataFrame:
    """Return all listing pages required for a complete crawl, flagging fetched ones as ``landed``.

    The first page of each letter reports its total entry count, which determines the page count.
    Only first pages are parsed.
    """
    listings = responses.filter(site.LISTING.matches(col("url")))
    first_pages = _listing_sizes(listings.filter(site.listing_offset(col("url")) == 0))
    requests = listing_requests(listings, first_pages)
    return flag_matches(requests, listings.filter(is_successful()), ["url"], "landed")


def listing_requests(attempted: DataFrame, totals: DataFrame) -> DataFrame:
    """Build listing requests for each host in ``attempted`` from ``(url, attempt, total)`` rows."""
    letter_totals = _letter_totals(attempted, _latest_sizes_per_page(totals))
    offset = col("page") * site.PAGE_SIZE
    return expand_range(letter_totals, lit(0), col("pages_planned") - 1, "page").select(
        "host",
        "letter",
        offset.alias("page_offset"),
        "total",
        site.listing_url(col("host"), col("letter"), offset).alias("url"),
    )


def listing_completeness(responses: DataFrame) -> DataFrame:
    """Reconcile the reported total with the parsed entry count for each host and letter."""
    listings = responses.filter(site.LISTING.matches(col("url")))
    page_sizes = materialize(_latest_sizes_per_page(_listing_sizes(listings)))
    letter_totals = _letter_totals(listings, page_sizes)
    parsed_counts = (
        balanced_join(page_sizes.drop("total"), letter_totals, ["host", "letter"])
        .filter(col("page") < col("pages_planned"))
        .groupBy("host", "letter")
        .agg(count("entries").alias("pages_read"), F.sum("entries").alias("entries"))
    )
    return (
        letter_totals.join(parsed_counts, ["host", "letter"], "left")
        .fillna(0, ["pages_read", "entries"])
        .withColumn("missing", col("total") - col("entries"))
    )


def discography_requests(
    bands: DataFrame, base_url: str = site.DEFAULT_SITE
) -> DataFrame:
    """Build a ``(source_band_id, band_name, url)`` discography request for each band row."""
    return bands.select(
        "source_band_id",
        col("name").alias("band_name"),
        site.discography_url(col("source_band_id"), base_url).alias("url"),
    )


def plan_discography_requests(
    bands: DataFrame, responses: DataFrame, base_url: str = site.DEFAULT_SITE
) -> DataFrame:
    """Return the discography request for each band row, flagging fetched ones as ``landed``."""
    fetched = responses.filter(is_successful() & site.DISCOGRAPHY.matches(col("url")))
    return flag_matches(
        discography_requests(bands, base_url), fetched, ["url"], "landed"
    )


def filter_albums_without_tracks(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the album rows whose ``album_url`` has no tracks yet for any band."""
    return balanced_join(
        albums, tracks.select("album_url").distinct(), ["album_url"], "left_anti"
    )


def unfinished_albums(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the distinct albums that still need track extraction."""
    return (
        filter_albums_without_tracks(albums, tracks).select(*ALBUM_COLUMNS).distinct()
    )


def pending_albums(
    albums: DataFrame, tracks: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return albums without tracks, flagging those listed in ``failures`` as ``failed_before``."""
    history = (
        tracks.select("album_url", lit(True).alias("done"))
        .union(failures.select("album_url", lit(False)))
        .groupBy("album_url")
        .agg(bool_or("done").alias("done"))
    )
    return (
        balanced_join(albums, history, ["album_url"], "left")
        .filter(~col("done").eqNullSafe(True))
        .select(*ALBUM_COLUMNS, col("done").isNotNull().alias("failed_before"))
        .distinct()
    )


def ingest_progress(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row with the percentage of albums with tracks and the estimated track total."""
    counts = union_all(
        [
            albums.agg(count("*").alias("albums")),
            tracks.agg(
                count_distinct("album_url").alias("albums_done"),
                count("*").alias("tracks"),
            ),
        ]
    )
    return (
        counts.agg(*(F.max(name).alias(name) for name in counts.columns))
        .withColumn("percentage", try_divide(100.0 * col("albums_done"), col("albums")))
        .withColumn("estimated", try_divide(100.0 * col("tracks"), col("percentage")))
    )


def _listing_sizes(listings: DataFrame) -> DataFrame:
    """Return ``(url, attempt, total, entries)`` for each successful attempt."""
    parsed = listings.filter(is_successful()).withColumn(
        "envelope", parse_listing_envelope(col("body"))
    )
    entry_count = array_size("envelope.entries").alias("entries")
    return parsed.select("url", "attempt", "envelope.total", entry_count)


def _latest_sizes_per_page(sizes: DataFrame) -> DataFrame:
    """Return the latest sizes per ``(host, letter, page)`` for canonical, page-aligned URLs."""
    url = col("url")
    host = site.listing_host(url)
    letter = site.listing_letter(url)
    offset = site.listing_offset(url)
    is_canonical = (url == site.listing_url(host, letter, offset)) & (
        offset % site.PAGE_SIZE == 0
    )
    page = call_function("div", offset, lit(site.PAGE_SIZE))
    page_keys = {"host": host, "letter": letter, "page": page}
    keyed_sizes = sizes.filter(is_canonical).withColumns(page_keys).drop("url")
    return first_per_group(keyed_sizes, list(page_keys), [desc("attempt")]).drop(
        "attempt"
    )


def _letter_totals(listings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``(host, letter, total, pages_planned)`` for every letter of each requested host."""
    letters = (
        listings.select(site.listing_host(col("url")).alias("host"))
        .filter(col("host") != "")
        .distinct()
        .withColumn("letter", explode(lit(list(site.LETTERS))))
    )
    totals = sizes.filter(col("page") == 0).select("host", "letter", "total")
    page_count = call_function(
        "div", col("total") + site.PAGE_SIZE - 1, lit(site.PAGE_SIZE)
    )
    return letters.join(totals, ["host", "letter"], "left").withColumn(
        "pages_planned", greatest(page_count, lit(1))
    )
