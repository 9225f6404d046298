"""Extract band, album and track CSVs from crawled pages.

Bands come from listing pages, albums from each band's discography page, and tracks from each
album's page. Parsing is the expensive step, so each stage first deduplicates the responses to one
per requested URL, parses them once, and publishes all of its outputs from that result atomically.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from linernotes import schemas, site
from linernotes.functions import pages
from linernotes.functions.fields import id_from_url
from linernotes.operators.joins import balanced_join, flag_matches
from linernotes.operators.rows import quarantine_columns, union_all
from linernotes.plans import crawl
from linernotes.session import run_concurrently
from linernotes.sources.scratch import materialize, materialize_and_count, scratch_scope
from linernotes.sources.store import Draft, Snapshot, TableStore

UNREADABLE = "unreadable_page"


def extract_catalog(
    responses: DataFrame,
    store: TableStore,
    base_url: str = site.DEFAULT_SITE,
    *,
    bands: bool = True,
    albums: bool = True,
    tracks: bool = True,
) -> Snapshot:
    """Run the selected stages. Each reads the latest CSV published by the previous stage."""
    with scratch_scope():
        if bands:
            ingest_bands(responses, store)
        if albums:
            ingest_albums(store.current().read("bands"), responses, store, base_url)
        if tracks:
            ingest_tracks(store.current().read("albums"), responses, store)
    return store.current()


def rows_per_band(extracts: Snapshot) -> DataFrame:
    """Count the rows per extracted band in each of the four output tables."""
    tables_by_alias = {
        "band_count": "bands",
        "album_count": "albums",
        "track_count": "tracks",
        "failed_count": "failed_albums",
    }
    rows = union_all(
        extracts.read(name).select("source_band_id", lit(name).alias("output"))
        for name in tables_by_alias.values()
    )
    counts = (
        count_if(col("output") == name).alias(alias)
        for alias, name in tables_by_alias.items()
    )
    return rows.groupBy("source_band_id").agg(*counts).filter(col("band_count") > 0)


def listing_pages(responses: DataFrame) -> DataFrame:
    """Parse each listing page into ``(url, entries)``, with null ``entries`` if unreadable."""
    entries = pages.listing_entries(col("body"))
    return crawl.latest_pages(responses, site.LISTING).select(
        "url", entries.alias("entries")
    )


def listing_entries(listings: DataFrame) -> DataFrame:
    """Explode ``listing_pages`` to one row per entry, with its position, raw cells and verdict."""
    # With a plain posexplode, Spark adds an empty-array filter that re-parses every page.
    page_columns = listings.drop("entries").columns
    return (
        listings.select(
            *page_columns, posexplode_outer("entries").alias("position", "entry")
        )
        .filter(col("position").isNotNull())
        .select(*page_columns, "position", "entry.*")
        .withColumnRenamed("url", "page_url")
    )


def band_columns() -> list[Column]:
    """Build the columns of the bands extract from the raw cells of a valid listing entry."""
    url = pages.band_url(col("band"))
    return [
        id_from_url(url).alias("source_band_id"),
        pages.band_name(col("band")).alias("name"),
        col("genre"),
        col("country"),
        pages.band_status(col("status")).alias("status"),
        url.alias("url"),
    ]


def page_rejects(parsed_pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return quarantine rows for the unreadable pages and invalid entries in ``(url, entries)``."""
    entry = col("entry")
    reason = when(col("unreadable"), UNREADABLE).otherwise(entry["verdict"])
    record = to_json(struct("position", entry))
    return (
        parsed_pages.withColumn("unreadable", col("entries").isNull())
        .select("*", posexplode_outer("entries").alias("position", "entry"))
        .filter(reason != pages.OK)
        .select(*quarantine_columns(col("url"), reason, record), *passthrough_columns)
    )


def parse_report(responses: DataFrame) -> DataFrame:
    """Count unreadable pages and entries per verdict for each page kind.

    A spike in one verdict is an early sign that the site has changed its markup.
    """
    body = col("body")
    entries_by_kind = {
        site.LISTING: pages.listing_entries(body),
        site.DISCOGRAPHY: pages.discography_entries(body),
        site.ALBUM: pages.parse_track_entries(pages.extract_track_table(body)),
    }
    verdicts = union_all(
        crawl.latest_pages(responses, kind).select(
            lit(kind.name).alias("kind"),
            explode(coalesce(entries["verdict"], lit([UNREADABLE]))).alias("verdict"),
        )
        for kind, entries in entries_by_kind.items()
    )
    return verdicts.groupBy("kind", "verdict").agg(count("*").alias("row_count"))


def ingest_bands(responses: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the raw and cleaned bands extracts, and return the cleaned rows."""
    tables = band_tables(responses)
    with store.publish() as draft:
        draft.replace_all(**tables)
    return tables["bands"]


def band_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """Parse the listing pages into the band extracts, keyed by table name."""
    return listed_band_tables(materialize(listing_pages(responses)))


def listed_band_tables(listings: DataFrame) -> dict[str, DataFrame]:
    """Build the ``band_tables`` output from pages already parsed into ``(url, entries)``."""
    entries = listing_entries(listings)
    bands = entries.filter(col("verdict") == pages.OK).select(*band_columns())
    return {
        "bands_raw": entries,
        "bands": bands,
        "bands_quarantine": page_rejects(listings),
    }


def ingest_albums(
    bands: DataFrame,
    responses: DataFrame,
    store: TableStore,
    base_url: str = site.DEFAULT_SITE,
) -> DataFrame:
    """Overwrite the albums extract with the releases of every band row, and return them."""
    tables = album_tables(bands, responses, base_url)
    with store.publish() as draft:
        draft.replace_all(**tables)
    return tables["albums"]


def album_tables(
    bands: DataFrame, responses: DataFrame, base_url: str
) -> dict[str, DataFrame]:
    """Parse the bands' discography pages into the album extracts, keyed by table name."""
    requests = crawl.discography_requests(bands, base_url)
    discographies = materialize(
        crawl.latest_pages(responses, site.DISCOGRAPHY)
        .join(requests.select("url").distinct(), "url", "left_semi")
        .select("url", pages.discography_entries(col("body")).alias("entries"))
    )
    albums = listed_albums(requests, discographies)
    return {"albums": albums, "albums_quarantine": page_rejects(discographies)}


def listed_albums(requests: DataFrame, discographies: DataFrame) -> DataFrame:
    """Return album extract rows for each request that has a parsed discography page."""
    matched = balanced_join(requests, discographies, ["url"])
    return accepted_entries(matched).select(*schemas.ALBUM_ROWS.names)


def listed_tracks(albums: DataFrame, page_results: DataFrame) -> DataFrame:
    """Return track extract rows for the ``listed`` albums whose page is ``readable``."""
    matched = balanced_join(
        albums.filter("listed"), page_results.filter("readable"), ["album_url"]
    )
    return accepted_entries(matched).select(*schemas.TRACK_ROWS.names)


def accepted_entries(df: DataFrame) -> DataFrame:
    """Explode ``entries`` to one row per valid entry, keeping the parent row's other columns."""
    exploded = df.select(*df.drop("entries").columns, inline_outer("entries"))
    return exploded.filter(col("verdict") == pages.OK).drop("verdict")


@dataclass(frozen=True)
class TrackProgress:
    """Track extraction state: the tracks extracted so far and the albums that failed."""

    tracks: DataFrame
    failures: DataFrame


def ingest_tracks(
    albums: DataFrame,
    responses: DataFrame,
    store: TableStore,
    seed: TrackProgress | None = None,
) -> TrackProgress:
    """Append tracks for albums that have none yet, and update ``failed_albums``.

    The run resumes from the store and appends only new rows. The first run can start from
    ``seed``, externally saved progress that is then copied into the store.
    """
    with store.publish() as draft:
        return add_tracks(albums, responses, draft, seed)


def add_tracks(
    albums: DataFrame, responses: DataFrame, draft: Draft, seed: TrackProgress | None
) -> TrackProgress:
    """Ingest tracks like ``ingest_tracks``, but into a draft that the caller publishes."""
    progress = _saved_progress(draft, seed)
    pending = materialize(get_pending_albums(albums, progress))
    entries = pages.parse_track_entries(col("table")).alias("entries")
    page_results = materialize(
        album_pages(pending, responses).select("album_url", "readable", entries)
    )
    new_tracks = listed_tracks(pending, page_results)
    all_tracks = progress.tracks.unionByName(new_tracks)
    new_rejects = page_rejects(
        page_results.filter("readable").withColumnRenamed("album_url", "url")
    )
    all_rejects = draft.read("tracks_quarantine").union(new_rejects).distinct()
    failures, *_ = run_concurrently(
        draft.store.spark,
        lambda: replace_failure_ledger(draft, pending, page_results),
        lambda: draft.append(
            "tracks", new_tracks if draft.has("tracks") else all_tracks
        ),
        lambda: draft.replace("tracks_quarantine", all_rejects),
    )
    return TrackProgress(all_tracks, failures)


def update_failure_ledger(
    albums: DataFrame,
    responses: DataFrame,
    store: TableStore,
    seed: TrackProgress | None = None,
) -> DataFrame:
    """Overwrite and return only ``failed_albums``, without parsing any tracks."""
    with store.publish() as draft:
        pending = materialize(get_pending_albums(albums, _saved_progress(draft, seed)))
        return replace_failure_ledger(draft, pending, album_pages(pending, responses))


def _saved_progress(snapshot: Snapshot, seed: TrackProgress | None) -> TrackProgress:
    tracks, failures = (seed.tracks, seed.failures) if seed else (None, None)
    return TrackProgress(
        snapshot.read("tracks", tracks), snapshot.read("failed_albums", failures)
    )


def get_pending_albums(albums: DataFrame, progress: TrackProgress) -> DataFrame:
    """Return distinct albums without tracks that are ``listed`` in the extract or ``failed``."""
    candidates = union_all(
        [
            albums.select(*crawl.ALBUM_COLUMNS, lit(True).alias("listed")),
            progress.failures.toDF(*crawl.ALBUM_COLUMNS).withColumn(
                "listed", lit(False)
            ),
        ]
    )
    # Spark would push an anti-join into each branch of the union and run them all in one task.
    return (
        flag_matches(candidates, progress.tracks, ["album_url"], "finished")
        .filter(~col("finished"))
        .groupBy(*crawl.ALBUM_COLUMNS)
        .agg(bool_or("listed").alias("listed"), bool_or(~col("listed")).alias("failed"))
    )


def album_pages(albums: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the best response for each requested ``album_url``, with a ``readable`` flag.

    The track ``table`` is extracted from those responses only.
    """
    album_urls = albums.select(col("album_url").alias("url")).distinct()
    body = when(crawl.is_successful(), col("body")).alias("body")
    attempts = responses.select("url", "attempt", "status", body)
    table = pages.extract_track_table(col("body")).alias("table")
    return (
        crawl.best_responses(balanced_join(attempts, album_urls, ["url"], "left_semi"))
        .select(col("url").alias("album_url"), "attempt", "status", table)
        .withColumn("readable", col("table").isNotNull())
    )


def replace_failure_ledger(
    draft: Draft, pending: DataFrame, page_results: DataFrame
) -> DataFrame:
    """Overwrite ``failed_albums`` with the pending albums that failed, and return them.

    An album counts as failed if its page is unreadable, or if it failed before and has no response.
    """
    failed_albums, failure_count = materialize_and_count(
        balanced_join(
            pending, page_results.select("album_url", "readable"), ["album_url"], "left"
        )
        .filter(coalesce(~col("readable"), "failed"))
        .select(*crawl.ALBUM_COLUMNS)
        .toDF(*schemas.FAILED_ALBUMS.names)
    )
    if failure_count:
        draft.replace("failed_albums", failed_albums)
    else:
        draft.clear("failed_albums")
    return failed_albums
