"""Incremental crawl rounds: ingest fetched pages, then plan what to fetch next.

Each round parses the pages that changed since the previous round, plus older pages referenced by
new bands or albums. It appends missing rows to the extracts and never rewrites existing ones.
Existing bands and albums are scanned for rows related to those pages, but not shuffled; existing
tracks are not read at all.

The first round has no checkpoint, so it runs a full refresh: every existing row and page is treated
as new, which also deduplicates bands and albums. The same happens after another job has modified
the extracts.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from linernotes import schemas, site
from linernotes.functions import pages
from linernotes.functions.expressions import struct_of
from linernotes.operators.joins import flag_matches, filter_by_keys
from linernotes.operators.rows import empty_text_to_null, union_all
from linernotes.plans import crawl, extract
from linernotes.plans.intake import Arrivals, ResponseBatch
from linernotes.session import run_concurrently
from linernotes.sources.scratch import (
    materialize,
    materialize_and_aggregate,
    scratch_scope,
)
from linernotes.sources.store import Draft, Snapshot, TableStore

EXTRACT_BY_PAGE_KIND = {
    site.LISTING: "bands",
    site.DISCOGRAPHY: "albums",
    site.ALBUM: "tracks",
}
COMPACTION_THRESHOLD = 32


@dataclass
class CrawlState:
    """Checkpoint of the last round, including its published store ``version`` and row counts.

    ``until`` is that round's cutoff, if any. ``last_cut_off`` is the latest cutoff of any round.
    """

    rounds: int = 0
    version: int | None = None
    address: str | None = None
    until: str | None = None
    last_cut_off: str = ""
    saved_rows: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, extracts: Snapshot) -> "CrawlState":
        return cls(**extracts.notes.get("crawl", {}))


def advance_crawl(
    responses: DataFrame,
    store: TableStore,
    seeds: Mapping[str, DataFrame],
    base_url: str = site.DEFAULT_SITE,
    until: datetime | None = None,
) -> Snapshot:
    """Run one round over the responses fetched before ``until`` and publish its changes.

    Writes the four extracts, their quarantine tables, a ``work_list`` and three new ``rounds``
    rows. Rerunning the last round is a no-op. ``seeds`` provides the initial ``bands``, ``albums``,
    ``tracks`` and ``failed_albums`` when the store does not have them yet.

    ``responses`` may omit responses ingested by earlier rounds. If an omitted page is needed again,
    it is requeued on the work list.
    """
    base = store.current()
    cutoff = until and _to_utc_string(until)
    checkpoint = CrawlState.of(base)
    full_refresh = (checkpoint.version, checkpoint.address) != (base.version, base_url)
    if cutoff:
        responses = responses.filter(col("fetched_at") < lit(cutoff).cast("timestamp"))
    with scratch_scope():
        arrivals = Arrivals.since(base, responses)
        if not (arrivals.count or full_refresh or cutoff != checkpoint.until):
            return base
        round_number = checkpoint.rounds + 1
        max_cutoff = max(checkpoint.last_cut_off, cutoff or "")
        with store.publish(base) as draft:
            crawl_round = _CrawlRound(
                draft,
                ResponseBatch(responses, arrivals, draft, round_number, full_refresh),
                base_url,
            )
            row_counts = (
                crawl_round.start_afresh(seeds)
                if full_refresh
                else checkpoint.saved_rows
            )
            crawl_round.run()
            row_counts = {
                name: row_counts.get(name, 0) + added
                for name, added in crawl_round.added.items()
            }
            draft.append("rounds", crawl_round.figures(round_number, row_counts))
            for name in schemas.CRAWL_STATE_TABLES:
                if len(draft.paths(name)) > COMPACTION_THRESHOLD:
                    draft.compact(name)
            state = CrawlState(
                round_number, draft.version, base_url, cutoff, max_cutoff, row_counts
            )
            draft.notes["crawl"] = asdict(state)
    return draft


def run_rounds(
    responses: DataFrame,
    store: TableStore,
    seeds: Mapping[str, DataFrame],
    cutoffs: Iterable[datetime],
    base_url: str = site.DEFAULT_SITE,
    process_remaining: bool = True,
) -> Snapshot:
    """Run one round for each cutoff that the store has not moved past yet.

    If ``process_remaining`` is set, a final round ingests the remaining responses. Naive cutoffs
    are interpreted as UTC.
    """
    for until in sorted(cutoffs, key=_to_utc_string):
        checkpoint = CrawlState.of(store.current())
        if (
            _to_utc_string(until) > checkpoint.last_cut_off
            or _to_utc_string(until) == checkpoint.until
        ):
            advance_crawl(responses, store, seeds, base_url, until)
    return (
        advance_crawl(responses, store, seeds, base_url)
        if process_remaining
        else store.current()
    )


class _CrawlRound:
    """The stages of one crawl round. Each passes newly discovered bands or albums to the next."""

    def __init__(self, draft: Draft, batch: ResponseBatch, base_url: str):
        self._draft = draft
        self._intake = batch
        self._address = base_url
        self._spark = draft.store.spark
        self._inherited: dict[str, DataFrame] = {}
        self.added = dict.fromkeys(EXTRACT_BY_PAGE_KIND.values(), 0)

    def start_afresh(self, seeds: Mapping[str, DataFrame]) -> dict[str, int]:
        """Queue existing bands and albums for reprocessing and return the retained row counts."""
        draft = self._draft
        existing = {
            name: draft.read(name, empty_text_to_null(seed))
            for name, seed in seeds.items()
        }
        self._inherited = {
            name: existing[name] for name in ("bands", "albums", "failed_albums")
        }
        draft.clear("bands", "bands_raw", "albums")
        draft.clear("work_list", "listing_totals", "finished_albums")
        (_, track_count), _ = run_concurrently(
            self._spark,
            lambda: self._note_finished(existing["tracks"]),
            lambda: draft.has("tracks") or draft.replace("tracks", existing["tracks"]),
        )
        return {"tracks": track_count}

    def run(self) -> None:
        existing_bands = self._draft.read("bands")
        existing_albums = self._draft.read("albums")
        new_bands = self._take_listings()
        requests, new_albums = self._take_discographies(existing_bands, new_bands)
        pending_albums, finished_urls = self._take_album_pages(
            existing_albums, new_albums
        )
        self._draft.replace(
            "work_list", self._work_list(requests, pending_albums, finished_urls)
        )

    def figures(self, round_number: int, row_counts: Mapping[str, int]) -> DataFrame:
        """Build this round's metrics for the ``rounds`` table, with one row per page kind."""

        def build_metrics(kind: site.PageKind, table: str) -> Column:
            matches_kind = col("kind") == kind.name
            return struct_of(
                round_number=lit(round_number),
                kind=lit(kind.name),
                new_attempts=zeroifnull(F.sum(when(matches_kind, col("new_attempts")))),
                changed_pages=count_if(matches_kind & col("changed")),
                saved_rows=lit(row_counts[table]),
                parsed_pages=lit(self._intake.parsed[kind]),
                added_rows=lit(self.added[table]),
            )

        attempted = self._intake.touched.filter(col("new_attempts") > 0)
        metrics = array(
            *(build_metrics(*pair) for pair in EXTRACT_BY_PAGE_KIND.items())
        ).alias("kinds")
        totals = attempted.withColumn("kind", site.page_kind(col("url"))).agg(metrics)
        return totals.select(inline("kinds"))

    def _take_listings(self) -> DataFrame:
        """Ingest bands from changed listings and return the new ``(source_band_id, name)`` keys."""
        url, body = col("url"), col("body")
        listings = self._intake.parse(
            site.LISTING,
            self._intake.due.filter(site.LISTING.matches(url)),
            entries=pages.listing_entries(body),
            total=when(
                site.listing_offset(url) == 0,
                pages.parse_listing_envelope(body)["total"],
            ),
        )
        tables = extract.listed_band_tables(listings)

        def append_auxiliary_tables() -> None:
            if self._intake.parsed[site.LISTING]:
                totals = listings.filter(site.listing_offset(url) == 0)
                self._draft.append_all(
                    bands_raw=tables["bands_raw"], listing_totals=totals
                )
                self._quarantine("bands_quarantine", listings)

        def append_bands() -> DataFrame:
            bands = materialize(tables["bands"])
            return self._add("bands", bands, bands, ["source_band_id", "name"])

        return run_concurrently(self._spark, append_bands, append_auxiliary_tables)[0]

    def _take_discographies(
        self, existing_bands: DataFrame, new_bands: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Ingest albums for new bands and changed pages. Return the requests and new albums."""
        existing_requests, new_requests = (
            crawl.discography_requests(bands, self._address)
            for bands in (existing_bands, new_bands)
        )
        requests = materialize(
            filter_by_keys(existing_requests, self._intake.due, ["url"])
            .union(new_requests)
            .distinct()
        )
        discographies = self._intake.parse(
            site.DISCOGRAPHY,
            self._intake.pages(requests),
            entries=pages.discography_entries(col("body")),
        )
        albums = extract.listed_albums(requests, discographies)
        new_albums, _ = run_concurrently(
            self._spark,
            lambda: self._add("albums", albums, requests, crawl.ALBUM_COLUMNS),
            lambda: self._quarantine("albums_quarantine", discographies),
        )
        return requests, new_albums

    def _take_album_pages(
        self, existing_albums: DataFrame, new_albums: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Ingest tracks and update ``failed_albums``. Return checked albums and finished URLs."""
        draft = self._draft
        due_pages = self._intake.due.withColumnRenamed("url", "album_url")
        affected_albums = filter_by_keys(
            existing_albums.select(*crawl.ALBUM_COLUMNS), due_pages, ["album_url"]
        )
        failures = draft.read("failed_albums", self._inherited.get("failed_albums"))
        progress = extract.TrackProgress(draft.read("finished_albums"), failures)
        # Materialize first, or hot key detection would recompute these joins, several per task.
        candidates = materialize(affected_albums.union(new_albums))
        albums = materialize(extract.get_pending_albums(candidates, progress))

        requests = albums.select(col("album_url").alias("url"), "listed")
        urls = requests.groupBy("url").agg(bool_or("listed").alias("asked"))
        attempted = self._intake.pages_including(requests)
        pages_to_parse = materialize(attempted.join(urls, "url").filter("asked OR due"))
        entries = pages.parse_track_entries(pages.extract_track_table(col("body")))
        parsed = self._intake.parse(site.ALBUM, pages_to_parse, entries=entries)
        parse_results = union_all(
            [parsed, pages_to_parse.filter(isnull("attempt"))]
        ).select(
            col("url").alias("album_url"),
            isnotnull("entries").alias("readable"),
            "entries",
        )

        def append_tracks() -> DataFrame:
            tracks = extract.listed_tracks(albums, parse_results)
            finished_urls, self.added["tracks"] = self._note_finished(tracks)
            if self.added["tracks"]:
                draft.append("tracks", tracks)
            return finished_urls

        finished_urls, *_ = run_concurrently(
            self._spark,
            append_tracks,
            lambda: extract.replace_failure_ledger(draft, albums, parse_results),
            lambda: self._quarantine(
                "tracks_quarantine", parsed.dropna(subset="entries")
            ),
        )
        return albums.filter("listed"), finished_urls

    def _work_list(
        self, requests: DataFrame, albums: DataFrame, finished_urls: DataFrame
    ) -> DataFrame:
        """Return the updated work list as ``(kind, url, attempts, failed_before)``.

        Listings and discographies stay pending until fetched, and albums until they have tracks.
        """
        draft, kind = self._draft, col("kind")
        listings = crawl.listing_requests(
            self._intake.record, draft.read("listing_totals")
        )
        requested = union_all(
            frame.withColumnRenamed("album_url", "url").select(
                lit(page_kind.name).alias("kind"), "url"
            )
            for page_kind, frame in zip(
                EXTRACT_BY_PAGE_KIND, [listings, requests, albums]
            )
        )
        finished_flags = finished_urls.select(
            col("album_url").alias("url"), lit(True).alias("finished")
        )
        is_complete = when(kind == site.ALBUM.name, col("finished")).otherwise(
            col("landed")
        )
        backlog = draft.read("work_list").filter(kind != site.LISTING.name)
        candidates = materialize(
            requested.union(backlog.select("kind", "url")).dropna().distinct()
        )
        pending = (
            candidates.join(self._intake.progress(candidates), "url", "left")
            .join(finished_flags, "url", "left")
            .filter(~is_complete.eqNullSafe(True))
            .select("kind", "url", zeroifnull("attempts").alias("attempts"))
        )
        failures = draft.read("failed_albums").withColumnRenamed("album_url", "url")
        return flag_matches(materialize(pending), failures, ["url"], "failed_before")

    def _add(
        self, table: str, incoming: DataFrame, bands: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append the distinct rows missing from an extract and return the new ``keys`` values.

        Every ``incoming`` row belongs to one of ``bands``, so only the existing rows for those
        bands need to be compared.
        """
        existing = filter_by_keys(self._draft.read(table), bands, ["source_band_id"])
        incoming = empty_text_to_null(incoming).unionByName(
            self._inherited.get(table, existing.limit(0))
        )
        tagged = incoming.withColumn("saved", lit(False)).unionByName(
            existing.withColumn("saved", lit(True))
        )
        any_saved = bool_or("saved").alias("saved")
        is_new = ~col("saved")
        deduplicated, self.added[table] = materialize_and_aggregate(
            tagged.groupBy(*incoming.columns).agg(any_saved), count_if(is_new)
        )
        if self.added[table]:
            self._draft.append(table, deduplicated.filter(is_new))
        return deduplicated.groupBy(*keys).agg(any_saved).filter(is_new).select(*keys)

    def _note_finished(self, tracks: DataFrame) -> tuple[DataFrame, int]:
        """Mark the tracks' album URLs as finished and return them with the total track count."""
        urls, track_count = materialize_and_aggregate(
            tracks.groupBy("album_url").count(), F.sum("count")
        )
        if track_count:
            self._draft.append("finished_albums", urls)
        return urls, track_count or 0

    def _quarantine(self, table: str, parsed: DataFrame) -> None:
        """Append rejected records from the parsed pages, skipping those already quarantined."""
        rejects = extract.page_rejects(parsed)
        if not rejects.isEmpty():
            self._draft.append(table, rejects.subtract(self._draft.read(table)))


def _to_utc_string(time: datetime) -> str:
    """Format a datetime as a UTC ISO 8601 string that sorts chronologically."""
    aware_time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
    return aware_time.astimezone(timezone.utc).isoformat(timespec="microseconds")
