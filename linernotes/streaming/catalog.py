"""Streaming jobs that maintain the catalogue tables: bands, tracks and genre counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.types import ArrayType, StructType

from linernotes import schemas, site
from linernotes.functions import pages
from linernotes.functions.genres import DEFAULT_RULES, GenreRules, parse_genre_tags
from linernotes.operators.joins import balanced_join
from linernotes.operators.rows import first_per_group
from linernotes.plans import crawl, extract
from linernotes.schemas import INT, LONG, TEXT, TIME, table
from linernotes.sources.keyed import KeyedTable
from linernotes.sources.scratch import materialize
from linernotes.sources.store import Draft, TableStore
from linernotes.streaming.job import StreamJob, deduplicate_stream

_OBSERVATION_SCHEMA = table(
    first_seen=TIME, last_seen=TIME, page_url=TEXT, attempt=INT, position=INT
)
_BANDS_SCHEMA = StructType([*schemas.BAND_ROWS, *_OBSERVATION_SCHEMA])
_TRACK_ENTRY_SCHEMA = table(
    track_name=TEXT, track_number=INT, track_length=TEXT, verdict=TEXT
)
_ALBUMS_SCHEMA = StructType(
    [
        *(schemas.ALBUM_ROWS[name] for name in crawl.ALBUM_COLUMNS),
        *table(status=INT, attempt=INT, entries=ArrayType(_TRACK_ENTRY_SCHEMA)),
    ]
)
_QUARANTINE_SCHEMA = StructType([*schemas.QUARANTINE, *table(attempt=INT)])
_GENRE_COUNTS_SCHEMA = table(country=TEXT, genre_name=TEXT, band_count=LONG)


def band_upsert(responses: DataFrame, root: str) -> StreamJob:
    """Build a job that upserts each band's latest record, with first- and last-seen timestamps.

    The latest record is determined by the page data, never by arrival order. Unparseable pages and
    rejected entries are written to the ``quarantine`` table once per fetch attempt, even if that
    attempt is delivered more than once.
    """

    def add_batch(batch_df: DataFrame, draft: Draft) -> None:
        attempts_df = first_per_group(batch_df, ["url", "attempt"], ["fetched_at"])
        entries = pages.listing_entries(col("body")).alias("entries")
        listings_df = materialize(
            attempts_df.select("url", "attempt", "fetched_at", entries)
        )
        observations_df = (
            extract.listing_entries(listings_df)
            .filter(col("verdict") == pages.OK)
            .withColumns(
                {"first_seen": col("fetched_at"), "last_seen": col("fetched_at")}
            )
            .select(*extract.band_columns(), *_OBSERVATION_SCHEMA.names)
        )
        rejected_df = extract.page_rejects(listings_df, "attempt").subtract(
            draft.read("quarantine")
        )
        draft.append_all(
            bands=_get_latest_bands(observations_df), quarantine=rejected_df
        )

    return StreamJob(
        responses.filter(crawl.is_successful() & site.LISTING.matches(col("url"))),
        TableStore(
            responses.sparkSession,
            root,
            {"bands": _BANDS_SCHEMA, "quarantine": _QUARANTINE_SCHEMA},
        ),
        add_batch,
        table="bands",
        merge=_get_latest_bands,
        present=lambda bands_df: bands_df.drop("page_url", "attempt", "position"),
    )


def build_track_ingest_job(
    responses: DataFrame,
    albums_df: DataFrame,
    tracks_df: DataFrame,
    root: str,
    version: str | None = None,
) -> StreamJob:
    """Build a job that ingests tracks from incoming pages for albums with no rows in ``tracks_df``.

    Each album row holds its full track list, so a later attempt replaces the list atomically.
    ``failed_albums`` derives the job's failures from the same rows. Pending albums are
    hash-partitioned by URL, and a micro-batch reads only the partitions that contain its URLs.

    ``version`` is any string that changes whenever ``albums_df`` or ``tracks_df`` does. If set,
    pending albums are persisted under ``root``, and a restart with the same version reads neither
    input table.
    """
    spark = responses.sparkSession
    find_pending_albums = partial(crawl.unfinished_albums, albums_df, tracks_df)
    if version is None:
        pending_albums = KeyedTable.store(find_pending_albums(), "album_url")
    else:
        pending_path = f"{root}/unfinished_albums"
        pending_albums = KeyedTable.keep(
            spark, pending_path, version, find_pending_albums, "album_url"
        )

    def add_batch(batch_df: DataFrame, draft: Draft) -> None:
        pending_df = materialize(
            pending_albums.matching(batch_df.withColumnRenamed("url", "album_url"))
        )
        entries = pages.parse_track_entries(col("table")).alias("entries")
        parsed_df = extract.album_pages(pending_df, batch_df).select(
            "album_url", "status", "attempt", entries
        )
        draft.append("albums", balanced_join(pending_df, parsed_df, ["album_url"]))

    def merge(changes_df: DataFrame) -> DataFrame:
        return crawl.best_responses(changes_df, crawl.ALBUM_COLUMNS)

    def extract_tracks(merged_df: DataFrame) -> DataFrame:
        return extract.accepted_entries(merged_df).select(*schemas.TRACK_ROWS.names)

    store = TableStore(spark, root, {"albums": _ALBUMS_SCHEMA})
    return StreamJob(responses, store, add_batch, "albums", merge, extract_tracks)


def failed_albums(job: StreamJob) -> DataFrame:
    """Return albums with responses but no parseable page yet in a ``build_track_ingest_job`` job."""
    failed_df = job.merged().filter(col("entries").isNull())
    return failed_df.select(*crawl.ALBUM_COLUMNS).toDF(*schemas.FAILED_ALBUMS.names)


def genre_counts(
    bands_df: DataFrame, root: str, rules: GenreRules = DEFAULT_RULES
) -> StreamJob:
    """Build a job that maintains exact distinct band counts per country and genre."""
    with_country_df = bands_df.filter(col("country") != "")
    genre_name = explode(parse_genre_tags(col("genre"), rules)["genre_name"])
    tags_df = with_country_df.select(
        "country", "source_band_id", genre_name.alias("genre_name")
    )

    def merge(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("country", "genre_name").agg(
            F.sum("band_count").alias("band_count")
        )

    def add_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append("genre_counts", merge(batch_df.withColumn("band_count", lit(1))))

    store = TableStore(
        bands_df.sparkSession, root, {"genre_counts": _GENRE_COUNTS_SCHEMA}
    )
    return StreamJob(
        deduplicate_stream(tags_df), store, add_batch, "genre_counts", merge
    )


def _get_latest_bands(sightings: DataFrame) -> DataFrame:
    order_columns = ["last_seen", "page_url", "attempt", "position"]
    latest = F.max(struct(*order_columns, *schemas.BAND_ROWS.names[1:]))
    return (
        sightings.groupBy("source_band_id")
        .agg(F.min("first_seen").alias("first_seen"), latest.alias("latest"))
        .select("source_band_id", "first_seen", "latest.*")
        .select(*_BANDS_SCHEMA.names)
    )
