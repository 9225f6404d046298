"""Upsert staged albums into the warehouse with stable surrogate ids, and load their tracks.

An album is one band's release, keyed by ``source_band_id`` and ``album_url``. The loads in
``plans.warehouse`` regenerate album ids on every run. This load preserves them, so that tracks and
external systems can reference them, and never reuses the id of a deleted album.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from linernotes import schemas
from linernotes.operators.joins import balanced_join, many_to_many_join, filter_by_keys
from linernotes.operators.numbering import add_sequential_ids
from linernotes.operators.rows import Screened, screen
from linernotes.session import run_concurrently
from linernotes.sources.scratch import materialize, scratch_scope
from linernotes.sources.store import Draft, Snapshot, TableStore

ALBUM_KEY = ["source_band_id", "album_url"]
ALBUM_ATTRIBUTES = ["band_name", "album_name", "album_type", "year", "review"]
TRACK_ATTRIBUTES = schemas.TRACKS.names[1:]


def load_releases(
    stg_albums: DataFrame,
    tracks: Screened,
    store: TableStore,
    seed: DataFrame | None = None,
) -> Snapshot:
    """Upsert the albums and overwrite the tracks, publishing both atomically.

    The first load can start from ``seed``, the albums of an external warehouse. Rejected rows are
    written to ``albums_quarantine`` and ``tracks_quarantine``.
    """
    with scratch_scope(), store.publish() as draft:
        existing = draft.read("albums", seed)
        staged, deduplicated, max_id = run_concurrently(
            store.spark,
            lambda: validate_albums(materialize(stg_albums)),
            lambda: deduplicate_albums(existing),
            lambda: highest_album_id(draft, existing),
        )
        merged = materialize(
            merge_albums(deduplicated.accepted, staged.accepted, max_id + 1)
        )
        assigned_tracks = assign_tracks_to_albums(tracks.accepted, merged)
        draft.replace_all(
            albums=merged,
            album_actions=merged,
            albums_quarantine=staged.rejected.union(deduplicated.rejected),
            tracks=assigned_tracks.accepted,
            tracks_quarantine=tracks.rejected.union(assigned_tracks.rejected),
        )
    return draft


def validate_albums(stg_albums: DataFrame) -> Screened:
    """Quarantine staged rows with a null URL, and all rows that share an album key."""
    conflicts = _duplicate_keys(stg_albums, "stg_album_id").drop("first_id")
    joined = balanced_join(stg_albums, conflicts, ALBUM_KEY, "left")
    reason = when(isnull("album_url"), "no_url").when(
        isnotnull("rows"), "conflicting_rows"
    )
    validated = screen(joined, col("album_url"), reason)
    return Screened(validated.accepted.select(*stg_albums.columns), validated.rejected)


def deduplicate_albums(albums: DataFrame) -> Screened:
    """Keep the row with the lowest id per album. Rejected duplicates record it as ``first_id``."""
    joined = balanced_join(
        albums, _duplicate_keys(albums, "album_id"), ALBUM_KEY, "left"
    )
    reason = when(col("album_id") > col("first_id"), "repeated_album")
    validated = screen(joined, col("album_url"), reason)
    return Screened(validated.accepted.select(*albums.columns), validated.rejected)


def highest_album_id(draft: Draft, albums: DataFrame) -> int:
    """Update and return the album id high-water mark stored in the draft's notes."""
    current_max_id = albums.agg(F.max("album_id")).first()[0] or 0
    draft.notes["highest_album_id"] = max(
        current_max_id, draft.notes.get("highest_album_id", 0)
    )
    return draft.notes["highest_album_id"]


def merge_albums(existing: DataFrame, incoming: DataFrame, start_id: int) -> DataFrame:
    """Upsert ``incoming`` and return all albums, marked ``inserted``, ``updated`` or ``kept``.

    Album keys must be unique in both inputs. Matched albums take all staged values, even nulls.
    """
    staged = incoming.select(*ALBUM_KEY, struct(*ALBUM_ATTRIBUTES).alias("update"))
    update = col("update")
    merged_columns = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in ALBUM_ATTRIBUTES
    }
    action = when(isnull("album_id"), "inserted").when(update.isNull(), "kept")
    merged = materialize(
        existing.join(staged, ALBUM_KEY, "full")
        .withColumns({**merged_columns, "action": action.otherwise("updated")})
        .select(*schemas.ALBUMS.names, "action")
    )
    inserts = merged.filter(isnull("album_id")).drop("album_id")
    inserts_with_ids = add_sequential_ids(inserts, "album_id", ALBUM_KEY, start_id)
    return merged.filter(isnotnull("album_id")).unionByName(inserts_with_ids)


def assign_tracks_to_albums(tracks: DataFrame, albums: DataFrame) -> Screened:
    """Join distinct tracks to albums on URL, regardless of the band they were saved under.

    Tracks with no matching album are quarantined.
    """
    distinct_tracks = materialize(
        tracks.select("album_url", *TRACK_ATTRIBUTES).distinct()
    )
    album_ids = albums.select("album_url", "album_id")
    unmatched_urls = materialize(
        _distinct_album_urls(distinct_tracks).subtract(_distinct_album_urls(album_ids))
    )
    orphans = filter_by_keys(tracks, unmatched_urls, ["album_url"]).union(
        tracks.filter(isnull("album_url"))
    )
    return Screened(
        many_to_many_join(distinct_tracks, album_ids, ["album_url"]).select(
            *schemas.TRACKS.names
        ),
        screen(orphans, col("album_url"), lit("no_album")).rejected,
    )


def last_release_load(warehouse: Snapshot) -> DataFrame:
    """Return every album with its ``action`` from the latest load and its ``track_count``."""
    counts = (
        warehouse.read("tracks")
        .groupBy("album_id")
        .agg(count("*").alias("track_count"))
    )
    return (
        warehouse.read("albums")
        .join(warehouse.read("album_actions"), "album_id")
        .join(counts, "album_id", "left")
        .fillna({"track_count": 0})
    )


def _duplicate_keys(albums: DataFrame, id_column: str) -> DataFrame:
    """Return ``(*ALBUM_KEY, rows, first_id)`` for album keys that occur more than once."""
    key_counts = albums.groupBy(*ALBUM_KEY).agg(
        count("*").alias("rows"), F.min(id_column).alias("first_id")
    )
    return materialize(key_counts.filter(col("rows") > 1))


def _distinct_album_urls(df: DataFrame) -> DataFrame:
    return df.select("album_url").distinct()
