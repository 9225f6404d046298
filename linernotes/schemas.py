"""Explicit schemas for every table that is read or written. Schema inference is never used.

``source_band_id`` and ``source_album_id`` are the catalogue site's ids; all other ids are internal.
``genre`` is a free-text description and ``genre_name`` is one normalised tag. ``phase_name`` is
``early``, ``mid``, ``later``, or null for a core genre that applies to every phase.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_id(id_column: str, schema: StructType) -> StructType:
    return StructType([StructField(id_column, LONG), *schema.fields])


# Raw inputs from the crawler and external suppliers. A null status means a connection error.
RESPONSES = table(url=TEXT, attempt=INT, status=INT, body=TEXT, fetched_at=TIME)
CSV_FILES = table(file_id=LONG, kind=TEXT, content=TEXT)

# Extracts.
RAW_BANDS = table(band=TEXT, country=TEXT, genre=TEXT, status=TEXT)
BAND_ROWS = table(
    source_band_id=LONG, name=TEXT, genre=TEXT, country=TEXT, status=TEXT, url=TEXT
)
ALBUM_ROWS = table(
    source_band_id=LONG,
    band_name=TEXT,
    source_album_id=LONG,
    album_name=TEXT,
    album_type=TEXT,
    year=TEXT,
    review=TEXT,
    album_url=TEXT,
)
TRACK_ROWS = table(
    source_band_id=LONG,
    band_name=TEXT,
    source_album_id=LONG,
    album_name=TEXT,
    album_url=TEXT,
    track_name=TEXT,
    track_number=INT,
    track_length=TEXT,
)
FAILED_ALBUMS = table(
    source_band_id=LONG, band_name=TEXT, album_id=LONG, album_name=TEXT, album_url=TEXT
)
WORK_LIST = table(kind=TEXT, url=TEXT, attempts=LONG, failed_before=BooleanType())

# Rejected input records, with their source and rejection reason.
QUARANTINE = table(origin=TEXT, reason=TEXT, record=TEXT)

# Staging.
STG_BANDS = table(
    stg_band_id=LONG,
    source_band_id=LONG,
    band_name=TEXT,
    genre=TEXT,
    country=TEXT,
    band_status=TEXT,
    band_url=TEXT,
)
STG_ALBUMS = table(
    stg_album_id=LONG,
    source_band_id=LONG,
    band_name=TEXT,
    source_album_id=LONG,
    album_name=TEXT,
    album_type=TEXT,
    year=INT,
    review=TEXT,
    album_url=TEXT,
)
STG_TRACKS = _with_id("stg_track_id", TRACK_ROWS)
STG_COUNTRIES = table(stg_country_id=LONG, country_name=TEXT)
STG_GENRES = table(stg_genre_id=LONG, genre_name=TEXT)
STG_BAND_GENRES = table(
    stg_band_genre_id=LONG, stg_band_id=LONG, genre_name=TEXT, phase_name=TEXT
)
GENRE_PAIR = table(stg_genre_id=LONG, related_stg_genre_id=LONG)
KEY_VIOLATIONS = table(table_name=TEXT, index_name=TEXT, key=TEXT, row_count=LONG)

# Warehouse.
COUNTRIES = table(country_id=LONG, country_name=TEXT, deleted=INT)
BANDS = table(
    band_id=LONG,
    source_band_id=LONG,
    band_name=TEXT,
    genre=TEXT,
    country_id=LONG,
    band_status=TEXT,
    band_url=TEXT,
    deleted=INT,
)
BAND_GENRES = table(band_id=LONG, genre_name=TEXT, phase_name=TEXT)
ALBUMS = table(
    album_id=LONG,
    source_band_id=LONG,
    band_name=TEXT,
    album_name=TEXT,
    album_type=TEXT,
    year=INT,
    review=TEXT,
    album_url=TEXT,
)
TRACKS = table(album_id=LONG, track_number=INT, track_name=TEXT, track_length=TEXT)
FORMER_BANDS = table(
    band_id=LONG, source_band_id=LONG, band_name=TEXT, survivor_id=LONG
)
BAND_VERSIONS = table(
    band_id=LONG,
    source_band_id=LONG,
    band_name=TEXT,
    genre=TEXT,
    country_name=TEXT,
    band_status=TEXT,
    band_url=TEXT,
    from_load=INT,
)

# Natural keys for a warehouse band and for one band's release. A renamed band gets a new row.
BAND_KEY = ["source_band_id", "band_name"]
RELEASE_KEY = ["source_band_id", "source_album_id"]

INPUT_TABLES = {
    "responses": RESPONSES,
    "csv_files": CSV_FILES,
    "band_rows": BAND_ROWS,
    "album_rows": ALBUM_ROWS,
    "track_rows": TRACK_ROWS,
    "failed_albums": FAILED_ALBUMS,
    "wh_countries": COUNTRIES,
    "wh_bands": BANDS,
    "wh_band_genres": BAND_GENRES,
    "wh_albums": ALBUMS,
}
EXTRACT_TABLES = {
    "bands_raw": RAW_BANDS,
    "bands": BAND_ROWS,
    "albums": ALBUM_ROWS,
    "tracks": TRACK_ROWS,
    "failed_albums": FAILED_ALBUMS,
    "work_list": WORK_LIST,
    "bands_quarantine": QUARANTINE,
    "albums_quarantine": QUARANTINE,
    "tracks_quarantine": QUARANTINE,
}
# Incremental crawl state, stored alongside the extracts so later rounds avoid reprocessing.
CRAWL_STATE_TABLES = {
    "attempts": table(
        url=TEXT, attempt=INT, status=INT, fetched_at=TIME, round_number=INT
    ),
    "minute_digests": table(minute=LONG, digest=TEXT),
    "listing_totals": table(url=TEXT, attempt=INT, total=LONG),
    "finished_albums": table(album_url=TEXT),
    "missing_pages": table(url=TEXT),
    "rounds": table(
        round_number=INT,
        kind=TEXT,
        new_attempts=LONG,
        changed_pages=LONG,
        saved_rows=LONG,
        parsed_pages=LONG,
        added_rows=LONG,
    ),
}
STAGING_TABLES = {
    "stg_bands": STG_BANDS,
    "stg_albums": STG_ALBUMS,
    "stg_tracks": STG_TRACKS,
    "stg_countries": STG_COUNTRIES,
    "stg_band_genres": STG_BAND_GENRES,
    "stg_genres": STG_GENRES,
    "stg_genre_combos": _with_id("stg_genre_combination_id", GENRE_PAIR),
    "stg_genre_permutations": _with_id("stg_genre_permutation_id", GENRE_PAIR),
}
STAGING_REPORTS = {
    "bands_quarantine": QUARANTINE,
    "albums_quarantine": QUARANTINE,
    "tracks_quarantine": QUARANTINE,
    "key_violations": KEY_VIOLATIONS,
}
WAREHOUSE_TABLES = {
    "countries": COUNTRIES,
    "bands": BANDS,
    "band_genres": BAND_GENRES,
    "albums": ALBUMS,
}
WAREHOUSE_REPORTS = {
    "bands_quarantine": QUARANTINE,
    "band_actions": table(band_id=LONG, action=TEXT),
}
# Tables that reference album ids and are invalidated when a load reassigns those ids.
WAREHOUSE_RELEASES = {
    "tracks": TRACKS,
    "album_actions": table(album_id=LONG, action=TEXT),
    "albums_quarantine": QUARANTINE,
    "tracks_quarantine": QUARANTINE,
}
# Tables that reference band ids and are invalidated by the next full load.
WAREHOUSE_HISTORY = {
    "former_bands": FORMER_BANDS,
    "band_versions": BAND_VERSIONS,
    "quarantine_history": StructType([*QUARANTINE, *table(load=INT)]),
}
