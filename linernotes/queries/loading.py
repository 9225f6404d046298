"""Load the extracts into the staging tables and the warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators.rows import Screened
from linernotes.plans import (
    database,
    end_to_end,
    extract,
    genre_pairs,
    history,
    releases,
    renames,
    reports,
    staging,
    tracks,
    warehouse,
)
from linernotes.schemas import STAGING_TABLES
from linernotes.site import DEFAULT_SITE
from linernotes.sources.csv import extract_store
from linernotes.sources.jdbc import configured_database
from linernotes.sources.scratch import materialize, new_folder
from linernotes.sources.store import Draft, TableStore
from linernotes.sources.tables import (
    read_published_table,
    read_optional_table,
    read_table,
    read_table_in_batches,
    read_tables,
)


def stage_bands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``stg_bands`` with deduplicated band rows, assigning surrogate keys."""
    bands = read_table(spark, data_dir, "band_rows")
    return _replace_staged("stg_bands", staging.stage_bands(bands), output)


def stage_albums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``stg_albums`` with deduplicated, typed album rows, assigning surrogate keys."""
    albums = read_table(spark, data_dir, "album_rows")
    return _replace_staged("stg_albums", staging.stage_albums(albums), output)


def stage_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``stg_tracks``, loading the extract in batches with consecutive ids."""
    with _staging_store(spark, output).publish() as draft:
        staging.load_tracks(_read_track_batches(spark, data_dir), draft)
    return draft.read("stg_tracks")


def dim_countries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``stg_countries`` with the bands' countries, assigning ids in sorted order."""
    bands = read_table(spark, data_dir, "band_rows")
    return _replace_staged("stg_countries", staging.stage_countries(bands), output)


def dim_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``stg_genres`` with the bands' parsed genres, assigning ids in sorted order."""
    tags = staging.tag_rows(
        staging.tagged_descriptions(read_table(spark, data_dir, "band_rows"))
    )
    return _replace_staged("stg_genres", staging.stage_genres(tags), output)


def band_genres_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged band's tags with their genre ids, and register ``band_genres_vw``."""
    stg_bands = materialize(
        staging.stage_bands(read_table(spark, data_dir, "band_rows"))
    )
    tags = materialize(staging.band_tags(stg_bands, "stg_band_id"))
    return staging.band_genres_view(tags, staging.stage_genres(tags))


def genre_combinations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    distinct_genres: bool = False,
) -> DataFrame:
    """Overwrite ``stg_genre_combos`` with one edge per pair of a band's tags."""
    edges = genre_pairs.combinations(_edge_counts(spark, data_dir, distinct_genres))
    return _replace_staged("stg_genre_combos", edges, output)


def genre_permutations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    distinct_genres: bool = False,
) -> DataFrame:
    """Overwrite ``stg_genre_permutations`` with both directed edges per pair of a band's tags."""
    edges = genre_pairs.permutations(_edge_counts(spark, data_dir, distinct_genres))
    return _replace_staged("stg_genre_permutations", edges, output)


def stage_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the saved extracts as CSV, build all eight staging tables, and validate their keys."""
    root = output or new_folder(spark, "catalog")
    bands, albums, track_rows = read_tables(
        spark, data_dir, "band_rows", "album_rows", "track_rows"
    )
    with extract_store(spark, f"{root}/extracts").publish() as extracts:
        extracts.replace_all(bands=bands, albums=albums, tracks=track_rows)
    staged = staging.stage_catalog(
        extracts.paths("bands"),
        extracts.paths("albums"),
        extracts.paths("tracks"),
        staging.staging_store(spark, f"{root}/staging"),
    )
    return staging.staging_summary(staged)


def tracks_clustered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tracks clustered for fast band or album lookups, and summarise the output."""
    track_rows = read_table(spark, data_dir, "track_rows")
    clustered = tracks.write_clustered_tracks(
        track_rows, output or new_folder(spark, "clustered")
    )
    return tracks.track_list_sizes(clustered)


def database_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all eight staging tables to the configured database and reconcile the copies."""
    target_db = configured_database(spark)
    with _staging_store(spark, output).publish() as draft:
        _stage_bands_and_albums(data_dir, draft, pairs=True)
        staging.load_tracks(_read_track_batches(spark, data_dir), draft)
    database.export_tables(target_db, draft, list(STAGING_TABLES))
    return database.reconcile(target_db, draft, list(STAGING_TABLES))


def database_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the extracts in the configured database, load its warehouse, and return the bands."""
    root = output or new_folder(spark, "catalog")
    target_db = configured_database(spark)
    with _staging_store(spark, f"{root}/staging").publish() as draft:
        _stage_bands_and_albums(data_dir, draft, pairs=False)
    table_names = [
        "stg_bands",
        "stg_albums",
        "stg_countries",
        "stg_genres",
        "stg_band_genres",
    ]
    database.export_tables(target_db, draft, table_names)
    database.load_warehouse(target_db, _warehouse_store(spark, f"{root}/warehouse"))
    return database.tagged_bands(target_db)


def database_genre_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    distinct_genres: bool = False,
) -> DataFrame:
    """Stage tags in the configured database, derive genre pairs from its view, and count them."""
    target_db = configured_database(spark)
    with _staging_store(spark, output).publish() as draft:
        draft.replace(
            "stg_bands", staging.stage_bands(read_table(spark, data_dir, "band_rows"))
        )
        staging.derive_from_bands(draft, pairs=False)
    database.export_tables(target_db, draft, database.TAG_TABLES)
    database.derive_genre_pairs(target_db, distinct_genres)
    return database.genre_pair_counts(target_db)


def countries_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge countries into the warehouse, inserting new ones and soft-deleting missing ones."""
    bands, countries = read_tables(spark, data_dir, "band_rows", "wh_countries")
    staged = materialize(staging.country_names(bands))
    with _warehouse_store(spark, output).publish() as draft:
        merged = warehouse.merge_countries(
            draft.read("countries", seed=countries), staged
        )
        draft.replace("countries", merged)
    return merged


def band_genres_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the band-genre bridge table from a new extract, preserving existing band ids."""
    band_rows, wh_bands = read_tables(spark, data_dir, "band_rows", "wh_bands")
    stg_bands = materialize(staging.stage_bands(band_rows))
    tags = staging.band_tags(stg_bands, "stg_band_id")
    valid_bands = warehouse.screen_bands(stg_bands).accepted
    with _warehouse_store(spark, output).publish() as draft:
        bridge = warehouse.bridge_rows(
            tags, valid_bands, draft.read("bands", seed=wh_bands)
        )
        draft.replace("band_genres", bridge)
    return draft.read("band_genres")


def warehouse_full_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full warehouse load from the extracts and return bands with their tags and albums."""
    snapshot = warehouse.load_full(
        _staged_extracts(spark, data_dir), _warehouse_store(spark, output)
    )
    return warehouse.band_overview(snapshot)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the extracts into the existing warehouse and return each band's merge action."""
    existing = warehouse.Dimensions(
        *read_tables(spark, data_dir, "wh_countries", "wh_bands")
    )
    staged = _staged_extracts(spark, data_dir)
    snapshot = warehouse.load_incremental(
        staged, _warehouse_store(spark, output), existing
    )
    return warehouse.last_load(snapshot)


def band_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the saved bands, then those from the listing pages, and return all band versions.

    Loads already recorded in the history in ``output`` are skipped. A warehouse without history
    is treated as load 0. Subsequent incremental loads append to the history.
    """
    existing = warehouse.Dimensions(
        *read_tables(spark, data_dir, "wh_countries", "wh_bands")
    )
    saved_bands, responses = read_tables(spark, data_dir, "band_rows", "responses")
    albums = read_optional_table(spark, data_dir, "album_rows")
    store = _warehouse_store(spark, output)
    readers = {
        "saved": lambda: saved_bands,
        "listed": lambda: extract.band_tables(responses)["bands"],
    }
    for label, read_bands in readers.items():
        if label not in history.recorded_loads(store.current()):
            staged = warehouse.Staged.from_extracts(read_bands(), albums)
            warehouse.load_incremental(
                staged, store, existing, keep_history=True, label=label
            )
    return history.band_versions(store.current())


def warehouse_release_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge albums into the warehouse, preserving their ids, and load tracks keyed by those ids."""
    albums, track_rows, wh_albums = read_tables(
        spark, data_dir, "album_rows", "track_rows", "wh_albums"
    )
    staged = staging.stage_albums(albums), staging.screen_tracks(track_rows)
    return releases.last_release_load(
        releases.load_releases(*staged, _warehouse_store(spark, output), wh_albums)
    )


def merge_renamed_bands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each renamed band's rows into its latest record and return bands with former names."""
    table_names = ("bands", "band_genres", "albums")
    seeds = {name: read_table(spark, data_dir, f"wh_{name}") for name in table_names}
    seeds["former_bands"] = read_published_table(spark, data_dir, "wh_former_bands")
    return renames.summarize_merged_bands(
        renames.merge_renamed_bands(_warehouse_store(spark, output), seeds)
    )


def refresh_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the extracts into the warehouse, publish all reports, and return their key metrics."""
    root = output or new_folder(spark, "catalog")
    existing = warehouse.Dimensions(
        *read_tables(spark, data_dir, "wh_countries", "wh_bands")
    )
    store = _warehouse_store(spark, f"{root}/warehouse")
    snapshot = warehouse.load_incremental(
        _staged_extracts(spark, data_dir), store, existing
    )
    all_bands_settings = reports.ReportSettings(
        changed_genre_limit=None, timeline_band_id=None
    )
    tables = reports.Warehouse.from_snapshot(snapshot)
    return reports.key_figures(
        reports.publish_reports(tables, f"{root}/reports", all_bands_settings)
    )


def track_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the track fact table with band, country and album attributes, partitioned by decade."""
    tables = read_tables(
        spark, data_dir, "track_rows", "wh_bands", "wh_countries", "wh_albums"
    )
    facts = tracks.track_facts(*tables)
    return tracks.write_track_facts(facts, output or new_folder(spark, "facts"))


def catalog_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = DEFAULT_SITE,
    incremental: bool = False,
) -> DataFrame:
    """Extract, stage, load and report on the crawl responses; return genre counts by country."""
    responses = read_table(spark, data_dir, "responses")
    root = output or new_folder(spark, "catalog")
    return end_to_end.build_catalog(responses, root, site, incremental)[
        "country_genre_counts"
    ]


def _staging_store(spark: SparkSession, output: str | None) -> TableStore:
    return staging.staging_store(spark, output or new_folder(spark, "staging"))


def _warehouse_store(spark: SparkSession, output: str | None) -> TableStore:
    return warehouse.warehouse_store(spark, output or new_folder(spark, "warehouse"))


def _replace_staged(table_name: str, df: DataFrame, output: str | None) -> DataFrame:
    with _staging_store(df.sparkSession, output).publish() as draft:
        draft.replace(table_name, df)
    return draft.read(table_name)


def _stage_bands_and_albums(data_dir: str, draft: Draft, pairs: bool) -> None:
    bands, albums = read_tables(draft.store.spark, data_dir, "band_rows", "album_rows")
    draft.replace_all(
        stg_bands=staging.stage_bands(bands), stg_albums=staging.stage_albums(albums)
    )
    staging.derive_from_bands(draft, pairs=pairs)


def _read_track_batches(spark: SparkSession, data_dir: str) -> Iterable[Screened]:
    return map(
        staging.screen_tracks, read_table_in_batches(spark, data_dir, "track_rows")
    )


def _staged_extracts(spark: SparkSession, data_dir: str) -> warehouse.Staged:
    return warehouse.Staged.from_extracts(
        *read_tables(spark, data_dir, "band_rows", "album_rows")
    )


def _edge_counts(
    spark: SparkSession, data_dir: str, distinct_genres: bool
) -> DataFrame:
    tags = read_table(spark, data_dir, "wh_band_genres")
    return genre_pairs.edge_counts(
        tags, "band_id", staging.stage_genres(tags), distinct_genres
    )
