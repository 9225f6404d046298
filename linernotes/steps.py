"""Commands that run individual pipeline stages on the output of a previous job."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators.rows import row_counts
from linernotes.plans import database, reports, staging, tracks, views, warehouse
from linernotes.sources.csv import LAYOUTS, extract_store
from linernotes.sources.jdbc import configured_database
from linernotes.sources.store import Snapshot, TableStore


def stage_files(
    spark: SparkSession, extracts: str, output: str, id_prefix: str = "source"
) -> DataFrame:
    """Stage an extraction's output, or a directory with bands.csv, albums.csv and tracks.csv."""
    snapshot = extract_store(spark, extracts).current()
    band_paths, album_paths, track_paths = (
        (
            snapshot.paths(layout.kind)
            if snapshot.version
            else [f"{extracts}/{layout.kind}.csv"]
        )
        for layout in LAYOUTS
    )
    column_mapping = {
        f"{id_prefix}_{name}": f"source_{name}" for name in ("band_id", "album_id")
    }
    store = staging.staging_store(spark, output)
    staged = staging.stage_catalog(
        band_paths, album_paths, track_paths, store, track_headers=column_mapping
    )
    return staging.staging_summary(staged)


def load_staged(
    spark: SparkSession, staged: str, output: str, incremental: bool = False
) -> DataFrame:
    """Load the warehouse from published staging tables and return band counts by action."""
    tables = warehouse.Staged.from_snapshot(
        _require_snapshot(staging.staging_store(spark, staged))
    )
    load = warehouse.load_incremental if incremental else warehouse.load_full
    snapshot = load(tables, warehouse.warehouse_store(spark, output))
    return snapshot.read("band_actions").groupBy("action").count()


def load_from_database(spark: SparkSession, output: str) -> DataFrame:
    """Load the configured database's warehouse from its existing staging tables."""
    target_db = configured_database(spark)
    database.load_warehouse(target_db, warehouse.warehouse_store(spark, output))
    return database.tagged_bands(target_db)


def query_database(spark: SparkSession, sql: str, split_by: str = "") -> DataFrame:
    """Run SQL in the configured database, optionally reading the result in parallel."""
    return configured_database(spark).query(sql, *split_by.replace(",", " ").split())


def query_warehouse(spark: SparkSession, loaded: str, sql: str) -> DataFrame:
    """Run Spark SQL over a published warehouse's four tables and two views."""
    snapshot = _require_snapshot(warehouse.warehouse_store(spark, loaded))
    reports.define_views(reports.Warehouse.from_snapshot(snapshot))
    return spark.sql(sql)


def register_warehouse(
    spark: SparkSession, loaded: str, schema: str = "linernotes"
) -> DataFrame:
    """Register a published warehouse's tables and views as permanent views in the catalog."""
    view_names = views.register_views(
        _require_snapshot(warehouse.warehouse_store(spark, loaded)), schema
    )
    return row_counts({name: spark.table(name) for name in view_names}, "view")


def lookup_tracks(
    spark: SparkSession,
    clustered: str,
    source_band_id: int,
    source_album_id: int | None = None,
) -> DataFrame:
    """Look up the tracks of a band, or of one of its albums, in the output of tracks_clustered."""
    _require_snapshot(tracks.clustered_store(spark, clustered))
    return tracks.find_tracks(spark, clustered, source_band_id, source_album_id)


def _require_snapshot(store: TableStore) -> Snapshot:
    """Return the current snapshot, raising an error if nothing has been published.

    Otherwise a mistyped path would be treated as empty input, which would empty the warehouse.
    """
    snapshot = store.current()
    if not snapshot.version:
        raise FileNotFoundError(f"nothing has been published under {store.root}")
    return snapshot
