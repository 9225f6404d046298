"""Expose a published warehouse as permanent views for SQL users in other sessions."""

from linernotes import schemas
from linernotes.sources.store import Snapshot

_JOINED_VIEWS = {
    "albums_vw": """
        SELECT band_id, album_id, album_name, album_type, year, review, album_url
        FROM {database}.albums JOIN {database}.bands USING (source_band_id, band_name)
    """,
    "band_countries_vw": """
        SELECT country_id, band_id
        FROM {database}.bands JOIN {database}.countries USING (country_id)
    """,
}


def register_views(warehouse: Snapshot, database: str) -> list[str]:
    """Register the four tables and two joins as views in ``database``, and return their names.

    No data is copied, and dropping a view deletes no data. The views persist for the lifetime of
    the catalog and are pinned to this warehouse version until they are re-registered. They are
    replaced one at a time, not atomically.
    """
    spark, database = warehouse.store.spark, _quote_identifier(database)
    views = {name: _table_query(warehouse, name) for name in schemas.WAREHOUSE_TABLES}
    views |= {
        name: query.format(database=database) for name, query in _JOINED_VIEWS.items()
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return [f"{database}.{name}" for name in views]


def _table_query(warehouse: Snapshot, name: str) -> str:
    """Build a query over all of a table's paths, or an empty, typed result if it has none."""
    schema = warehouse.store.schemas[name]
    if paths := warehouse.paths(name):
        scans = (
            f"SELECT {', '.join(schema.names)} FROM parquet.{_quote_identifier(path)}"
            for path in paths
        )
        return " UNION ALL ".join(scans)
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(nulls)} WHERE false"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
