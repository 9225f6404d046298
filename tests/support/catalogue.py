"""Helpers for writing test data directories and querying them with DuckDB instead of Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linernotes.queries.sql import load_statement
from linernotes.schemas import INPUT_TABLES


class Catalogue:
    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in INPUT_TABLES:
            path = folder / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(name)

    def rows(self, table):
        return self.query(f"SELECT * FROM {table}")

    def query(self, sql):
        return self._database.sql(sql).fetchall()

    def expected(self, name):
        """Return the DuckDB relation for one of the library's SQL statements."""
        return self._database.sql(load_statement(name))


def write_file(path: Path, table: str, rows):
    schema = to_arrow_schema(INPUT_TABLES[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables, files=3) -> Catalogue:
    """Write each input table as a directory of Parquet files. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_file(folder / f"{name}.parquet" / f"{part}.parquet", name, rows)
    return Catalogue(folder)
