"""Read input tables from a data directory.

A table is read from ``NAME.parquet`` unless a job has published it. The directory may itself be
the output of an extraction or a load, or contain those outputs in ``extracts`` and ``warehouse``.
A published table takes precedence regardless of file modification times, because it supersedes the
Parquet table it was seeded from.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from linernotes.operators.rows import empty_table
from linernotes.schemas import INPUT_TABLES, WAREHOUSE_HISTORY, WAREHOUSE_TABLES
from linernotes.sources.csv import extract_store
from linernotes.sources.filesystem import SharedPath
from linernotes.sources.store import TableStore

EXTRACT_NAMES = {
    "band_rows": "bands",
    "album_rows": "albums",
    "track_rows": "tracks",
    "failed_albums": "failed_albums",
}
# These distinguish a warehouse from an extract, since both have bands, albums and tracks.
_WAREHOUSE_ONLY_TABLES = ("countries", "band_genres", "album_actions")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if (published_df := read_published_table(spark, data_dir, name)) is not None:
        return published_df
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the output of a previous run, or return an empty DataFrame if it does not exist."""
    if SharedPath(spark, table_path(data_dir, name)).exists():
        return read_table(spark, data_dir, name)
    published_df = read_published_table(spark, data_dir, name)
    return (
        empty_table(spark, INPUT_TABLES[name]) if published_df is None else published_df
    )


def read_table_in_batches(
    spark: SparkSession, data_dir: str, name: str, files_per_piece: int = 20_000
) -> list[DataFrame]:
    """Read an input table as one or more batches of files, to be loaded sequentially."""
    df = read_table(spark, data_dir, name)
    files = sorted(map(unquote, df.inputFiles()))
    if (
        len(files) <= files_per_piece
        or read_published_table(spark, data_dir, name) is not None
    ):
        return [df]
    return [
        spark.read.schema(df.schema).parquet(*files[start : start + files_per_piece])
        for start in range(0, len(files), files_per_piece)
    ]


def files_fingerprint(*dfs: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    files = sorted({unquote(file) for df in dfs for file in df.inputFiles()})
    if not files:
        return "no files"
    files_df = dfs[0].sparkSession.read.format("binaryFile").load(files)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_published_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read the table's latest version published by an extraction or a load, or return ``None``."""
    in_warehouse = name.startswith("wh_")
    published_name = (
        name.removeprefix("wh_") if in_warehouse else EXTRACT_NAMES.get(name)
    )
    if published_name is None:
        return None
    for root in (data_dir, f"{data_dir}/{'warehouse' if in_warehouse else 'extracts'}"):
        warehouse = TableStore(spark, root, WAREHOUSE_TABLES | WAREHOUSE_HISTORY)
        snapshot = (warehouse if in_warehouse else extract_store(spark, root)).current()
        if (
            snapshot.has(published_name)
            and any(map(snapshot.has, _WAREHOUSE_ONLY_TABLES)) == in_warehouse
        ):
            return snapshot.read(published_name)
    return None
