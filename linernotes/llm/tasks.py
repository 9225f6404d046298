"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import linernotes
from linernotes.llm.columns import sanitise_text
from linernotes.llm.vectors import runs
from linernotes.sources.filesystem import SharedPath
from linernotes.sources.scratch import materialize, new_folder

TEXT_BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def store(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Materialize ``df`` and have Spark clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, bucket_by)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, whether or not the executors have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(linernotes.__file__).parent
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        archive_path = f"{new_folder(spark, 'library')}/linernotes-{uuid4().hex}.zip"
        SharedPath(spark, archive_path).create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_unused_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so idle Python workers do not retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on groups of bounded size, releasing unused memory after each group."""
    return groups.applyInArrow(
        lambda table: _call_and_release_memory(func, table), schema
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply ``func`` to each pair, as in ``map_groups``."""
    cogrouped = left.cogroup(right)
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _call_and_release_memory(func, lhs, rhs), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Flat-map each row to Arrow tables. Intended for rows that each hold a block of data."""

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for table in func(batch[i : i + 1]):
                    yield from table.to_batches()

    return map_batches(df, process_rows, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, returning one value per text."""
    ship_library(SparkSession.active())

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[chunk]) for chunk in batch_texts_by_bytes(texts)]
        )
        release_unused_memory()
        return values

    return apply_in_batches(sanitise_text(text))


def batch_texts_by_bytes(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that split ``texts`` into batches of about ``batch_bytes`` bytes."""
    return runs(pc.binary_length(texts).to_numpy(), batch_bytes)


def _call_and_release_memory(
    func: Callable[..., pa.Table], *tables: pa.Table
) -> pa.Table:
    result = func(*tables)
    release_unused_memory()
    return result
