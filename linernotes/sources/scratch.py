"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, prevents nondeterministic values from being
recomputed, and gives the optimizer an actual size for planning downstream queries.
"""

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from linernotes.session import is_local, shuffle_partitions
from linernotes.sources.filesystem import SharedPath

# Spark chooses broadcast joins by file size. Dictionary encoding is disabled because it can shrink
# repetitive rows without limit, whereas Snappy alone compresses about 20x at best. Rows may be
# megabytes each, so the writer checks the page size starting from the first row.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope_tables: ContextVar[list[SharedPath] | None] = ContextVar(
    "scope_tables", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="linernotes-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/linernotes-{app_id}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, bucket_by: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the checkpoint directory and return a DataFrame that reads it back.

    Bucketing avoids a shuffle in joins and aggregations on ``bucket_by``. Each task writes one
    file per bucket it has rows for, so each should hold few distinct values of that column.
    Setting ``partition_by`` enables partition pruning for filters on that column.
    """
    spark = df.sparkSession
    path = new_folder(spark, "scratch")
    writer = df.write.format("parquet").options(**_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if bucket_by:
        # Bucketing requires a catalog table. The DataFrame retains the bucket spec after the drop.
        table_name = f"linernotes_scratch_{uuid4().hex}"
        writer.bucketBy(shuffle_partitions(spark), bucket_by).saveAsTable(
            table_name, path=path
        )
        materialized_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
    else:
        writer.save(path)
        materialized_df = spark.read.schema(df.schema).parquet(path)
    if (scope_paths := _scope_tables.get()) is not None:
        scope_paths.append(SharedPath(spark, path))
    _materialized_paths[materialized_df] = [path]
    return materialized_df


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union materialized DataFrames that share a schema, using a single file scan."""
    paths = [path for df in dfs for path in _materialized_paths[df]]
    union_df = dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*paths)
    _materialized_paths[union_df] = paths
    return union_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored.

    Call this only after all downstream results have been written.
    """
    for df in dfs:
        for path in _materialized_paths.pop(df, []):
            SharedPath(df.sparkSession, path).delete_tree()


def materialize_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate one aggregate expression over the result."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows. The count reads only the Parquet footers."""
    return materialize_and_aggregate(df, count("*"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables that ``materialize`` writes inside the block and delete them on exit.

    Use this for jobs that write all their results elsewhere before the block ends.
    """
    scope_paths: list[SharedPath] = []
    token = _scope_tables.set(scope_paths)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for path in scope_paths:
            path.delete_tree()
