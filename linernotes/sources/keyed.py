"""A hash-partitioned table that supports key lookups without a full scan."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linernotes.operators.joins import filter_by_keys
from linernotes.sources.scratch import (
    materialize,
    materialize_and_count,
    drop_materialized,
)
from linernotes.sources.store import TableStore

ROWS_PER_PARTITION = 50_000
# The driver lists every partition directory once, so cap the count and let partitions grow instead.
MAX_PARTITIONS = 1 << 15
MIN_PARTITIONS = 16

_PARTITION_COLUMN = "key_partition"


@dataclass(frozen=True)
class KeyedTable:
    """A materialized table, hash-partitioned by key with one directory per partition."""

    rows: DataFrame
    key: str
    partitions: int

    @classmethod
    def store(
        cls, frame: DataFrame, key: str, rows_per_partition: int = ROWS_PER_PARTITION
    ) -> "KeyedTable":
        """Materialize ``frame`` partitioned by key hash. Several tasks write a skewed partition."""
        with _partitioned_by_key(frame, key, rows_per_partition) as (
            df,
            num_partitions,
        ):
            return cls(
                materialize(df, partition_by=_PARTITION_COLUMN), key, num_partitions
            )

    @classmethod
    def keep(
        cls,
        spark: SparkSession,
        root: str,
        version: str,
        compute: Callable[[], DataFrame],
        key: str,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ) -> "KeyedTable":
        """Load the table under ``root``, rebuilding it unless ``version`` and ``key`` match."""
        snapshot = TableStore(spark, root, {}).current()
        cache_key = {"version": version, "key": key}
        if snapshot.notes.get("made_for") != cache_key:
            with (
                _partitioned_by_key(compute(), key, rows_per_partition) as (
                    df,
                    num_partitions,
                ),
                TableStore(spark, root, {"rows": df.schema}).publish() as snapshot,
            ):
                snapshot.replace("rows", df, partition_by=_PARTITION_COLUMN)
                layout = {"partitions": num_partitions, "schema": df.schema.jsonValue()}
                snapshot.notes = {"made_for": cache_key, **layout}
        reader = spark.read.schema(StructType.fromJson(snapshot.notes["schema"]))
        return cls(
            reader.parquet(*snapshot.paths("rows")), key, snapshot.notes["partitions"]
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, using partition pruning to limit the scan."""
        typed_key = (
            col(self.key).try_cast(self.rows.schema[self.key].dataType).alias(self.key)
        )
        lookup_df = materialize(keys_df.select(typed_key).dropna().distinct())
        partition_ids = lookup_df.agg(
            collect_set(_hash_partition_id(self.key, self.partitions))
        ).first()[0]
        predicate = expr(
            f"{_PARTITION_COLUMN} IN ({', '.join(map(str, [-1, *partition_ids]))})"
        )
        return filter_by_keys(
            self.rows.filter(predicate).drop(_PARTITION_COLUMN), lookup_df, [self.key]
        )


@contextmanager
def _partitioned_by_key(
    frame: DataFrame, key: str, rows_each: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows with a partition column added, and the partition count.

    Write the rows inside the block, because the underlying scratch table is dropped on exit.
    """
    materialized_df, row_count = materialize_and_count(frame)
    num_partitions = min(max(row_count // rows_each, MIN_PARTITIONS), MAX_PARTITIONS)
    partitioned_df = materialized_df.withColumn(
        _PARTITION_COLUMN, _hash_partition_id(key, num_partitions)
    )
    yield partitioned_df.hint("rebalance", _PARTITION_COLUMN), num_partitions
    drop_materialized(materialized_df)


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")
