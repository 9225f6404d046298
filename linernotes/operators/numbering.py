"""Surrogate key generation for tables of any size, without single-partition sorts."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from linernotes.functions.expressions import long_array
from linernotes.operators.rows import spread
from linernotes.sources.scratch import materialize

RANGE_CHUNK_SIZE = 100_000

_HASH_BITS = 46
_TIE_BITS = 16
# The low bits of monotonically_increasing_id are a row's position within its partition.
_POSITION_BITS = 33
_OVERRUN_MESSAGE = "a partition has more rows than were counted"


def distinct_with_id(frame: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows and assign each a unique id, independent of row order and partitioning.

    The id combines a hash of the row with the row's rank among the few that share that hash, so a
    single shuffle both removes duplicates and resolves hash collisions.
    """
    bucket = shiftrightunsigned(xxhash64(*frame.columns), 64 - _HASH_BITS)
    buckets = frame.groupBy(bucket.alias("bucket")).agg(
        sort_array(collect_set(struct(*frame.columns))).alias("rows")
    )
    return buckets.select("bucket", posexplode("rows").alias("tie", "row")).select(
        (shiftleft("bucket", _TIE_BITS) + col("tie")).alias(id_column), "row.*"
    )


def add_sequential_ids(
    frame: DataFrame, id_column: str, order_by: Sequence[Column | str], start: int = 0
) -> DataFrame:
    """Assign consecutive ids from ``start``, ordered by ``order_by``.

    The rows are globally sorted and materialized, so ids are stable across task retries.
    """
    materialized = materialize(_with_position(frame.orderBy(*order_by)))
    row_id = _partition_offset_column(materialized, lit(1), start) + col("_position")
    return materialized.select(row_id.alias(id_column), *frame.columns)


def write_numbered(
    frame: DataFrame, id_column: str, start: int, write: Callable[[DataFrame], None]
) -> int:
    """Assign consecutive ids from ``start``, call ``write``, and return the next available id.

    The first pass counts the rows in each partition and the second assigns ids, so no data is
    shuffled or copied. Spark may partition the input differently on the second pass, for example
    after losing executors. A partition then overflows its id range, and the write is retried from
    a materialized copy. ``write`` must therefore leave no partial output visible when it fails.
    """

    def assign_ids_and_write(indexed: DataFrame) -> int:
        offsets = _partition_offsets(indexed, lit(1), start)
        row_id = get(long_array(offsets), "_partition") + col("_position")
        in_range = row_id < get(long_array(offsets), col("_partition") + 1)
        checked_id = when(in_range, row_id).otherwise(raise_error(_OVERRUN_MESSAGE))
        write(indexed.select(checked_id.alias(id_column), *frame.columns))
        return offsets[-1]

    try:
        return assign_ids_and_write(_with_position(frame))
    except (PySparkException, Py4JJavaError) as error:
        if _OVERRUN_MESSAGE not in str(error):
            raise
        return assign_ids_and_write(materialize(_with_position(frame)))


def repeat_with_ids(frame: DataFrame, count_column: str, id_column: str) -> DataFrame:
    """Repeat each row by the value in ``count_column``, assigning consecutive ids from 0.

    Id ranges are reserved before the rows are exploded, so the large result is neither shuffled
    nor stored twice.
    """
    indexed = materialize(_with_position(frame.filter(col(count_column) > 0)))
    running_total = F.sum(count_column).over(
        Window.partitionBy("_partition").orderBy("_position")
    )
    ranges = indexed.withColumn(
        "_end", _partition_offset_column(indexed, col(count_column), 0) + running_total
    )
    repeated = expand_range(
        ranges, col("_end") - col(count_column), col("_end") - 1, id_column
    )
    return repeated.select(id_column, *frame.drop(count_column).columns)


def expand_range(
    frame: DataFrame, first: Column, last: Column, column: str
) -> DataFrame:
    """Emit one row per integer in ``[first, last]``, distributing long ranges across tasks."""
    chunk = col("_chunk")
    return (
        frame.withColumn(
            "_chunk", explode(sequence(first, last, lit(RANGE_CHUNK_SIZE)))
        )
        .transform(spread, *frame.columns, "_chunk")
        .withColumn(
            column, explode(sequence(chunk, least(chunk + RANGE_CHUNK_SIZE - 1, last)))
        )
        .drop("_chunk")
    )


def _with_position(frame: DataFrame) -> DataFrame:
    position = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    return frame.withColumns(
        {"_partition": spark_partition_id(), "_position": position}
    )


def _partition_offsets(indexed: DataFrame, weight: Column, start: int) -> list[int]:
    """Return each partition's first id, followed by the next available id.

    Collects one total per partition to the driver.
    """
    totals = dict(indexed.groupBy("_partition").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(partition, 0) for partition in range(max(totals, default=0) + 1)
    )
    return list(accumulate(ordered_totals, initial=start))


def _partition_offset_column(
    materialized: DataFrame, weight: Column, start: int
) -> Column:
    """Return the first id of each row's partition, skipping the count for single-file tables."""
    if len(materialized.inputFiles()) == 1:
        return lit(start).cast("long")
    return get(
        long_array(_partition_offsets(materialized, weight, start)), "_partition"
    )
