"""Skew-aware joins for data where one key accounts for a large share of the rows.

A side within the session's broadcast threshold is broadcast to avoid a shuffle. Otherwise, each hot
key is salted in proportion to its share of the rows, and only its matching rows are replicated.
Adaptive query execution alone is not enough: it does not split a join that follows an aggregation
on the same key, or whose partitioning is reused downstream.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from linernotes.operators.rows import first_per_group
from linernotes.session import shuffle_partitions

MIN_SALT_BUCKETS = 64

# Spark's upper limit on the number of counters in a frequent-items sketch.
_SKETCH_COUNTERS = 1_000_000
# Cap the number of partial sketches, because a single task merges them.
_NUM_SKETCHES = 1000
# Size of one 64-bit Bloom filter word in a broadcast table.
_BYTES_PER_WORD = 32
_SALT_COLUMN = "_salt"
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return _estimated_size(df) <= _broadcast_threshold(df)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join so that neither side is broadcast.

    Size estimates do not account for rows added by ``explode``, or for repeated use in a loop.
    """
    return df.hint("merge")


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, handling key skew in ``rows``.

    Detecting hot keys scans the key columns once. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as ``keys_like``.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"how must be one of {_ONE_SIDED_JOINS}, not {how!r}")
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    key = _JoinKey(rows, on)
    hot_shares = key.hot_shares(rows if keys_like is None else keys_like)
    return key.join(
        key.salt(rows, split=hot_shares), key.salt(table, copy=hot_shares), how
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two possibly skewed sides, splitting each hot key on the side with more rows."""
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on))
    key = _JoinKey(left, on)
    (left_counts, left_total), (right_counts, right_total) = map(
        key.hot_counts, (left, right)
    )
    left_hot, right_hot = {}, {}
    for hot_key in left_counts | right_counts:
        n_left = left_counts.get(hot_key, 1)
        n_right = right_counts.get(hot_key, 1)
        shares, total = (
            (left_hot, left_total) if n_left >= n_right else (right_hot, right_total)
        )
        shares[hot_key] = n_left * n_right / max(total, 1)
    return key.join(
        key.salt(left, split=left_hot, copy=right_hot),
        key.salt(right, split=right_hot, copy=left_hot),
    )


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to a table, for repeated use in a loop.

    Every broadcast goes through the driver again, so a small ``rows`` is broadcast only until the
    cumulative size reaches the session's threshold. After that it is salted, repartitioned and
    cached once, and each join shuffles only the other table. That table is never broadcast.
    """
    remaining_broadcasts = _broadcast_threshold(rows) // max(_estimated_size(rows), 1)
    with ExitStack() as stack:
        get_partitioned_join = cache(
            lambda: stack.enter_context(_partitioned_join(rows, on))
        )

        def join(table: DataFrame) -> DataFrame:
            nonlocal remaining_broadcasts
            if remaining_broadcasts < 1:
                return get_partitioned_join()(table)
            remaining_broadcasts -= 1
            return broadcast(rows).join(table, list(on))

        yield join


@contextmanager
def _partitioned_join(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    key = _JoinKey(rows, on)
    hot_shares = key.hot_shares(rows)
    salted = key.salt(rows, split=hot_shares)
    columns = key.columns(salted)
    num_partitions = shuffle_partitions(rows.sparkSession)
    if fits_broadcast(rows):
        num_partitions = min(
            num_partitions, rows.sparkSession.sparkContext.defaultParallelism
        )
    cached = (
        salted.repartition(num_partitions, *columns)
        .sortWithinPartitions(*columns)
        .persist()
    )
    try:
        # The planner only sees a cache's partitioning once the cache is populated.
        cached.count()
        yield lambda table: key.join(
            cached, disable_broadcast(key.salt(table, copy=hot_shares))
        )
    finally:
        cached.unpersist()


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys``.

    Intended for selective filters: most non-matching rows are dropped without being shuffled.
    """
    lookup_keys = keys.select(*on)
    if fits_broadcast(lookup_keys):
        return rows.join(broadcast(lookup_keys), list(on), "left_semi").select(
            *rows.columns
        )
    candidates = bloom_filter_by_keys(rows, lookup_keys, on)
    matched = balanced_join(
        candidates, lookup_keys.distinct(), on, "left_semi", keys_like=rows
    )
    return matched.select(*rows.columns)


def filter_and_deduplicate(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], num_partitions: int
) -> DataFrame:
    """Filter wide rows like ``filter_by_keys`` and deduplicate them to one row per key.

    Rows are shuffled once, unsorted, into ``num_partitions`` partitions, so each task holds only
    the rows for its own keys, regardless of file size. Hot keys are deduplicated map-side first.
    """
    key = _JoinKey(rows, on)
    candidates = bloom_filter_by_keys(rows, keys, on)
    if hot_shares := key.hot_shares(rows):
        is_hot = key.hash.isin(list(hot_shares))
        candidates = candidates.filter(~is_hot).union(
            first_per_group(candidates.filter(is_hot), on, on)
        )
    # Avoid a semi-join: Spark would push it below the shuffle and sort the rows there.
    lookup_keys = keys.select(*on).repartition(num_partitions, *on).hint("shuffle_hash")
    matched = candidates.repartition(num_partitions, *on).join(lookup_keys, list(on))
    return first_per_group(matched, on, on).select(*rows.columns)


def bloom_filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows matching ``keys``, plus a few false positives, without shuffling ``rows``."""
    return split_by_bloom_filter(rows, keys, on)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    The Bloom filter is stored as a table sized to the broadcast threshold. At 10 MB, two million
    keys give a false positive rate of 2%. Additional keys only increase that rate.
    """
    num_words = _broadcast_threshold(rows) // _BYTES_PER_WORD
    if num_words < 1:
        return rows, rows.limit(0)
    key_hash = _JoinKey(rows, on).hash
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    table = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == table["_word"]) & (
        table["_bits"].bitwiseAND(mask) == mask
    )
    bloom = broadcast(table)
    return rows.join(bloom, may_match, "left_semi"), rows.join(
        bloom, may_match, "left_anti"
    )


def flag_matches(
    rows: DataFrame, table: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key occurs in ``table``."""
    flagged_keys = table.select(*on).distinct().withColumn(flag, lit(True))
    joined = balanced_join(rows, flagged_keys, on, "left")
    return joined.select(*rows.columns, col(flag).isNotNull().alias(flag))


def _estimated_size(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


class _JoinKey:
    """The key columns of a join. Hot keys are identified by hash, regardless of data type."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._on = on
        self._tasks = shuffle_partitions(df.sparkSession)
        # Equal keys must have the same hash on both sides, even if one side has a wider type.
        dtypes = dict(df.dtypes)
        self.hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in on))

    def hot_counts(self, df: DataFrame) -> tuple[dict[int, int], int]:
        """Return the row count of each hot key, and the total row count.

        A key is hot if it has at least a quarter of an average task's rows, so there are at most
        four per task. Counts come from a frequent-items sketch, so no rows are shuffled.
        DataFrames small enough to broadcast are skipped.
        """
        if fits_broadcast(df):
            return {}, 0
        limit = min(4 * self._tasks, _SKETCH_COUNTERS // 8)
        sketch = call_function("approx_top_k", col("key"), lit(limit), lit(8 * limit))
        keys = df.select(self.hash.alias("key")).coalesce(
            min(self._tasks, _NUM_SKETCHES)
        )
        top_keys, total = keys.agg(sketch, F.count("*")).first()
        return {key: count for key, count in top_keys if count * limit >= total}, total

    def hot_shares(self, df: DataFrame) -> dict[int, float]:
        """Return each hot key's share of the total row count."""
        counts, total = self.hot_counts(df)
        return {key: count / total for key, count in counts.items()}

    def salt(
        self,
        df: DataFrame,
        split: Mapping[int, float] | None = None,
        copy: Mapping[int, float] | None = None,
    ) -> DataFrame:
        """Salt the rows of ``split`` keys, and replicate those of ``copy`` keys for every salt.

        The salt is deterministic, so it is stable across task retries. The partition id separates
        duplicate rows, and the integer columns separate rows within a partition.
        """
        if not split and not copy:
            return df
        salt = lit(0)
        if split:
            int_columns = [
                f.name for f in df.schema if isinstance(f.dataType, IntegralType)
            ]
            salt = pmod(F.hash(spark_partition_id(), *int_columns), self._salts(split))
        salted = df.withColumn(_SALT_COLUMN, salt)
        if not copy:
            return salted
        max_salt = col(_SALT_COLUMN) + self._salts(copy) - 1
        return salted.withColumn(
            _SALT_COLUMN, explode(sequence(_SALT_COLUMN, max_salt))
        )

    def columns(self, salted: DataFrame) -> list[str]:
        """Return the join columns, including the salt column only if there are hot keys."""
        return [name for name in [*self._on, _SALT_COLUMN] if name in salted.columns]

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join two salted DataFrames and drop the salt column."""
        return left.join(right, self.columns(left), how).drop(_SALT_COLUMN)

    def _salts(self, shares: Mapping[int, float]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot.

        A hot key gets about eight buckets per task it would fill, so total replication grows
        linearly with the task count rather than quadratically. Rounding up to a power of two
        groups the keys into a few tiers, and each row is looked up in each tier by its key hash.
        """
        keys_by_tier = defaultdict(list)
        for key, share in shares.items():
            target_buckets = 2 ** math.ceil(math.log2(8 * self._tasks * share))
            keys_by_tier[
                max(min(target_buckets, self._tasks), MIN_SALT_BUCKETS)
            ].append(key)
        tiers = (
            when(self.hash.isin(keys), buckets)
            for buckets, keys in keys_by_tier.items()
        )
        return coalesce(*tiers, lit(1))
