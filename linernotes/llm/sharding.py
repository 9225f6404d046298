"""Build training shards that preserve the corpus's source mixture, using stratified interleaving.

The rows of each source (stratum) are ranked by a seeded hash, ``draw``. A row's ``fraction`` is its
rank divided by the size of its source, so sorting by fraction spreads every source evenly and any
contiguous range has the same mixture as the corpus. The shards are equal splits of that order.

Ranking reads only the ids and sources. It produces a lookup table from each source's hash ranges to
a range partition of the fractions, ``stretch``, so full rows go directly to the task that sorts and
writes them. They are shuffled once, or twice if the lookup table is too large to broadcast.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from linernotes.functions.expressions import long_array
from linernotes.operators.joins import balanced_join
from linernotes.operators.numbering import add_sequential_ids
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import materialize, drop_materialized
from linernotes.sources.store import replace_table

_PHASES = 1 << 20


def assign_shards(
    df: DataFrame,
    shards: int = 16,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The result depends on the seed but not on the input
    partitioning. Null is treated as a separate source, and ties in fraction are broken by source.
    Text passes through unchanged, even if null, empty, long or duplicated. Duplicate rows and
    duplicate or null keys each get their own slot, at the cost of an extra sort. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input returns an empty DataFrame, and some
    shards are empty if there are fewer rows than shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = shuffle_partitions(df.sparkSession)
    hashed_df = _with_draws(df.drop("shard", "slot"), seed, source, key)
    ranges_df = _build_draw_ranges(
        hashed_df.select("stratum", "draw"), seed, num_partitions
    )
    counts = dict(ranges_df.groupBy("stretch").agg(F.sum("rows")).collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(num_partitions)), initial=0)
    )
    total = max(offsets[-1], 1)

    range_window = Window.partitionBy("stretch", "stratum", "first_rank").orderBy(
        "draw"
    )
    partition_window = Window.partitionBy("stretch").orderBy(
        "fraction", "stratum", "draw"
    )
    position = (
        get(long_array(offsets), "stretch") + row_number().over(partition_window) - 1
    )
    shard = _integer_divide(col("position") * shards, total)
    return (
        _join_draw_ranges(hashed_df, ranges_df, num_partitions)
        .repartitionById(num_partitions, "stretch")
        .withColumn("rank", col("first_rank") + row_number().over(range_window) - 1)
        .withColumn("fraction", _fractional_position(seed))
        .withColumn("position", position)
        .select(
            "row.*",
            shard.cast("int").alias("shard"),
            (
                col("position") - _integer_divide(shard * total + shards - 1, shards)
            ).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, root: str) -> DataFrame:
    """Write the output of ``assign_shards`` under ``root`` and return the stored rows.

    Each shard is a directory of Parquet files whose part numbers follow slot order. Multiple tasks
    write each shard, and existing output is replaced only after all shards are complete.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    return replace_table(sorted_df, root, "shards", partition_by="shard")


def summarise_shard_mixture(sharded_df: DataFrame, source: str = "source") -> DataFrame:
    """Return actual and proportional row counts as ``(shard, source, row_count, expected)``."""
    counts_df = materialize(
        sharded_df.groupBy(
            "shard", struct(col(source).alias("source")).alias("stratum")
        ).count()
    )
    total = counts_df.agg(F.sum("count")).first()[0]
    shard_shares_df = counts_df.groupBy("shard").agg(
        (F.sum("count") / total).alias("share")
    )
    source_total = F.sum("count").over(Window.partitionBy("stratum"))
    return balanced_join(counts_df, shard_shares_df, ["shard"]).select(
        "shard",
        "stratum.source",
        col("count").alias("row_count"),
        (col("share") * source_total).alias("expected"),
    )


def _with_draws(df: DataFrame, seed: int, source: str, key: str) -> DataFrame:
    """Return ``(row, stratum, draw)``, where ``draw`` is a hash unique within its stratum."""
    stratum = coalesce(concat(lit("="), col(source).cast("string")), lit(""))
    hashed_df = df.select(
        struct("*").alias("row"),
        stratum.alias("stratum"),
        _seeded_hash(seed, key).alias("draw"),
    )
    if hashed_df.groupBy("stratum", "draw").count().filter(col("count") > 1).isEmpty():
        return hashed_df
    # Physical position only breaks ties between identical rows. It also spreads them across tasks.
    sort_keys = ["stratum", "draw", xxhash64(to_json("row")), "place"]
    indexed_df = hashed_df.withColumn("place", monotonically_increasing_id())
    # Hashing a single 64-bit integer is a bijection, so these draws cannot collide.
    draw = _seeded_hash(seed, "number").alias("draw")
    return add_sequential_ids(indexed_df, "number", sort_keys).select(
        "row", "stratum", draw
    )


def _build_draw_ranges(
    draws_df: DataFrame, seed: int, num_partitions: int
) -> DataFrame:
    """Return the first draw, first rank and row count per stratum, hash bucket and partition."""
    numbered_df = add_sequential_ids(draws_df, "number", ["stratum", "draw"])
    strata_df = materialize(
        numbered_df.groupBy("stratum").agg(
            F.min("number").alias("first"), count("*").alias("size")
        )
    )
    partition_id = least(
        floor(_fractional_position(seed) * num_partitions), lit(num_partitions - 1)
    ).cast("int")
    ranges_df = materialize(
        balanced_join(numbered_df, strata_df, ["stratum"])
        .withColumn("rank", col("number") - col("first"))
        .groupBy(
            "stratum",
            "size",
            _draw_bucket(num_partitions).alias("cell"),
            partition_id.alias("stretch"),
        )
        .agg(
            F.min("draw").alias("first_draw"),
            F.min("rank").alias("first_rank"),
            count("*").alias("rows"),
        )
    )
    drop_materialized(strata_df)
    return ranges_df


def _join_draw_ranges(
    hashed_df: DataFrame, ranges_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each row to the last of its bucket's few ranges that starts at or before its draw."""
    draw_range = struct("first_draw", "first_rank", "stretch")
    lookup_df = ranges_df.groupBy("stratum", "size", "cell").agg(
        collect_list(draw_range).alias("legs")
    )
    matching_range = array_max(
        F.filter("legs", lambda x: x["first_draw"] <= col("draw"))
    )
    bucketed_df = hashed_df.withColumn("cell", _draw_bucket(num_partitions))
    return (
        balanced_join(bucketed_df, materialize(lookup_df), ["stratum", "cell"])
        .withColumn("leg", matching_range)
        .select("row", "stratum", "draw", "size", "leg.first_rank", "leg.stretch")
    )


def _draw_bucket(num_partitions: int) -> Column:
    """Bucket draws by their leading bits, giving roughly as many buckets as partitions."""
    return shiftright("draw", 64 - num_partitions.bit_length())


def _fractional_position(seed: int) -> Column:
    """Return a row's rank as a fraction of its stratum's size.

    A per-stratum phase offset keeps very small strata from clustering in the middle of the order.
    """
    phase = pmod(_seeded_hash(seed, "stratum"), lit(_PHASES)) / _PHASES
    return (col("rank") + phase) / col("size")


def _seeded_hash(seed: int, column: str) -> Column:
    return xxhash64(lit(seed).cast("long"), column)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
