"""Pair generation operators that distribute large groups across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from linernotes.operators.joins import balanced_join, disable_broadcast
from linernotes.operators.rows import spread
from linernotes.sources.scratch import materialize

HEADS_PER_CHUNK = 64
TILE_SIZE = 1000


def count_item_pairs(
    baskets: DataFrame, items_col: str, copies: str | None = None
) -> DataFrame:
    """Count co-occurrences in the sorted ``items_col`` arrays as ``(first, second, baskets)``.

    Identical baskets are aggregated before pairs are generated, so the cost scales with the number
    of distinct baskets. Long baskets are split into chunks that are distributed across tasks.
    ``copies`` names an optional weight column with the number of baskets each row represents.
    """
    size = F.size(items_col)
    chunk_starts = sequence(lit(1), size - 1, lit(HEADS_PER_CHUNK))
    chunks = (
        baskets.filter(size > 1)
        .withColumn("start", explode(chunk_starts))
        .groupBy(F.slice(items_col, "start", size).alias("piece"))
        .agg((F.sum(copies) if copies else count("*")).alias("count"))
    )
    first_items = chunks.select(
        "*", posexplode(F.slice("piece", 1, HEADS_PER_CHUNK)).alias("position", "first")
    )
    return (
        first_items.withColumn(
            "second", explode(F.slice("piece", col("position") + 2, F.size("piece")))
        )
        .groupBy("first", "second")
        .agg(F.sum("count").alias("baskets"))
    )


def member_pairs(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Generate all pairs within each group from distinct ``(group, member)`` rows.

    Returns ``(group, first, second)`` with ``first < second``. Each group is split into blocks of
    about ``tile_size`` members and each pair of blocks gets its own join key, which bounds the
    work per key regardless of group size.
    """
    block_counts = materialize(
        members.groupBy("group")
        .count()
        .filter(col("count") > 1)
        .select("group", ceil(col("count") / tile_size).alias("blocks"))
    )
    pairable_members = balanced_join(
        members.select("group", "member"), block_counts, ["group"]
    )
    block_assignments = materialize(pairable_members).select(
        "group",
        "member",
        pmod(xxhash64("member"), "blocks").alias("own_block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other_block"),
    )
    left = block_assignments.toDF("group", "first", "first_block", "second_block")
    right = block_assignments.toDF("group", "second", "second_block", "first_block")
    join_keys = ["group", "first_block", "second_block"]
    return (
        spread(left, *join_keys)
        .join(disable_broadcast(right), join_keys)
        .filter(col("first") < col("second"))
        .select("group", "first", "second")
    )
