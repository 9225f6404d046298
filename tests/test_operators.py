"""Tests for correctness and skew handling of the general-purpose operators."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from linernotes.operators import numbering
from linernotes.operators.joins import (
    _JoinKey,
    balanced_join,
    many_to_many_join,
    repeated_join,
)
from linernotes.operators.pairs import count_item_pairs, member_pairs
from linernotes.sources.scratch import materialize
from tests.support.frames import (
    assert_rows,
    collect_column,
    get_formatted_plan,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df):
    with settings(df.sparkSession, NO_COALESCE_CONF):
        sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in two thirds of its rows and a few null keys."""
    key = when(col("id") % 3 > 0, 7).when(col("id") > 30, col("id"))
    return spark.range(6000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_builtin_join(spark, no_broadcast, skewed, how):
    rows = [(7, "a"), (7, "b"), (33, "c"), (None, "d")]
    lookup = spark.createDataFrame(rows, "key int, value string")
    joined = balanced_join(skewed, lookup, ["key"], how)
    expected = skewed.join(lookup, "key", how)
    assert joined.columns == expected.columns
    assert_rows(joined, expected.collect())


def test_joins_distribute_hot_key_across_partitions(spark, no_broadcast, skewed):
    lookup = spark.range(6000).toDF("key")
    assert largest_partition_share(skewed.join(lookup, "key")) > 0.66
    assert largest_partition_share(balanced_join(skewed, lookup, ["key"])) < 0.35
    with repeated_join(skewed, ["key"]) as join:
        assert largest_partition_share(join(lookup)) < 0.35


def test_salt_count_scales_with_key_frequency_with_many_partitions(spark, no_broadcast):
    key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 3) % 1200)
    df = spark.range(36_000, numPartitions=4).withColumn("key", key)
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        join_key = _JoinKey(df, ["key"])
    hot_shares = join_key.hot_shares(df)
    replicated = join_key.salt(spark.range(-1, 1300).toDF("key"), copy=hot_shares)
    assert Counter(collect_column(replicated.groupBy("key").count(), "count")) == {
        8000: 1,
        64: 1200,
        1: 100,
    }
    joined = join_key.join(join_key.salt(df, split=hot_shares), replicated)
    assert_rows(joined.select("id", "key"), df.collect())


def test_many_to_many_join_handles_skew_on_both_sides(spark, no_broadcast, skewed):
    key = when(col("id") < 5000, 33).when(col("id") < 5002, 7).otherwise(col("id"))
    right = spark.range(6000).withColumn("key", key)
    joined = many_to_many_join(skewed, right, ["key"])
    assert_rows(joined, skewed.join(right, "key").collect())
    assert largest_partition_share(joined) < 0.3
    assert (
        many_to_many_join(skewed, skewed, ["key"]).count()
        == skewed.join(skewed, "key").count()
    )


@pytest.mark.parametrize("rows", ["true", "key <> 7"])
def test_repeated_join_shuffles_only_uncached_side(spark, no_broadcast, skewed, rows):
    with repeated_join(skewed.filter(rows), ["key"]) as join:
        plan = get_formatted_plan(join(spark.range(6000).toDF("key")))
    assert "InMemoryTableScan" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_repeated_join_caps_total_broadcast_size_at_threshold(spark):
    df, lookup = spark.range(1000), spark.range(3)
    two_broadcasts_conf = {"spark.sql.autoBroadcastJoinThreshold": str(2 * 8 * 1000)}
    with settings(spark, two_broadcasts_conf), repeated_join(df, ["id"]) as join:
        results = [join(lookup) for _ in range(4)]
        for result in results:
            assert_rows(result, [(0,), (1,), (2,)])
        uses_broadcast = [
            "BroadcastExchange" in get_formatted_plan(result) for result in results
        ]
        assert uses_broadcast == [True, True, False, False]
        assert get_formatted_plan(join(lookup)).count("ENSURE_REQUIREMENTS") == 1


def test_balanced_join_broadcasts_only_within_threshold(spark):
    df = spark.range(2_000_000)
    assert "BroadcastExchange" in get_formatted_plan(
        balanced_join(df, spark.range(10), ["id"])
    )
    assert "BroadcastExchange" not in get_formatted_plan(
        balanced_join(df, spark.range(10**9), ["id"])
    )


def test_balanced_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="how"):
        balanced_join(skewed, skewed, ["key"], "full")


def test_row_ids_are_order_independent_and_handle_hash_collisions(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    rows = [("a", None), (None, "a"), (None, None), ("b", "c")]
    df = spark.createDataFrame(rows, "x string, y string").coalesce(1)
    reversed_duplicates = spark.createDataFrame(rows[::-1] * 3, "x string, y string")
    numbered = numbering.distinct_with_id(df, "id")
    assert len(set(collect_column(numbered, "id"))) == 4
    assert_rows(
        numbering.distinct_with_id(reversed_duplicates, "id"), numbered.collect()
    )


def test_sequential_ids_are_ordered_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered = numbering.add_sequential_ids(
            spark.range(500), "number", [desc("id")], start=10
        )
    assert len(numbered.inputFiles()) > 1
    assert_rows(numbered, [(509 - value, value) for value in range(500)])


@pytest.mark.parametrize("splits_when_writing", ["1", "2", "16"])
def test_ids_stay_contiguous_when_file_splits_change(spark, splits_when_writing):
    source = materialize(spark.range(1000, numPartitions=16)).filter("id % 7 > 0")
    written = []

    def write(df):
        with settings(spark, {"spark.sql.files.minPartitionNum": splits_when_writing}):
            written.append(materialize(df))

    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        assert numbering.write_numbered(source, "number", 5, write) == 5 + 857
    assert collect_column(written[0], "number") == list(range(5, 5 + 857))


def test_task_retries_do_not_drop_or_duplicate_rows(spark, no_broadcast, skewed):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() % 2 and task.attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    flaky_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    joined = balanced_join(flaky_df, spark.range(6000).toDF("key"), ["key"], "left")
    written = []
    numbering.write_numbered(
        joined, "id", 0, lambda df: written.append(materialize(df))
    )
    assert collect_column(written[0], "id") == list(range(6000))
    assert_rows(written[0].drop("id"), skewed.collect())


def test_counts_item_pairs_in_large_and_small_baskets(spark):
    baskets = [list(range(150)), [1, 2], [1, 2], [5], []]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<int>")
    assert_rows(
        count_item_pairs(df, "items"), [(*pair, n) for pair, n in expected.items()]
    )


def test_member_pairs_distributes_large_group_across_partitions(spark):
    groups = {1: range(200), 2: [3, 4], 3: [9]}
    rows = [(group, member) for group, members in groups.items() for member in members]
    pairs = member_pairs(
        spark.createDataFrame(rows, "group int, member int"), tile_size=20
    )
    assert_rows(
        pairs, [(g, *pair) for g in groups for pair in combinations(groups[g], 2)]
    )
    assert largest_partition_share(pairs) < 0.3
