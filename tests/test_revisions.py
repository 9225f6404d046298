"""Tests for merge-on-read tables and the Bloom filter used to find the rows to update."""

import random

import pytest
from pyspark.sql.functions import col, explode, lit

from linernotes.operators.joins import split_by_bloom_filter
from linernotes.operators.revisions import MergeOnReadTable
from tests.support.frames import assert_rows, get_formatted_plan


def make_counter_table(spark, size, **options):
    return MergeOnReadTable(spark.range(size).withColumn("n", lit(0)), "id", **options)


def increment_counters(spark, table, keys):
    keys_df = spark.range(1).select(explode(lit(keys).cast("array<long>")).alias("id"))
    table.revise(keys_df, lambda df: df.withColumn("n", col("n") + 1))


@pytest.mark.parametrize("large", [False, True])
def test_updates_match_reference_across_compactions(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcast")
    rng, expected = random.Random(1), dict.fromkeys(range(12), 0)
    table = make_counter_table(spark, 12, max_parts=2)
    for size in (5, 1, 0, 12, 3, 1):
        keys = rng.sample(range(12), size)
        increment_counters(spark, table, keys)
        expected |= {key: expected[key] + 1 for key in keys}
        assert_rows(table.last_revision(), [(key, expected[key]) for key in keys])
    assert_rows(table.current(), list(expected.items()))
    assert table.part_sizes == ([12, 3, 1] if large else [12])


def test_small_updates_do_not_rewrite_large_table(spark):
    table = make_counter_table(spark, 3_000_000, max_parts=2)
    for step in range(3):
        increment_counters(spark, table, [step, step + 1])
    assert table.part_sizes == [3_000_000, 3, 2]
    assert_rows(table.last_revision(), [(2, 2), (3, 1)])


def test_update_does_not_broadcast_table_or_changes(spark):
    def assert_no_broadcast(df):
        assert "BroadcastExchange" not in get_formatted_plan(df)
        return df

    table = make_counter_table(spark, 12)
    table.revise(spark.range(2), assert_no_broadcast)
    assert_rows(table.last_revision(), [(0, 0), (1, 0)])


@pytest.mark.parametrize("keys", [0, 500])
def test_bloom_filter_splits_all_rows_without_sort_merge_join(spark, keys):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(20_000), spark.range(keys), ["id"]
    )
    assert "SortMergeJoin" not in get_formatted_plan(candidates) + get_formatted_plan(
        unmatched
    )
    candidates, unmatched = (
        [row.id for row in df.collect()] for df in (candidates, unmatched)
    )
    assert sorted(candidates + unmatched) == list(range(20_000))
    assert set(range(keys)) <= set(candidates) and len(candidates) <= keys + 10


def test_bloom_filter_treats_all_rows_as_candidates_without_broadcast(
    spark, no_broadcast
):
    assert [
        df.count()
        for df in split_by_bloom_filter(spark.range(9), spark.range(2), ["id"])
    ] == [9, 0]
