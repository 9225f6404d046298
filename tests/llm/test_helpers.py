"""Tests for tokenisation, column packing, sampling and chunked array expressions."""

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, unhex, when

from linernotes.llm.arrays import prefix_sums
from linernotes.llm.columns import sanitise_text
from linernotes.llm.links import assign_tile_partition
from linernotes.llm.packing import pack_columns, unpack_columns
from linernotes.llm.sampling import sample_per_label
from linernotes.llm.vectors import sizes_to_offsets, runs
from linernotes.llm.word_blocks import (
    apply_word_table,
    dictionary_encode_blocks,
    read_codes,
)
from linernotes.llm.words import tokenise_alphanumeric, spaced_words


def unpack_words(words):
    flat = words.dictionary.take(words.codes).to_pylist()
    return [flat[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t 日🎸"), min_size=1))
def test_whitespace_tokenisation_matches_regex(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert unpack_words(spaced_words(sliced)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]


def test_alphanumeric_tokenisation_ignores_case_and_punctuation():
    texts = pa.array(["Déjà-VU, 42!", "", "…", "ab日本cd", "x"])
    assert unpack_words(tokenise_alphanumeric(texts)) == [
        ["déjà", "vu", "42"],
        [],
        [],
        ["ab", "日", "本", "cd"],
        ["x"],
    ]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1))
def test_pack_columns_round_trip(columns):
    packed = pack_columns([np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in unpack_columns(packed)] == columns


def test_runs_cover_all_rows_within_size_limit():
    assert list(runs(np.array([3, 3, 9, 0, 1, 5]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


def test_duplicates_do_not_reduce_sample_size(spark):
    label = col("id") % 2
    value = when((label == 0) & (col("id") < 100), col("id")).otherwise(-1)
    df = spark.range(200_000).select(label.alias("label"), value.alias("value"))
    assert dict(sample_per_label(df, 40).groupBy("label").count().collect()) == {
        0: 20,
        1: 1,
    }


def test_tiles_of_skewed_bucket_are_partitioned_evenly(spark):
    pairs = [(7, low, high) for high in range(20) for low in range(high + 1)]
    tiles_df = spark.createDataFrame(pairs, "bucket long, low long, high long")
    counts_df = tiles_df.groupBy(
        assign_tile_partition(["bucket"], col("low"), col("high"), 70)
    ).count()
    assert [count for _, count in counts_df.collect()] == [3] * 70


def test_prefix_sums_across_chunk_boundaries(spark):
    arrays = [[], [7], list(range(128)), list(range(700))]
    df = spark.createDataFrame([(values,) for values in arrays], "numbers array<int>")
    actual = [row[0] for row in df.select(prefix_sums(col("numbers"))).collect()]
    assert actual == [list(accumulate(values, initial=0)) for values in arrays]


def test_sanitise_text_replaces_invalid_utf8(spark):
    # Deliberately corrupted for this test.
    invalid_text = unhex(lit("61FF62")).cast("string")
    assert spark.range(1).select(sanitise_text(invalid_text)).first()[0] == "a�b"


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    label = when(col("id") < 5, "rare").when(col("id") < 5000, "common")
    df = spark.range(6000).withColumn("label", label)
    sample = sorted(sample_per_label(df, 100).collect())
    assert [row.label for row in sample] == ["rare"] * 5 + ["common"] * 50
    assert sorted(sample_per_label(df.repartition(3), 100).collect()) == sample


def test_word_blocks_join_every_word_after_task_retries(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 50):
                yield batch[start : start + 50]
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def sum_word_values(block, values):
        codes, offsets = read_codes(block["packed"][0])
        totals = np.diff(sizes_to_offsets(values[codes])[offsets])
        return pa.table({"id": block["rows"][0].values.field("id"), "total": totals})

    df = spark.range(600, numPartitions=3).selectExpr(
        "id", "concat(id, ' 7 x ', id) AS text"
    )
    blocks = dictionary_encode_blocks(
        df.mapInArrow(fail_first_attempt, df.schema), spaced_words, block_bytes=1
    )
    lookup_df = spark.range(600).selectExpr("string(id) AS word", "id AS value")
    totals_df = apply_word_table(
        blocks, lookup_df, sum_word_values, "id long, total long"
    )
    assert sorted(totals_df.collect()) == [(n, 2 * n + 7) for n in range(600)]
