"""Tests pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linernotes.llm import decontamination, phrase_routes
from linernotes.llm.decontamination import (
    closest_passage,
    decontaminate,
    find_contamination,
)
from linernotes.llm.queries import contamination_report
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tests.support.frames import assert_rows, get_formatted_plan

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, previous[row + 1] + 1, column[row] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert closest_passage(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(4)
    items = [
        rng.choices("abcdef", k=length) for length in (3, 5, 9, 10, 24, 25, 70, 140)
    ]
    texts = []
    for _ in range(150):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "axy", k=rng.randint(0, 1)
            )
        prefix = rng.choices("abc", k=rng.randint(0, 9))
        texts.append(prefix + words + ["z"] * (len(texts) % 3))
    benchmark_df = spark.createDataFrame(
        [*enumerate(map(" ".join, items))], ITEMS_SCHEMA
    )
    result_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df, 0.2, block_bytes
    )
    for row, text in zip(collect_sorted(result_df), texts, strict=True):
        closest = [
            (item_id, len(item) // 5, *reference_edit_distance(item, text))
            for item_id, item in enumerate(items)
        ]
        assert [*map(tuple, row.matches)] == [
            (item_id, edits, max_edits, end)
            for item_id, max_edits, edits, end in closest
            if edits <= max_edits
        ]


def test_common_prefix_does_not_trigger_comparisons(monkeypatch):
    rng = random.Random(6)
    prefix = "which of the following is".split()
    items = [
        prefix + [f"w{rng.randrange(3000)}" for _ in range(15)] for _ in range(4000)
    ]
    table = pa.table({"item_id": range(4000), "text": [*map(" ".join, items)]})
    index = decontamination.PieceIndex(table, 0.2)
    calls = []
    monkeypatch.setattr(
        decontamination,
        "closest_passage",
        lambda *args: calls.append(1) or closest_passage(*args),
    )
    assert index.search(pa.array([f"so {' '.join(prefix)} true"])).to_pylist() == [[]]
    assert not calls
    for item_id, words in enumerate(items[:300]):
        for pos in rng.sample(range(20), 4):
            words[pos] = "edited"
        [matches] = index.search(pa.array([" ".join(words)])).to_pylist()
        assert [(match["item_id"], match["distance"]) for match in matches] == [
            (item_id, 4)
        ]


def test_corpus_scan_count_is_independent_of_block_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [generate_text(seed, 30) for seed in range(100)]
    benchmark_df = spark.createDataFrame([*enumerate(items)], ITEMS_SCHEMA)
    df = documents(
        spark, [*items[:5], *(generate_text(seed, 50) for seed in range(100, 140))]
    )
    result_df = find_contamination(
        df.mapInArrow(count_rows, df.schema), benchmark_df, block_bytes=500
    )
    assert [
        [match.item_id for match in row.matches] for row in collect_sorted(result_df)
    ] == [[i] * (i < 5) for i in range(45)]
    assert rows_read.value == 3 * 45


def test_blocks_handle_saturated_filter_long_pieces_and_edge_cases(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(phrase_routes, "FILTER_CELLS", 1)
    items = [generate_text(seed, 40) for seed in range(60)]
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), (None, items[0]), (70, None)], ITEMS_SCHEMA
    )
    contaminated = [items[0], items[0], f"so {items[1]}", items[2].rsplit(" ", 1)[0]]
    result_df = find_contamination(
        documents(spark, [*contaminated, *EDGE_CASE_TEXTS]), benchmark_df, 0, 100
    )
    assert [
        [match.item_id for match in row.matches] for row in collect_sorted(result_df)
    ] == [
        [None, 0],
        [None, 0],
        [1],
        *[[]] * (1 + len(EDGE_CASE_TEXTS)),
    ]


def test_blocks_without_pieces_match_nothing(spark):
    benchmark_df = spark.createDataFrame([(1, None), (2, "?!")], ITEMS_SCHEMA)
    assert (
        decontaminate(
            documents(spark, ["a", None]), benchmark_df, block_bytes=4
        ).count()
        == 2
    )


def test_item_below_min_words_is_reported_without_dropping_documents(spark):
    df = documents(spark, ["Yes, it is.", "yes", "No."])
    benchmark_df = spark.createDataFrame([(1, "Yes.")], ITEMS_SCHEMA)
    assert_rows(
        decontamination.count_hits_per_item(find_contamination(df, benchmark_df)),
        [(1, 2, 2)],
    )
    assert decontaminate(df, benchmark_df).count() == 3
    assert decontaminate(df, benchmark_df, min_words=1).count() == 1


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 30)
    items = [
        (None, item),
        (None, item),
        (1, None),
        (2, "?!"),
        (3, "東京は日本の首都です"),
    ]
    contaminated = [
        item.upper().replace(" ", ",\n"),
        f"{generate_text(2, 300_000)} {item}",
    ]
    contaminated.append("問：東京は日本の首都ですか")
    df = documents(spark, [*EDGE_CASE_TEXTS, *contaminated]).withColumn(
        "matches", lit("own")
    )
    df = df.union(df)
    clean_rows = [(doc_id, text, "own") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    assert_rows(
        decontaminate(df, spark.createDataFrame(items, ITEMS_SCHEMA)), clean_rows * 2
    )
    assert (
        decontaminate(df, spark.createDataFrame([], ITEMS_SCHEMA)).count() == df.count()
    )
    assert (
        decontaminate(df.limit(0), spark.createDataFrame(items, ITEMS_SCHEMA)).count()
        == 0
    )


def test_finds_exact_matches_in_sample_corpus_without_shuffle(
    spark, corpus_dir, corpus_database, corpus_texts
):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    report_df = contamination_report(spark, corpus_dir)
    assert "Exchange" not in get_formatted_plan(report_df)
    items = [
        normalize(text) for _, text in corpus_database.sql("FROM benchmark").fetchall()
    ]
    has_exact_match = [
        any(item in text for item in items) for text in map(normalize, corpus_texts)
    ]
    assert [
        row.min_distance == 0 for row in collect_sorted(report_df)
    ] == has_exact_match
    assert any(has_exact_match)
