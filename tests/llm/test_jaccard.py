"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linernotes.llm.jaccard import (
    HASHES,
    ShingleJaccard,
    drop_near_duplicates,
    jaccard_join,
    min_required_matches,
    symmetric_difference_sizes,
)
from linernotes.llm.links import Tiling
from linernotes.llm.queries import near_duplicate_texts
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    brute_force_components,
    generate_text,
    generate_words,
)
from tests.support.frames import assert_rows


def brute_force_clusters(texts):
    def extract_shingles(text):
        spaced = regex.sub(
            r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", text or ""
        )
        words = spaced.lower().encode().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    shingle_sets = [*map(extract_shingles, texts)]
    return brute_force_components(len(texts), is_near_duplicate)


def edited(words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(edited_words)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 7)), min_size=2))
def test_symmetric_difference_sizes_match_python_sets(sets):
    left, right = np.triu_indices(len(sets), 1)
    actual = symmetric_difference_sizes(
        [np.array(sorted(values), np.uint64) for values in sets], left, right
    )
    assert actual.tolist() == [len(sets[i] ^ sets[j]) for i, j in zip(left, right)]


def test_clusters_spanning_many_tiles_match_brute_force(spark, no_broadcast):
    words = generate_words(0, 150)
    long_doc_words = generate_words(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[" ".join(words)] * 100,
        "  ".join(words).upper(),
        *(edited(words, seed, 1 + seed % 4) for seed in range(150)),
        *(" ".join(long_doc_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{generate_text(2, 60)} {generate_text(seed, 25)}"
            for seed in range(10, 110)
        ),
        *(" ".join(f"w{i}" for i in range(length)) for length in (104, 84, 67)),
        *(edited(generate_words(3, 60_000), seed, 100) for seed in range(2)),
    ]
    tiling = Tiling(screened_nodes=16, block_nodes=12, block_weight=50_000)
    rows = collect_sorted(jaccard_join(documents(spark, texts), tiling=tiling))
    assert [(row.n_links, row.class_id) for row in rows] == brute_force_clusters(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


@pytest.mark.parametrize("compared", [16, 64, 160])
def test_pruning_starts_when_posterior_falls_below_tolerance(compared):
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def posterior(matches):
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(compared, 0.8, 1e-5)
    assert posterior(min_matches - 1) < 1e-5 <= posterior(min_matches)


def test_screen_drops_pairs_with_few_matches():
    signatures = np.zeros((3, HASHES), np.uint16)
    signatures[1, ::5], signatures[2, ::2] = 1, 2
    passed = ShingleJaccard().screen(
        signatures.view(np.uint8), np.array([0, 0]), np.array([1, 2])
    )
    assert passed.tolist() == [0]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (9, f"{text_a} x"),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (7, None),
    ]
    df = spark.createDataFrame(rows * 2, DOCUMENTS_SCHEMA)
    df = df.withColumns({name: lit(name) for name in ("key", "digest", "kept")})
    assert_rows(
        drop_near_duplicates(df),
        [
            (*row, "key", "digest", "kept")
            for row in [(4, text_a), (4, text_b), (None, text_c), (7, None)]
        ],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_join_handles_empty_and_null_input(spark, texts):
    rows = collect_sorted(jaccard_join(documents(spark, texts)))
    assert [(row.n_links, row.class_id) for row in rows] == brute_force_clusters(texts)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus_texts):
    rows = collect_sorted(near_duplicate_texts(spark, corpus_dir))
    assert [(row.n_links, row.class_id) for row in rows] == brute_force_clusters(
        corpus_texts
    )


def test_detects_near_duplicates_in_scripts_without_spaces(spark):
    rng, texts = random.Random(5), []
    for start, stop in [(0x4E00, 0x5000), (0x0E01, 0x0E2E)]:
        text = "".join(chr(rng.randrange(start, stop)) for _ in range(3000))
        texts += [text, f"{text[:1500]}x1{text[1501:]}", text[:1500]]
    actual = [
        (row.n_links, row.class_id)
        for row in collect_sorted(jaccard_join(documents(spark, texts)))
    ]
    assert (
        actual
        == brute_force_clusters(texts)
        == [(1, 0), (1, 0), (0, 2), (1, 3), (1, 3), (0, 5)]
    )
