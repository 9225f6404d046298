"""Tests for spelling variants against an all-pairs reference. The misspellings are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from linernotes.llm.queries import spelling_variants
from linernotes.llm.variants import group_spellings, extract_words
from tests.llm import plain_variants
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.frames import assert_rows, settings


def group_words(spark, words, **options):
    return group_spellings(spark.createDataFrame(zip(words), "word string"), **options)


def expand_word_counts(counts):
    return [word for word, n in counts.items() for _ in range(n)]


def test_sample_corpus_matches_exhaustive_edit_search(spark, corpus_dir, corpus_texts):
    words = [word for text in corpus_texts for word in plain_variants.tokenize(text)]
    expected = plain_variants.expected_spelling_groups(
        words, neighbours=plain_variants.by_every_edit
    )
    assert any(form for _, form, *_ in expected)
    assert_rows(spelling_variants(spark, corpus_dir), expected)


def test_groups_similar_words_across_arrow_batch_boundaries(spark, no_broadcast):
    rng = random.Random(2)
    words = [
        "".join(rng.choices("aab$é🎸\0", k=rng.randint(1, 5))) for _ in range(4000)
    ]
    options = {"min_length": 1, "ratio": 2}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_rows(
            group_words(spark, words, **options),
            plain_variants.expected_spelling_groups(words, **options),
        )


def test_handles_ties_thresholds_and_doubled_letters(spark):
    counts = {"ballast": 2, "bellast": 20, "bállast": 20, "balllast": 3}
    too_rare_or_short = {"bullast": 1, "balast": 90}
    assert_rows(
        group_words(spark, expand_word_counts(counts | too_rare_or_short)),
        [
            ("ballast", "bellast", "bellast", 2, 3, 20),
            ("balllast", None, "balllast", 3, 1, None),
            ("bellast", None, "bellast", 20, 2, None),
            ("bállast", None, "bállast", 20, 2, None),
        ],
    )


def test_variant_chain_resolves_to_single_root(spark):
    counts = {"station" + "s" * n: 2 ** (n + 1) for n in range(11)}
    roots_df = group_words(spark, expand_word_counts(counts), ratio=2).select(
        "word", "root"
    )
    assert_rows(roots_df, [(word, "station" + "s" * 10) for word in counts])


def test_groups_words_of_any_length(spark):
    rng, counts = random.Random(3), {}
    for length in (30, 31, 32, 33, 34, 100_000):
        word = "".join(rng.choices("abé", k=length))
        for position in (0, length // 2, length - 1):
            for replacement in ("", "z", word[position] * 2):
                counts[word[:position] + replacement + word[position + 1 :]] = 2
        counts |= {word: 20, "x" * length: 2, "x" * (length + 1): 2}
    words = expand_word_counts(counts)
    assert_rows(
        group_words(spark, words), plain_variants.expected_spelling_groups(words)
    )


def test_extract_words_handles_edge_cases_duplicates_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "ÀÉÎ×÷ÿĀb McCoy's 4x4", "Long" * 100_000]
    df = documents(spark, texts).withColumn("word", lit(1))
    expected = [
        (doc_id, word)
        for doc_id, text in enumerate(texts)
        for word in plain_variants.tokenize(text)
    ]
    assert_rows(extract_words(df.union(df)), expected * 2)


def test_handles_nulls_column_collisions_empty_input_and_invalid_ratio(spark):
    words_df = spark.createDataFrame(
        zip([None, None, "", "", "letters", "letters"]), "word string"
    )
    colliding_df = words_df.withColumns(
        dict.fromkeys(["n", "rank", "form", "root"], lit("x"))
    )
    assert_rows(
        group_spellings(colliding_df, 0), [("letters", None, "letters", 2, 0, None)]
    )
    assert group_spellings(words_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(words_df, ratio=1)
