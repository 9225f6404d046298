"""Tests for toxicity scoring: the Kneser-Ney recursion and accuracy on held-out texts.

The "toxic" words used here are synthetic.
"""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from linernotes.llm.corpus import read_corpus_table
from linernotes.llm.queries import toxicity_scores
from linernotes.llm.toxicity import (
    KneserNeyPair,
    Smoothing,
    CharNgrams,
    fit_toxicity,
    score_toxicity,
)
from linernotes.llm.words import code_points
from tests.llm.support import collect_sorted, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grawlix", "blorfed", "snergish")
TEXTS = [
    f"{generate_text(i, 60)} {TOXIC_WORDS[i % 3] if i % 8 == 0 else ''}"
    for i in range(600)
]
TOXIC_MASK = np.arange(len(TEXTS)) % 8 == 0


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *enumerate(TOXIC_MASK.astype(int).tolist()),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, TEXTS), spark.createDataFrame(labels * 2, LABELS_SCHEMA)
    )


def build_kneser_ney_pair(smoothing):
    char_ngrams = CharNgrams(pa.array(TEXTS), smoothing.order)
    return KneserNeyPair(
        char_ngrams.grams, char_ngrams.tallies(TOXIC_MASK.astype(int), 2), smoothing
    )


def test_both_models_match_standard_kneser_ney_without_distinctive_ngrams():
    words = [f"\0\0{word} " for text in TEXTS for word in text.split()]
    counts = {
        3: Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    }
    for length in (2, 1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])

    def probability(gram):
        if not gram:
            return 2**-16
        context_counts = [
            count
            for other, count in counts[len(gram)].items()
            if other[:-1] == gram[:-1]
        ]
        discounted = max(counts[len(gram)][gram] - 0.75, 0)
        backoff = probability(gram[1:])
        return (
            (discounted + 0.75 * len(context_counts) * backoff) / sum(context_counts)
            if context_counts
            else backoff
        )

    grams = ["\0\0k", "kal", "lix", "kax", "qqa", "ka ", "kaж"]
    actual = build_kneser_ney_pair(
        Smoothing(order=3, min_evidence=np.inf)
    ).probabilities(np.array([*map(code_points, grams)]))
    np.testing.assert_allclose(actual, [[probability(gram)] * 2 for gram in grams])


def test_log_ratios_match_reference_class_models():
    def trigrams(text):
        return [
            f"\0\0{word} "[i : i + 3]
            for word in text.split()
            for i in range(len(word) + 1)
        ]

    docs_by_class = [
        [*map(trigrams, np.array(TEXTS)[TOXIC_MASK == is_toxic])]
        for is_toxic in (False, True)
    ]
    term_freqs = [
        Counter(gram for doc in docs for gram in doc) for docs in docs_by_class
    ]
    doc_freqs = [
        Counter(gram for doc in docs for gram in set(doc)) for docs in docs_by_class
    ]
    pooled_counts = term_freqs[0] + term_freqs[1]

    def is_distinctive(gram, class_counts, other_counts):
        threshold = (
            1.5
            * class_counts.total()
            / (1.5 * class_counts.total() + other_counts.total())
        )
        total = class_counts[gram] + other_counts[gram]
        counts_and_shares = [
            (class_counts[gram], threshold),
            (other_counts[gram], 1 - threshold),
        ]
        evidence = sum(
            n * math.log(n / total / share) for n, share in counts_and_shares if n
        )
        return class_counts[gram] / total > threshold and evidence > 4

    def build_class_model(class_counts):
        scaled_counts = {
            gram: class_counts[gram] * pooled_counts.total() / class_counts.total()
            for gram in distinctive
        }
        bigram_counts = Counter(gram[1:] for gram in pooled_counts)
        counts_by_context = defaultdict(dict)
        for gram, n in {
            **pooled_counts,
            **scaled_counts,
            **bigram_counts,
            **Counter(gram[1:] for gram in bigram_counts),
        }.items():
            counts_by_context[gram[:-1]][gram] = n

        def probability(gram):
            counts = counts_by_context[gram[:-1]]
            discounted = {
                ngram: max(n - 0.75, 0) / max(sum(counts.values()), 1)
                for ngram, n in counts.items()
            }
            backoff = probability(gram[1:]) if gram[1:] else 2**-16
            return discounted.get(gram, 0) + (1 - sum(discounted.values())) * backoff

        return probability

    def log_ratio(text):
        known_grams = (gram for gram in trigrams(text) if gram in pooled_counts)
        return sum(
            math.log(toxic_model(gram) / clean_model(gram)) for gram in known_grams
        ) / len(trigrams(text))

    distinctive = [
        gram
        for gram in pooled_counts
        if is_distinctive(gram, *doc_freqs) or is_distinctive(gram, *doc_freqs[::-1])
    ]
    clean_model, toxic_model = map(build_class_model, term_freqs)
    texts = [*TEXTS[:17], "grawlixes", "blorf kalo qqq"]
    actual = build_kneser_ney_pair(Smoothing(order=3)).log_ratios(pa.array(texts))
    assert distinctive and log_ratio(texts[0]) > 0 > log_ratio(texts[1])
    np.testing.assert_allclose(actual, [*map(log_ratio, texts)])


def test_balanced_class_sampling_does_not_inflate_scores(spark):
    df = documents(spark, [generate_text(seed, 20) for seed in range(2000)])
    labels = df.select("doc_id", (col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    scored_df = score_toxicity(df, fit_toxicity(df, labels, max_rows=400))
    assert scored_df.agg(avg("score")).first()[0] == pytest.approx(0.1, abs=0.02)


@pytest.mark.parametrize("context", ["\0\0\0\0\0", "\0\0gra", "qqqqq"])
def test_probabilities_sum_to_one_per_class(context):
    characters = np.arange(2**16)
    grams = np.column_stack(
        [np.tile(code_points(context), (len(characters), 1)), characters]
    )
    np.testing.assert_allclose(
        build_kneser_ney_pair(Smoothing()).probabilities(grams).sum(axis=0), [1, 1]
    )


def test_generalizes_to_unseen_texts_and_inflections(spark, model):
    clean_texts = [generate_text(seed, 60) for seed in range(1000, 1050)]
    texts = [*clean_texts, *(f"{text} GRAWLIXES!" for text in clean_texts)]
    scores = [
        row.score
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ]
    assert max(scores[:50]) < 0.5 <= min(scores[50:])


def test_scores_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_text(0, 200_000) + " blorfed" * 5000
    df = documents(
        spark, [None, "", "?!", "日本 🎸", "k" * 100_000, text_with_toxic_suffix]
    )
    rows = collect_sorted(
        score_toxicity(df.union(df).withColumn("score", lit("old")), model)
    )
    assert rows[::2] == rows[1::2]
    assert [row.score for row in rows[:6]] == [0] * 6
    assert [row.score >= 0.5 for row in rows[6::2]] == [False, False, True]
    assert score_toxicity(df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_labels_for_both_classes(spark, labels):
    df = documents(spark, TEXTS[:3])
    model = fit_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(0 < row.score < 0.5 for row in score_toxicity(df, model).collect())


def test_held_out_accuracy(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .toArrow()
    )
    scores = held_out["score"].to_numpy()
    is_toxic = held_out["toxic"].to_numpy() == 1
    assert (scores[is_toxic, None] > scores[~is_toxic]).mean() > 0.95
    assert (held_out["predicted"].to_numpy() == is_toxic).mean() > 0.95
