"""Tests for language identification: n-gram kernel, ridge regression and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from linernotes.llm.language import (
    Presence,
    fit_languages,
    identify_languages,
    hash_char_ngrams,
)
from linernotes.llm.queries import document_languages
from linernotes.llm.sampling import sample_per_label
from tests.llm.support import collect_sorted, documents, generate_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("sch", "ung", "ei"),
    "cc": ("да", "ру", "ко"),
}
TRAINING = [
    (generate_text(seed, 12, syllables=syllables), language)
    for language, syllables in SYLLABLES.items()
    for seed in range(15)
]


def presence_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        return {
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }

    return np.array(
        [
            [
                len(left & right) / (len(left) * len(right)) ** 0.5
                for right in map(extract_ngrams, right_texts)
            ]
            for left in map(extract_ngrams, left_texts)
        ]
    )


def top_vote_share(votes):
    return votes.max(1) / np.sort(votes)[:, -2:].sum(1)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("123", "dd"), ("kalo mimi", None)]
    return fit_languages(
        spark.createDataFrame(TRAINING * 2 + invalid_rows, "text string, lang string")
    )


def test_kernel_counts_shared_ngrams():
    texts = [text for text, _ in TRAINING]
    ngram_hashes = [hash_char_ngrams(text, 4) for text in texts]
    presence = Presence(ngram_hashes, np.unique(np.concatenate(ngram_hashes)))
    np.testing.assert_allclose(presence.kernel(presence), presence_kernel(texts, texts))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    texts = [text for text, _ in TRAINING]
    targets = np.array(
        [[language == label for label in SYLLABLES] for _, language in TRAINING]
    )
    dual_coef = np.linalg.solve(
        presence_kernel(texts, texts) + 0.01 * np.eye(len(texts)), targets
    )
    mixed_texts = ["kalo schung eiei", "mika даруко lolo mi", "ru"]
    votes = np.maximum(presence_kernel(mixed_texts, texts) @ dual_coef, 0)
    predictions = model.classify(pa.array(mixed_texts))
    assert predictions.field("lang_pred").to_pylist() == [
        [*SYLLABLES][i] for i in votes.argmax(1)
    ]
    # No training text has an "r", which is half the letters of the last text.
    expected = top_vote_share(votes) * [1, 1, 1 / 2]
    np.testing.assert_allclose(predictions.field("score"), expected, atol=1e-5)


def test_matches_nystrom_on_untruncated_texts_with_few_landmarks(spark):
    rows = [(f"{'ka ' * 1500}{text}", language) for text, language in TRAINING]
    df = spark.createDataFrame(rows, "text string, lang string")
    sample_df = sample_per_label(df.select(col("lang").alias("label"), "text"), 12_000)
    landmarks = [row.text for row in sample_df.filter("rank <= 3").collect()]
    kernel = presence_kernel([text for text, _ in rows], landmarks)
    targets = np.array(
        [[language == label for label in SYLLABLES] for _, language in rows]
    )
    normal_matrix = kernel.T @ kernel + 0.01 * presence_kernel(landmarks, landmarks)
    mixed_texts = ["kalo schung eiei", "mika даруко lolo mi"]
    outputs = presence_kernel(mixed_texts, landmarks) @ np.linalg.solve(
        normal_matrix, kernel.T @ targets
    )
    predictions = fit_languages(df, landmarks=9).classify(pa.array(mixed_texts))
    np.testing.assert_allclose(
        predictions.field("score"), top_vote_share(outputs.clip(0)), atol=1e-5
    )


def test_breaks_ties_alphabetically_and_enforces_max_labels(spark):
    df = spark.createDataFrame(
        [("kalo", "bb"), ("kalo", "aa")], "text string, lang string"
    )
    predictions = fit_languages(df).classify(pa.array(["kalo"]))
    assert predictions.to_pylist() == [{"lang_pred": "aa", "score": 0.5}]
    with pytest.raises(ValueError, match="max_labels"):
        fit_languages(df, max_labels=1)


def test_handles_edge_case_rows(spark, model):
    digit_prefixed_text = "1 " * 600_000 + "schung eiung"
    df = documents(
        spark, [None, "", "42 !", "KALO MIKA", digit_prefixed_text, "дару " * 300_000]
    )
    df = df.union(df).withColumns({"score": lit("old"), "lang": lit("bb")})
    rows = collect_sorted(identify_languages(df, model))
    assert rows[::2] == rows[1::2]
    assert [row.lang_pred for row in rows[::2]] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "cc",
    ]
    assert [row.score for row in rows[:6]] == [0] * 6
    assert all(0.5 < row.score <= 1 for row in rows[6:])
    assert identify_languages(df.limit(0), model).count() == 0


def test_score_decreases_with_fraction_of_unseen_letters(model):
    texts = [
        "KALO MIKA",
        "kalo mika λόγος",
        "kalo λόγος και πράξη",
        "λόγος και πράξη",
        "日本語の本",
    ]
    predictions = model.classify(pa.array(texts))
    all_known, mostly_known, partly_known, *unknown = predictions.field(
        "score"
    ).to_pylist()
    assert all_known > mostly_known > 0.5 > partly_known > 0
    assert unknown == [0, 0]
    assert set(predictions.field("lang_pred").to_pylist()) <= set(SYLLABLES)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(documents(spark, ["kalo"]), model).first()[2:] == (
        "und",
        0,
    )


def test_held_out_accuracy(spark, corpus_dir, corpus_database):
    true_labels = dict(
        corpus_database.sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
