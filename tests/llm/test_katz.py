"""Tests for the sharded Katz backoff model against a recursive reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from linernotes.llm.katz import fit_and_score
from linernotes.llm.queries import language_model_scores
from linernotes.llm.statements import ADD_ONE_SCORES_SQL
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents
from tests.support.frames import assert_same_rows

BEGIN, END = " begin", " end"


def tokenize(text):
    return [*re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()), END]


def extract_ngrams(text, length):
    padded = [BEGIN] * (length - 1) + tokenize(text)
    return list(zip(*(padded[i:] for i in range(length))))


def fit_reference_katz(training_texts, order):
    """Fit a Katz model and return a function mapping an n-gram to P(last word | context)."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text, length)
        )
        count_of_counts = Counter(counts.values())
        cutoff_term = 6 * count_of_counts[6] / count_of_counts[1]
        for count in count_of_counts.keys() & range(1, 6):
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            if (
                cutoff_term < 1
                and 0
                < (discount := (turing_ratio - cutoff_term) / (1 - cutoff_term))
                <= 1
            ):
                discounts[length, count] = discount
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def distribution(context):
        counts = counts_by_context[context]
        discounted = {
            word: n * discounts.get((len(context) + 1, n), 1)
            for word, n in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in counts) if context else 0
        )
        return (
            discounted,
            total,
            (1 - sum(discounted.values()) / total) / (1 - lower_order_mass),
        )

    def probability(ngram):
        discounted, total, backoff = distribution(ngram[:-1])
        if ngram[-1] in discounted:
            return discounted[ngram[-1]] / total
        return backoff * (probability(ngram[1:]) if len(ngram) > 1 else 1)

    return probability


def generate_zipf_texts(count, vocab_size, max_words):
    rng = random.Random(1)
    words, weights = zip(*((f"w{rank}", 1 / rank) for rank in range(1, vocab_size)))
    lengths = (rng.randint(0, max_words) for _ in range(count))
    return [" ".join(rng.choices(words, weights, k=length)) for length in lengths]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        "hot pair " * 5000,
        *generate_zipf_texts(400, 3000, 60),
        *EDGE_CASE_TEXTS,
    ]
    model, scored_df = fit_and_score(
        documents(spark, texts), col("doc_id") % 5 > 0, order, shard_tokens=1000
    )
    probability = fit_reference_katz(
        [text for i, text in enumerate(texts) if i % 5], order
    )
    expected = [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(t, order))
        for t in texts
    ]
    assert [row.score for row in collect_sorted(scored_df)] == pytest.approx(
        expected, rel=1e-9
    )
    assert all(
        len(order_model.sharding.split) > 2 for order_model in model.orders.values()
    )


def test_conditional_probabilities_sum_to_one(spark):
    texts = generate_zipf_texts(100, 400, 20)
    model, _ = fit_and_score(documents(spark, texts), lit(True), 2, shard_tokens=200)
    words = sorted({word for text in texts for word in text.split()} | {"unknown"})
    scores = [
        row.score for row in collect_sorted(model.score(documents(spark, ["", *words])))
    ]
    # A single-word text has probability P(word | BEGIN) * P(END | word).
    probability = fit_reference_katz(texts, 2)
    first_word_probs = [
        10**score / probability((word, END)) for word, score in zip(words, scores[1:])
    ]
    assert 10 ** scores[0] + sum(first_word_probs) == pytest.approx(1, abs=1e-12)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    schema = "doc_id long, text string, score string, training int, `a.b` int"
    df = spark.createDataFrame([(None, "A a", "old", 1, None)] * 2, schema)
    _, scored_df = fit_and_score(df, lit(True))
    first, second = scored_df.collect()
    assert first == second
    assert first[:5] == (None, 1, None, 3, 3)
    assert first.base_score == pytest.approx(2 * math.log10(5 / 9) + math.log10(3 / 9))


def test_handles_empty_training_set_and_empty_input(spark):
    _, scored_df = fit_and_score(
        documents(spark, ["a b", None]), lit(None).cast("boolean"), 3
    )
    assert [tuple(row) for row in collect_sorted(scored_df)] == [
        (0, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]
    assert fit_and_score(documents(spark, []), lit(True))[1].count() == 0


def test_sample_corpus_baseline_matches_sql_and_katz_outperforms_it(
    spark, corpus_dir, corpus_database
):
    rows = language_model_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], corpus_database.sql(ADD_ONE_SCORES_SQL).fetchall()
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
