"""Score toxicity using the likelihood ratio of two class-conditional Kneser-Ney models.

Both are character-level models, so they generalise to new forms of a known stem. The highest order
uses per-class counts, and both models back off to the same continuation counts. An n-gram that is
too rare or too evenly distributed to separate the classes uses its pooled count in both models.
Otherwise, sampling noise in neutral words would outweigh the few discriminative ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, broadcast, coalesce, count_if, exp, lit

from linernotes.llm.columns import sanitise_text
from linernotes.llm.sampling import sample_per_label
from linernotes.llm.tasks import (
    map_batches,
    map_texts,
    release_unused_memory,
    store,
    batch_texts_by_bytes,
)
from linernotes.llm.vectors import distinct, expand_ranges, find, hash_rows
from linernotes.llm.words import code_points, tokenise_alphanumeric
from linernotes.operators.rows import union_all
from linernotes.sources.scratch import drop_materialized

NUM_FOLDS = 4

_ALPHABET_SIZE = 1 << 16
_MIN_SCALE = 1e-3


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney smoothing and feature selection parameters.

    An n-gram keeps its per-class counts if its document frequencies give a log-likelihood ratio
    above ``min_evidence`` nats against the null hypothesis that it is at most ``min_ratio`` times
    as common in one class as in the other.
    """

    order: int = 5
    discount: float = 0.75
    min_ratio: float = 1.5
    min_evidence: float = 4.0


class CharNgrams:
    """Character n-grams for a batch of texts: one per character of a word and one for its end."""

    def __init__(self, texts: pa.Array, order: int):
        self.words = tokenise_alphanumeric(texts)
        padding = "\0" * (order - 1)
        vocab = self.words.dictionary.to_numpy(zero_copy_only=False)
        chars = code_points(
            "".join(f"{padding}{word} " for word in vocab) + "\0" * order
        )
        windows = sliding_window_view(chars, order)
        windows = windows[windows[:, -1] != 0]
        _, first_idx, self.codes = np.unique(hash_rows(windows.T), True, True)
        self.grams = windows[first_idx]
        self.word_offsets = np.append(0, np.flatnonzero(windows[:, -1] == 0x20) + 1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by distinct n-gram, over the n-gram occurrences in each text."""
        word_totals = np.add.reduceat(values[self.codes], self.word_offsets[:-1])
        num_texts = len(self.words.offsets) - 1
        return np.bincount(
            self.words.owners(), word_totals[self.words.codes], num_texts
        )

    def tallies(self, groups: np.ndarray, num_groups: int) -> np.ndarray:
        """Return the term and document frequency of each n-gram in each group of texts."""
        sizes = np.diff(self.word_offsets)[self.words.codes]
        ngram_ids = self.codes[
            expand_ranges(self.word_offsets[self.words.codes], sizes)
        ]
        occurrences = ngram_ids * len(groups) + np.repeat(self.words.owners(), sizes)
        freqs = np.zeros((len(self.grams) * num_groups, 2), np.int64)
        for i, keys in enumerate([occurrences, distinct(occurrences)]):
            ngram_idx, text_idx = np.divmod(keys, len(groups))
            freqs[:, i] = np.bincount(
                ngram_idx * num_groups + groups[text_idx], None, len(freqs)
            )
        return freqs.reshape(len(self.grams), num_groups, 2)


class DiscountingLevel:
    """One order of interpolated absolute discounting, with a column of ``counts`` per model."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discount: float):
        self._length = ngrams.shape[1]
        self._keys, sort_idx = np.unique(hash_rows(ngrams.T), return_index=True)
        self._contexts, context_ids = np.unique(
            hash_rows(ngrams[sort_idx, :-1].T), return_inverse=True
        )
        counts = counts[sort_idx]
        totals = np.column_stack([np.bincount(context_ids, col) for col in counts.T])
        discounted = np.maximum(counts - discount, 0) / np.maximum(
            totals[context_ids], 1
        )
        backoff = 1 - np.column_stack(
            [np.bincount(context_ids, col) for col in discounted.T]
        )
        # Append sentinel rows for unseen n-grams and contexts.
        self._kept = np.vstack([discounted, np.zeros(counts.shape[1])])
        self._left = np.vstack([backoff, np.ones(counts.shape[1])])

    def knows(self, ngrams: np.ndarray) -> np.ndarray:
        return find(self._keys, hash_rows(ngrams.T)) >= 0

    def interpolate(self, ngrams: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        suffixes = ngrams[:, -self._length :].T
        discounted = self._kept[find(self._keys, hash_rows(suffixes))]
        return (
            discounted
            + self._left[find(self._contexts, hash_rows(suffixes[:-1]))] * lower_probs
        )


class KneserNeyPair:
    """The non-toxic and toxic language models.

    ``freqs`` is indexed by n-gram, class and frequency type (term or document).
    """

    def __init__(self, ngrams: np.ndarray, freqs: np.ndarray, smoothing: Smoothing):
        self._order = smoothing.order
        seen = freqs.any(axis=(1, 2))
        ngrams, (counts, doc_freqs) = ngrams[seen], np.moveaxis(
            freqs[seen], 2, 0
        ).astype(float)
        scaled_counts = counts * (counts.sum() / np.maximum(counts.sum(axis=0), 1))
        pooled_counts = counts.sum(axis=1, keepdims=True)
        top_counts = np.where(
            _is_discriminative(doc_freqs, smoothing), scaled_counts, pooled_counts
        )
        self._levels = [DiscountingLevel(ngrams, top_counts, smoothing.discount)]
        while ngrams.shape[1] > 1:
            _, first_idx, continuation_counts = np.unique(
                hash_rows(ngrams[:, 1:].T), True, False, True
            )
            ngrams = ngrams[first_idx, 1:]
            self._levels.insert(
                0,
                DiscountingLevel(
                    ngrams, continuation_counts[:, None], smoothing.discount
                ),
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the non-toxic and toxic model probabilities of each n-gram's last character."""
        probs = np.full((len(ngrams), 1), 1 / _ALPHABET_SIZE)
        for level in self._levels:
            probs = level.interpolate(ngrams, probs)
        return probs

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return toxic minus non-toxic log-likelihood per character, or null if a text has no words.

        N-grams unseen in both classes, such as those in another script, contribute no evidence.
        """
        char_ngrams = CharNgrams(texts, self._order)
        non_toxic, toxic = np.log(self.probabilities(char_ngrams.grams)).T
        evidence = (toxic - non_toxic) * self._levels[-1].knows(char_ngrams.grams)
        lengths = char_ngrams.totals(np.ones(len(char_ngrams.grams)))
        ratios = char_ngrams.totals(evidence) / np.maximum(lengths, 1)
        return pa.array(ratios, mask=lengths == 0)

    def log_ratio(self, text: Column) -> Column:
        models_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: models_bc.value.log_ratios(texts), "double"
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of language models with logistic calibration over ``asinh(log ratio / scale)``."""

    models: KneserNeyPair
    scale: float = _MIN_SCALE
    slope: float = 2.0
    intercept: float = -2.0

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        logit = (
            self.slope * asinh(self.models.log_ratio(text) / self.scale)
            + self.intercept
        )
        return coalesce(1 / (1 + exp(-logit)), lit(0.0))

    def calibrated(
        self, ratios: np.ndarray, is_toxic: np.ndarray, shift: float
    ) -> "ToxicityModel":
        """Return a model calibrated on held-out log ratios.

        Regularisation keeps the fit close to the current parameters when there are few examples.
        ``shift`` corrects the class prior: the population log odds of toxicity minus the sample's.
        """
        if is_toxic.all() or not is_toxic.any():
            return self
        scale = max(float(np.median(np.abs(ratios[~is_toxic]))), _MIN_SCALE)
        features = np.column_stack([np.arcsinh(ratios / scale), np.ones(len(ratios))])
        weights = prior = np.array([self.slope, self.intercept])
        # Use an upper bound on the Hessian so that updates never overshoot.
        inv_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(2))
        while True:
            probs = (1 + np.tanh(features @ weights / 2)) / 2
            update = inv_hessian @ (features.T @ (is_toxic - probs) - (weights - prior))
            weights = weights + update
            if np.abs(update).max() < 1e-5:
                slope, intercept = weights.tolist()
                return ToxicityModel(
                    self.models, scale, max(slope, 0.01), intercept + shift
                )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    smoothing: Smoothing = Smoothing(),
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` documents and their ``(doc_id, toxic)`` labels.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. If either class has
    no examples, every text scores below 0.5. Training samples at most ``max_rows`` labelled
    documents, half from each class, and the model retains every n-gram in that sample. Scores are
    calibrated by cross-validation and adjusted to the toxic rate among all labelled documents.
    """
    doc_labels_df = store(
        labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("label"))
    )
    sampled_labels_df = sample_per_label(doc_labels_df, max_rows)
    sample_df = store(
        documents.select("doc_id", sanitise_text().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn("fold", F.col("rank") % NUM_FOLDS)
        .distinct()
    )
    ngrams, freqs = _count_ngrams(sample_df, smoothing.order)

    def score_held_out_fold(fold: int) -> DataFrame:
        fold_models = KneserNeyPair(
            ngrams, np.delete(freqs, fold, axis=1).sum(axis=1), smoothing
        )
        ratio = fold_models.log_ratio(F.col("text")).alias("ratio")
        release_unused_memory()
        return sample_df.filter(F.col("fold") == fold).select("doc_id", "label", ratio)

    held_out = union_all(map(score_held_out_fold, range(NUM_FOLDS)))
    held_out = held_out.groupBy("doc_id", "label").agg(F.max("ratio").alias("ratio"))
    held_out = held_out.toArrow().drop_null().sort_by("doc_id")
    shift = _log_odds(doc_labels_df) - _log_odds(
        sample_df.select("doc_id", "label").distinct()
    )
    drop_materialized(doc_labels_df, sample_df)
    model = ToxicityModel(KneserNeyPair(ngrams, freqs.sum(axis=1), smoothing))
    release_unused_memory()
    return model.calibrated(
        held_out["ratio"].to_numpy(), held_out["label"].to_numpy(), shift
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column containing each row's toxicity score.

    Duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    return documents.withColumn("score", model.score(F.col("text")))


def _log_odds(labels: DataFrame) -> float:
    num_toxic, num_non_toxic = labels.agg(
        count_if("label"), count_if(~F.col("label"))
    ).first()
    return math.log(max(num_toxic, 1) / max(num_non_toxic, 1))


def _count_ngrams(sample_df: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams as code point rows, with term and document frequencies by fold and class."""
    char_cols = [f"letter_{i}" for i in range(order)]
    freq_cols = [f"tally_{i}" for i in range(NUM_FOLDS * 2 * 2)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_texts_by_bytes(batch["text"]):
                char_ngrams = CharNgrams(batch["text"][chunk], order)
                counts = char_ngrams.tallies(
                    batch["group"][chunk].to_numpy(), NUM_FOLDS * 2
                )
                columns = np.hstack(
                    [char_ngrams.grams, counts.reshape(-1, len(freq_cols))]
                ).T
                yield pa.record_batch(list(columns), [*char_cols, *freq_cols])

    texts_df = sample_df.select(
        "text", (F.col("fold") * 2 + F.col("label").cast("int")).alias("group")
    )
    table = (
        map_batches(
            texts_df,
            count_partition,
            ", ".join(f"{name} long" for name in [*char_cols, *freq_cols]),
        )
        .groupBy(*char_cols)
        .agg(*(F.sum(name).alias(name) for name in freq_cols))
        .select(array(*char_cols, *freq_cols).cast("array<float>").alias("row"))
        .toArrow()
    )
    rows = (
        table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, order + len(freq_cols))
    )
    return rows[:, :order].astype(np.uint32), rows[:, order:].reshape(
        -1, NUM_FOLDS, 2, 2
    )


def _is_discriminative(doc_freqs: np.ndarray, smoothing: Smoothing) -> np.ndarray:
    """Flag n-grams that pass a one-sided binomial likelihood-ratio test for either class."""
    class_totals = doc_freqs.sum(axis=0) + 1e-3
    bound = (
        smoothing.min_ratio
        * class_totals
        / (smoothing.min_ratio * class_totals + class_totals[::-1])
    )
    ngram_totals = doc_freqs.sum(axis=1, keepdims=True)
    share = np.clip(doc_freqs / ngram_totals, 1e-9, 1 - 1e-9)
    kl_divergence = share * np.log(share / bound) + (1 - share) * np.log(
        (1 - share) / (1 - bound)
    )
    is_significant = (share > bound) & (
        ngram_totals * kl_divergence > smoothing.min_evidence
    )
    return is_significant.any(axis=1, keepdims=True)
