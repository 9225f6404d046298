"""Language identification by kernel ridge regression over a string kernel.

Uses the blended-spectrum presence kernel: the number of distinct character n-grams, up to a maximum
length, that two texts share, divided by the geometric mean of their n-gram counts (Ionescu, Popescu
and Cahill, "Can characters reveal your native language?"). The Nystroem method restricts the
regression to the span of a few landmark texts, so fitting solves one small system for all the
one-versus-rest targets, and prediction needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from linernotes.llm.columns import sanitise_text
from linernotes.llm.sampling import sample_per_label
from linernotes.llm.tasks import map_batches, map_texts, store
from linernotes.llm.vectors import distinct, find
from linernotes.llm.words import Utf8Buffer, class_table, code_points
from linernotes.sources.scratch import drop_materialized

UNDETERMINED = "und"

_BATCH_TEXTS = 256
_BLOCK_GRAMS = 8192
_CHUNK_CHARS = 1 << 20
_FITTING_TASKS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_char_ngrams(text: str, max_n: int) -> np.ndarray:
    """Return the sorted, distinct character n-gram hashes of a text, or none if it has no letters.

    Text is lowercased, and each run of characters between words is collapsed to a single space.
    """
    chars = code_points(f" {text.lower()} ")
    if not class_table(r"\p{L}")[chars].any():
        return np.empty(0, np.uint32)
    in_word = class_table(r"[\p{L}\p{M}]")[chars]
    chars = np.where(in_word, chars, np.uint32(0x20))[
        in_word | np.append(True, in_word[:-1])
    ]
    ngrams = np.empty(0, np.uint32)
    for start in range(0, len(chars), _CHUNK_CHARS):
        chunk = chars[start : start + _CHUNK_CHARS + max_n - 1]
        hash_arrays = [ngrams]
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for offset in range(max_n):
            hashes = (hashes[:-1] + chunk[offset:]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            hash_arrays.append(hashes)
        ngrams = distinct(np.concatenate(hash_arrays))
    return ngrams


class Presence:
    """Sparse text-by-n-gram presence matrix. Dot products of its rows are kernel values."""

    def __init__(self, ngram_sets: Sequence[np.ndarray], vocab: np.ndarray):
        self.sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        columns = find(vocab, np.concatenate(ngram_sets))
        self._rows = np.repeat(np.arange(len(ngram_sets)), self.sizes)[columns >= 0]
        self._columns = columns[columns >= 0]
        self._width = len(vocab)

    def column_blocks(self) -> Iterator[np.ndarray]:
        """Iterate over the indices of non-zero columns in blocks of bounded size."""
        used = np.flatnonzero(np.bincount(self._columns))
        return (
            used[start : start + _BLOCK_GRAMS]
            for start in range(0, len(used), _BLOCK_GRAMS)
        )

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix with one row per text."""
        col_map = np.full(self._width, len(columns))
        col_map[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.sizes), len(columns) + 1))
        matrix[self._rows, col_map[self._columns]] = (
            np.maximum(self.sizes, 1) ** -0.5
        )[self._rows]
        return matrix[:, :-1]

    def kernel(self, other: "Presence") -> np.ndarray:
        """Return the kernel matrix between these texts and those in ``other``."""
        products = (
            self.dense(block) @ other.dense(block).T for block in self.column_blocks()
        )
        return sum(products, np.zeros((len(self.sizes), len(other.sizes))))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the product of the landmarks' presence matrix and their dual coefficients.
    Precomputing it gives the same scores as evaluating the kernel against every landmark, at a cost
    independent of the number of landmarks. ``alphabet`` holds every letter in the training sample.
    """

    languages: list[str]
    alphabet: str
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict each text's language as a struct of ``lang_pred`` and ``score``.

        The score is the top output divided by the sum of the top two, so additional languages do
        not dilute it. It is scaled by the fraction of the text's letters that are in the alphabet,
        because predictions for an unseen script are arbitrary.

        Texts are not truncated. A text that is null or has no letters gets ``und`` with a score of
        0, as does every text if there was no training data. Ties go to the language that sorts first.
        """
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast.value.classify(texts),
            "lang_pred string, score double",
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Classify a batch of texts on an executor. See ``predict`` for the output."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        predictions, scores = [], []
        for batch in _presence_batches(texts, self.longest, self.grams):
            outputs = np.zeros((len(batch.sizes), max(len(self.languages), 1)))
            for block in batch.column_blocks():
                outputs += batch.dense(block) @ self.weights[block]
            class_scores = np.maximum(outputs.round(12), 0)
            predictions.append(
                np.where(batch.sizes > 0, class_scores.argmax(axis=1), -1)
            )
            top_two = np.sort(class_scores, axis=1)[:, -2:]
            scores.append(top_two[:, -1] / np.maximum(top_two.sum(axis=1), 1e-12))
        scores = np.concatenate(scores) * _alphabet_coverage(texts, self.alphabet)
        columns = [pa.array(labels[np.concatenate(predictions)]), scores.round(6)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(
    labelled_df: DataFrame,
    max_rows: int = 12_000,
    landmarks: int = 384,
    max_n: int = 4,
    reg_param: float = 0.01,
    max_labels: int = 1000,
) -> LanguageModel:
    """Fit a classifier on ``(text, lang)`` rows, ignoring those with no language or no letters.

    Training uses a sample of at most ``max_rows`` distinct, untruncated texts, balanced across
    languages. The ``landmarks`` are full texts from that sample, selected round-robin by language.
    The model is broadcast and holds one weight per landmark n-gram per language, so a ``lang``
    column with more than ``max_labels`` distinct values is rejected as a likely mistake.
    """
    rows = labelled_df.select(
        col("lang").cast("string").alias("label"), sanitise_text().alias("text")
    )
    valid_df = rows.filter(col("text").rlike(r"\p{L}"))
    sample_df = store(sample_per_label(valid_df, max_rows, max_labels))
    languages = sorted(
        row.label for row in sample_df.select("label").distinct().collect()
    )
    if not languages:
        drop_materialized(sample_df)
        return LanguageModel([], "", max_n, np.empty(0, np.uint32), np.empty((0, 0)))

    landmark_rows = sample_df.orderBy("rank", "label").take(
        max(landmarks, len(languages))
    )
    ngram_sets = [hash_char_ngrams(row.text, max_n) for row in landmark_rows]
    vocab = distinct(np.concatenate(ngram_sets))
    basis = Presence(ngram_sets, vocab)
    gram_matrix, moments, alphabet = _normal_equations(
        sample_df, languages, max_n, vocab, basis
    )
    drop_materialized(sample_df)

    # On whitened Nystroem features, kernel ridge regression reduces to ordinary ridge regression.
    eigvals, eigvecs = np.linalg.eigh(basis.kernel(basis))
    whitening = eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
    system = whitening.T @ gram_matrix @ whitening + reg_param * np.eye(
        whitening.shape[1]
    )
    dual_coef = whitening @ np.linalg.solve(system, whitening.T @ moments)
    weights = np.zeros((len(vocab), len(languages)))
    for block in basis.column_blocks():
        weights[block] = basis.dense(block).T @ dual_coef
    return LanguageModel(languages, alphabet, max_n, vocab, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, overwriting any columns with those names.

    Duplicate rows are preserved, and empty input gives empty output.
    """
    prediction = model.predict(col("text"))
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _normal_equations(
    sample_df: DataFrame,
    languages: list[str],
    max_n: int,
    vocab: np.ndarray,
    basis: Presence,
) -> tuple[np.ndarray, np.ndarray, str]:
    """Return ``K'K``, ``K'Y`` and the alphabet, for kernel matrix ``K`` and one-hot labels ``Y``."""
    broadcast = sample_df.sparkSession.sparkContext.broadcast((vocab, basis))
    n_landmarks = len(basis.sizes)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab, landmarks = broadcast.value
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        characters = set()
        for batch in batches:
            characters.update(*batch["text"].to_pylist())
            presence_batches = _presence_batches(batch["text"], max_n, local_vocab)
            kernel = np.vstack(
                [presence.kernel(landmarks) for presence in presence_batches]
            )
            targets = np.eye(len(languages))[
                [*map(languages.index, batch["label"].to_pylist())]
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()], "seen": ["".join(characters)]})

    n_tasks = min(
        _FITTING_TASKS, sample_df.sparkSession.sparkContext.defaultParallelism
    )
    partials = map_batches(
        sample_df.repartition(n_tasks), sum_partition, "sums binary, seen string"
    ).collect()
    total = sum(np.frombuffer(row.sums) for row in partials)
    letters = sorted({char for row in partials for char in row.seen if char.isalpha()})
    return *np.hsplit(total.reshape(n_landmarks, -1), [n_landmarks]), "".join(letters)


def _alphabet_coverage(texts: pa.Array, alphabet: str) -> np.ndarray:
    """Return the fraction of each text's letters that are in ``alphabet``, ignoring case."""
    if not alphabet:
        return np.zeros(len(texts))
    buffer = Utf8Buffer(texts)
    is_char_start = buffer.character_starts()

    def count_matches(character_class: str) -> np.ndarray:
        positions = np.flatnonzero(buffer.within(character_class) & is_char_start)
        return np.diff(np.searchsorted(positions, buffer.offsets))

    return np.minimum(
        count_matches(f"(?i:[{alphabet}])") / np.maximum(count_matches(r"\p{L}"), 1), 1
    )


def _presence_batches(
    texts: pa.Array, max_n: int, vocab: np.ndarray
) -> Iterator[Presence]:
    for start in range(0, len(texts), _BATCH_TEXTS):
        batch = texts[start : start + _BATCH_TEXTS].to_pylist()
        yield Presence([hash_char_ngrams(text, max_n) for text in batch], vocab)
