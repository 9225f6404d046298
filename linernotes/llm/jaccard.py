"""A Jaccard self-join over word n-grams, with Bayesian pruning of the candidates.

Candidate pairs share a MinHash band. Their signatures are compared in rounds, and a pair is pruned
as soon as the posterior probability that it meets the threshold falls below a tolerance. Remaining
pairs are verified on their exact n-gram sets (BayesLSH-Lite, from Satuluri and Parthasarathy,
"Bayesian locality sensitive hashing for fast similarity search").
"""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from linernotes.llm.columns import text_digest, unique_column_name, sanitise_text
from linernotes.llm.links import SKETCH_SCHEMA, Tiling, link_rows
from linernotes.llm.tasks import map_texts, store
from linernotes.llm.vectors import distinct, expand_ranges, sizes_to_offsets
from linernotes.llm.words import ngram_hashes, tokenise_script_aware
from linernotes.operators.joins import split_by_bloom_filter

HASHES = 160
HASHES_PER_ROUND = 16
# Maximum acceptable probability that a pair exactly at the threshold shares no band.
BAND_MISS_RATE = 1e-5


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches among ``n_compared`` hashes needed to avoid pruning.

    A pair is pruned if its posterior probability of meeting ``threshold`` is below ``tolerance``.
    Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior, whose mass
    above t equals the probability of at most m successes in n + 1 trials with success rate t.
    """
    trials = n_compared + 1
    binomial_pmf = (
        math.comb(trials, matches)
        * threshold**matches
        * (1 - threshold) ** (trials - matches)
        for matches in range(n_compared)
    )
    return sum(posterior < tolerance for posterior in accumulate(binomial_pmf))


def symmetric_difference_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the size of each pair's symmetric difference. Pairs must be sorted by ``left``.

    Toggling an element's membership in every set preserves symmetric differences. Elements found
    in most sets are toggled, which reduces near-duplicates to their few differing elements.
    """
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    elements = encoded.indices.to_numpy()
    n_unique = len(encoded.dictionary)
    sets = np.split(elements, sizes_to_offsets([*map(len, sets)])[1:-1])
    common = np.flatnonzero(2 * np.bincount(elements) > len(sets))
    if len(common):
        sets = [np.setxor1d(s, common, assume_unique=True) for s in sets]
    elements = np.concatenate(sets)
    sizes = np.array([*map(len, sets)])
    starts = sizes_to_offsets(sizes)
    in_left = np.zeros(n_unique, bool)
    overlap = np.zeros(len(left), int)
    for left_id, pos, count in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        right_ids = right[pos : pos + count]
        in_left[sets[left_id]] = True
        hits = np.flatnonzero(
            in_left[elements[expand_ranges(starts[right_ids], sizes[right_ids])]]
        )
        overlap[pos : pos + count] = np.diff(
            np.searchsorted(hits, sizes_to_offsets(sizes[right_ids]))
        )
        in_left[sets[left_id]] = False
    return sizes[left] + sizes[right] - 2 * overlap


class ShingleJaccard:
    """Jaccard ``Similarity`` over sets of lowercase word n-grams, stored as 64-bit hashes.

    Text is tokenised on whitespace, or per character in scripts written without spaces.
    """

    cheap_screen = False

    def __init__(
        self, shingle_size: int = 5, threshold: float = 0.8, tolerance: float = 1e-7
    ):
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be positive, and the threshold above 0 and at most 1"
            )
        self._words = shingle_size
        self._threshold = threshold
        valid_sizes = (
            n
            for n in range(1, 17)
            if (1 - threshold**n) ** (HASHES // n) <= BAND_MISS_RATE
        )
        band_size = max(valid_sizes, default=1)
        self.tables = self.head_tables = HASHES // band_size
        self.key_bytes = 2 * band_size
        self._looks = [
            (n_compared, min_required_matches(n_compared, threshold, tolerance))
            for n_compared in range(HASHES_PER_ROUND, HASHES + 1, HASHES_PER_ROUND)
        ]
        self._permutations = np.random.default_rng(0).integers(
            2**32, size=(HASHES, 2), dtype="u4"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct n-gram hashes. Texts under n words form one shingle."""
        words = tokenise_script_aware(pc.utf8_lower(texts))
        hashes_by_length = list(ngram_hashes(words.hashes(), self._words))
        lengths = np.clip(np.diff(words.offsets), 1, self._words)
        return [
            distinct(hashes_by_length[length - 1][start : end - length + 1])
            for length, (start, end) in zip(lengths, pairwise(words.offsets))
        ]

    def sketch(self, payload: Column) -> Column:
        return map_texts(payload, self._sketch_texts, SKETCH_SCHEMA)

    def screen(
        self, codes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        signatures = codes.view(np.uint16)
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.uint8)
        for n_compared, required in self._looks:
            hashes = np.ascontiguousarray(
                signatures[:, n_compared - HASHES_PER_ROUND : n_compared]
            )
            equal = hashes.take(left[candidates], axis=0) == hashes.take(
                right[candidates], axis=0
            )
            matches += equal.sum(axis=1, dtype=np.uint8)
            candidates = candidates[matches >= required]
            matches = matches[matches >= required]
        return candidates

    def verify(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = self.shingle_sets(payloads)
        sizes = np.array([len(s) for s in sets])
        total_size = sizes[left] + sizes[right]
        diff_size = symmetric_difference_sizes(sets, left, right)
        return (total_size - diff_size) / (total_size + diff_size) >= self._threshold

    def _sketch_texts(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        # Keep only the low 16 bits of each MinHash. Collisions can add candidates but never drop any.
        signatures = np.zeros((len(sets), HASHES), np.uint16)
        for i, (factor, shift) in enumerate(self._permutations):
            signatures[sizes > 0, i] = np.minimum.reduceat(
                shingles * (factor | 1) + shift, starts
            )
        fingerprints = [
            xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(fingerprints, pa.binary()),
                sizes,
                [row.tobytes() for row in signatures],
            ],
            ["identity", "weight", "code"],
        )


def jaccard_join(
    documents: DataFrame,
    similarity: ShingleJaccard = ShingleJaccard(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``(doc_id, digest, n_links, class_id, kept)`` for each ``(doc_id, text)`` row.

    Two rows are linked if their full texts meet the similarity threshold. There are no false
    positives, and by default a pair exactly at the threshold is missed with a probability of about
    4 in a million. ``class_id`` is the smallest ``doc_id`` in the connected component, ``kept``
    marks that document, and ``digest`` is the text's SHA-256. Texts that are null or have no words
    are never linked. Repeated rows count as duplicates, null ids sort last, other columns are
    ignored, and empty input gives empty output.
    """
    text = sanitise_text()
    rows = documents.select(
        col("doc_id").alias("id"),
        text_digest(text).alias("digest"),
        text.alias("payload"),
    )
    return link_rows(rows, similarity, tiling).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleJaccard = ShingleJaccard()
) -> DataFrame:
    """Return one unchanged row per ``jaccard_join`` component, even if that row has duplicates.

    Only rows that a Bloom filter flags as possibly dropped or repeated are shuffled.
    """
    key = unique_column_name(documents, "key")
    duplicates_df = store(
        jaccard_join(documents, similarity)
        .groupBy(struct("doc_id", "digest").alias(key), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    keyed_df = documents.withColumn(
        key, struct("doc_id", text_digest(sanitise_text()).alias("digest"))
    )
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, duplicates_df, [key])
    drop_keys_df = duplicates_df.filter(~col("kept")).select(key)
    deduplicated_df = candidates_df.dropDuplicates([key]).join(
        drop_keys_df, key, "left_anti"
    )
    return unmatched_df.drop(key).union(deduplicated_df.drop(key))
