"""Detect benchmark contamination in documents using approximate string matching.

An item with a budget of k edits is split into k + 1 pieces. By the pigeonhole principle, any match
contains at least one piece unchanged. Exact piece lookups generate candidates, and only the window
around each hit is verified against the item, using Myers' bit-parallel algorithm ("A fast
bit-vector algorithm for approximate string matching based on dynamic programming"). Tokens are
words with case and punctuation ignored, so formatting does not affect the distance, and each word
substitution, insertion or deletion costs one edit.

The guarantee holds for any split points. If an even split produces a piece shared by many items,
such as the prefix of a question template, the split points are adjusted to give the rarest pieces.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from linernotes.llm.columns import text_digest, unique_column_name, sanitise_text
from linernotes.llm.phrase_routes import build_anchor_table, search_blocks
from linernotes.llm.tasks import map_texts, store, batch_texts_by_bytes
from linernotes.llm.words import Words, ngram_hashes, tokenise_alphanumeric
from linernotes.operators.joins import balanced_join
from linernotes.sources.scratch import drop_materialized

_FREQUENT_PIECE_THRESHOLD = 4
_MAX_ADJUSTED_PIECE_LENGTH = 16
_MATCH_FIELDS = ("item_id", "distance", "budget", "end_word")
_MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 8 << 20,
    output: str = "matches",
    min_words: int = 1,
) -> DataFrame:
    """Add an ``output`` array of ``(item_id, distance, budget, end_word)`` matches to every row.

    An item of n words has a budget of ``floor(error_rate * n)`` edits. ``distance`` is the minimum
    edit distance between the item and any passage of the text, and ``end_word`` is the exclusive end
    word offset of the first such passage. Matches within the budget are never missed, regardless of
    text length.

    ``benchmark`` has columns ``(item_id, text)``. Its rows are deduplicated and its ids may be null.
    Items and texts that are null or have no words never match, nor do items shorter than
    ``min_words``. An empty benchmark produces no matches. Duplicate documents are preserved, and an
    existing ``output`` column is overwritten.

    A benchmark of up to ``block_bytes`` is broadcast to avoid shuffling the corpus. A larger one is
    partitioned across the executors in blocks of about that size, and each text is routed only to
    blocks with which it shares a piece. The number of corpus scans is then independent of the
    number of blocks.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), sanitise_text().alias("text"))
    items = store(items.distinct())
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    if num_blocks == 1:
        index = PieceIndex(items.toArrow(), error_rate, min_words)
        index = documents.sparkSession.sparkContext.broadcast(index)
        matches = map_texts(
            col("text"), lambda texts: index.value.search(texts), _MATCHES_TYPE
        )
        annotated = documents.withColumn(output, sort_array(matches))
    else:
        partitioned_items = items.withColumn(
            "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
        )
        hits = _find_hits_in_blocks(
            documents, partitioned_items, error_rate, min_words, 4 * block_bytes
        )
        annotated = _with_hits(documents, hits, output)
    drop_materialized(items)
    return annotated


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 5, **options: float
) -> DataFrame:
    """Drop rows in which ``find_contamination`` matches an item of at least ``min_words`` words.

    Other rows are returned unchanged. Shorter items, such as the answer "Yes.", are ignored because
    they occur in many unrelated texts and would cause false positives.
    """
    matches_col = unique_column_name(documents, "matches")
    annotated = find_contamination(
        documents, benchmark, output=matches_col, min_words=min_words, **options
    )
    return annotated.filter(size(matches_col) == 0).drop(matches_col)


def count_hits_per_item(found: DataFrame, matches_col: str = "matches") -> DataFrame:
    """Aggregate ``find_contamination`` output into ``(item_id, documents, verbatim)`` counts."""
    counts = count("*").alias("documents"), count_if(col("distance") == 0).alias(
        "verbatim"
    )
    return found.select(inline(matches_col)).groupBy("item_id").agg(*counts)


class PieceIndex:
    """Inverted index of the pieces in a block of benchmark items, keyed by length and hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int = 1):
        words = tokenise_alphanumeric(items["text"].combine_chunks())
        self._vocabulary = words.dictionary
        self._ids = items["item_id"].to_pylist()
        self._patterns = [
            words.codes[start:end] for start, end in pairwise(words.offsets)
        ]
        self._budgets = [
            _edit_budget(len(pattern), error_rate) for pattern in self._patterns
        ]
        pieces_by_length = defaultdict(list)
        for item_idx, start, length in _split_items_into_pieces(
            words, error_rate, min_words
        ):
            pieces_by_length[length].append((item_idx, start))

        self._pieces: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for length, hashes in enumerate(
            ngram_hashes(words.codes, max(pieces_by_length, default=0)), 1
        ):
            for item_idx, start in pieces_by_length[length]:
                piece_hash = int(hashes[words.offsets[item_idx] + start])
                self._pieces.setdefault(length, {}).setdefault(piece_hash, []).append(
                    (item_idx, start)
                )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words = tokenise_alphanumeric(texts)
        vocabulary_ids = pc.index_in(words.dictionary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        token_ids = vocabulary_ids.to_numpy()[words.codes]
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in self._alignments(
            token_ids, words.offsets
        ).items():
            text_tokens = token_ids[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            pattern, budget = self._patterns[item_idx].tolist(), self._budgets[item_idx]
            distance, end = min(
                closest_passage(pattern, text_tokens[start:stop].tolist(), start)
                for start, stop in _merge_overlapping_windows(
                    starts, budget, len(pattern) + budget
                )
            )
            if distance <= budget:
                matches[text_idx].append((self._ids[item_idx], distance, budget, end))
        return pa.array(matches, _ARROW_MATCHES_TYPE)

    def _alignments(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Map each ``(text_idx, item_idx)`` with hits to candidate start offsets in the text."""
        alignments = defaultdict(set)
        for length, hashes in enumerate(
            ngram_hashes(token_ids, max(self._pieces, default=0)), 1
        ):
            if pieces := self._pieces.get(length):
                hits = np.flatnonzero(pc.is_in(hashes, pa.array(pieces, pa.uint64())))
                text_indices = np.searchsorted(offsets, hits, "right") - 1
                candidates = zip(
                    text_indices.tolist(),
                    (hits - offsets[text_indices]).tolist(),
                    hashes[hits].tolist(),
                )
                for text_idx, position, piece_hash in candidates:
                    for item_idx, start in pieces[piece_hash]:
                        alignments[text_idx, item_idx].add(position - start)
        return alignments


def closest_passage(
    pattern: Sequence[Hashable], text: Iterable[Hashable], offset: int = 0
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' algorithm, which stores one column of the edit distance matrix as two bit vectors:
    its positive and negative vertical deltas. Python's arbitrary-precision integers allow patterns
    of any length.
    """
    match_masks = defaultdict(int)
    for position, token in enumerate(pattern):
        match_masks[token] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = (distance, offset)
    for end, token in enumerate(text, offset + 1):
        match_mask = match_masks.get(token, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match


def _edit_budget(num_words: int, error_rate: float) -> int:
    return math.floor(round(error_rate * num_words, 9))


def _split_items_into_pieces(
    words: Words, error_rate: float, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(item_idx, start, length)`` for each piece of items with at least ``min_words``."""
    expected_hits = _expected_hits(words.codes)
    for item_idx, (item_start, item_end) in enumerate(pairwise(words.offsets.tolist())):
        if item_end - item_start >= max(min_words, 1):
            split_points = _choose_split_points(
                expected_hits[:, item_start:item_end],
                _edit_budget(item_end - item_start, error_rate) + 1,
            )
            yield from (
                (item_idx, start, end - start) for start, end in pairwise(split_points)
            )


def _expected_hits(token_ids: np.ndarray) -> np.ndarray:
    """Estimate how often each piece occurs elsewhere, indexed by ``[length - 1, start]``.

    The estimate is the number of other occurrences in the benchmark, plus a smoothing term based on
    the unigram frequencies of the piece's words.
    """
    expected_hits = np.full(
        (_MAX_ADJUSTED_PIECE_LENGTH, len(token_ids)), np.inf, np.float32
    )
    unigram_probs = np.bincount(token_ids)[token_ids] / max(len(token_ids), 1)
    ngram_probs = np.ones(len(token_ids) + 1)
    for length_idx, hashes in enumerate(
        ngram_hashes(token_ids, _MAX_ADJUSTED_PIECE_LENGTH)
    ):
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        ngram_probs = ngram_probs[:-1] * unigram_probs[length_idx:]
        expected_hits[length_idx, : len(codes)] = (
            np.bincount(codes)[codes] - 1 + ngram_probs * len(token_ids)
        )
    return expected_hits


def _choose_split_points(expected_hits: np.ndarray, num_pieces: int) -> list[int]:
    """Choose an item's split points from its columns of the ``_expected_hits`` matrix."""
    max_length, num_words = expected_hits.shape
    even_splits = np.arange(num_pieces + 1) * num_words // num_pieces
    if (
        num_words > max_length * num_pieces
        or expected_hits[np.diff(even_splits) - 1, even_splits[:-1]].max()
        < _FREQUENT_PIECE_THRESHOLD
    ):
        return even_splits.tolist()
    ends = np.minimum(
        np.arange(num_words) + np.arange(1, max_length + 1)[:, None], num_words + 1
    )
    min_costs = np.append(np.full(num_words, np.inf), [0, np.inf])
    best_lengths = []
    for _ in range(num_pieces):
        costs = expected_hits + min_costs[ends]
        min_costs = np.append(costs.min(axis=0), [np.inf, np.inf])
        best_lengths.append(costs.argmin(axis=0).astype(np.uint8) + 1)
    return list(
        accumulate(
            reversed(best_lengths),
            lambda start, lengths: start + int(lengths[start]),
            initial=0,
        )
    )


def _merge_overlapping_windows(
    starts: set[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield windows around ``starts``, merging overlaps so that no word is scanned twice."""
    first, *remaining = sorted(starts)
    last = first
    for start in remaining:
        if start - before > last + after:
            yield max(first - before, 0), last + after
            first = start
        last = start
    yield max(first - before, 0), last + after


def _find_hits_in_blocks(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float,
    min_words: int,
    partition_bytes: int,
) -> DataFrame:
    """Materialize the digest and sorted matches of each distinct text with at least one match."""

    def build_anchors(block: pa.Table) -> pa.Table:
        words = tokenise_alphanumeric(block["text"].combine_chunks())
        pieces = np.array(
            [*_split_items_into_pieces(words, error_rate, min_words)], np.int64
        )
        item_indices, starts, lengths = pieces.reshape(-1, 3).T
        return build_anchor_table(words, words.offsets[item_indices] + starts, lengths)

    def search(block: pa.Table, texts: pa.Array) -> pa.Array:
        index = PieceIndex(block, error_rate, min_words)
        return pa.concat_arrays(
            [index.search(texts[batch]) for batch in batch_texts_by_bytes(texts)]
        )

    texts = documents.select(
        text_digest(sanitise_text()).alias("digest"), sanitise_text().alias("text")
    )
    results = search_blocks(
        texts, items, build_anchors, search, _MATCHES_TYPE, partition_bytes
    )
    grouped_by_digest = results.filter(size("found") > 0).groupBy("digest")
    hits = store(
        grouped_by_digest.agg(sort_array(flatten(collect_list("found"))).alias("found"))
    )
    drop_materialized(results)
    return hits


def _with_hits(documents: DataFrame, hits: DataFrame, output: str) -> DataFrame:
    join_key = unique_column_name(documents.withColumn(output, lit(None)), "digest")
    keyed = documents.withColumn(join_key, text_digest(sanitise_text())).drop(output)
    joined = balanced_join(keyed, hits.toDF(join_key, output), [join_key], "left").drop(
        join_key
    )
    return joined.withColumn(output, coalesce(output, array()))
