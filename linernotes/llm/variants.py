"""Group spelling variants using a permuterm index.

Each word gets a terminator and is rotated: ``cart$`` gives ``art$c``, ``rt$ca`` and so on. Two
words one edit apart share a prefix when the edited character is rotated to the end. For example,
the rotations that start with ``rt$c`` and have at most one more character belong to ``cart``, its
substitutions such as ``curt``, and its deletion ``crt``. All rotations are sorted into these
*prefix ranges* and scanned.

All words in a range are neighbours, and there is at most one per letter of the alphabet. The scan
emits only each word's neighbour count and most frequent neighbour, so pairs are never enumerated.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    regexp_extract_all,
    sequence,
    substr,
    translate,
    when,
)

from linernotes.llm.columns import sanitise_text
from linernotes.llm.tasks import map_batches, store
from linernotes.operators.joins import balanced_join
from linernotes.operators.numbering import add_sequential_ids
from linernotes.operators.rows import spread
from linernotes.sources.scratch import (
    materialize,
    materialize_and_aggregate,
    drop_materialized,
)

LATIN_LETTERS = "A-Za-zÀ-ÿ"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so words can contain any character.
_TERMINATOR = b"\xff"
# Suffix type after a rotation's prefix: empty, a letter, or a repeat of the preceding letter.
_NOTHING, _LETTER, _DOUBLED = range(3)
# Longer prefixes are hashed before sorting to avoid a cost quadratic in the word length.
_LITERAL_PREFIX_LENGTH = 32
_DIGEST_BYTES = 16
_ROTATIONS_PER_BATCH = 1 << 16


def extract_words(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of ``letters``, with A-Z lower-cased.

    Each input row holds a whole text. Words shorter than ``min_length`` code points are dropped.
    Null or empty texts produce no rows, input rows are not deduplicated, and other columns are
    ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    word = col("word")
    lowered = when(word.rlike("[A-Z]"), translate(word, _CAPITALS, _CAPITALS.lower()))
    words = documents.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", lowered.otherwise(word))


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)``, given one ``word`` row per occurrence.

    The vocabulary contains words with at least ``min_length`` code points and a count ``n`` of at
    least ``min_count``. Two words are neighbours if they differ by one inserted, deleted or
    substituted code point. A word's ``form`` is its most frequent neighbour (ties go to the first
    in code point order) if that is at least ``ratio`` times as frequent, and null otherwise.
    ``root`` is the last word in the chain of forms.

    Null words and other columns are ignored. There is no maximum word length, and empty input
    produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more common than its variant, so ratio must exceed 1"
        )
    counts = store(
        occurrences.select(sanitise_text("word").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
        # A single predicate prevents pushdown below the count, which would compute each word twice.
        .filter(when(col("n") >= min_count, F.length("word")) >= max(min_length, 1))
    )
    # The preferred form has the lower rank, so rotations only need to carry the rank.
    words = add_sequential_ids(counts, "rank", [desc("n"), "word"])
    drop_materialized(counts)
    word_stats = store(words.join(_find_neighbours(words), "rank", "left"))
    candidates = words.select(
        *(col(name).alias(f"form_{name}") for name in words.columns)
    )
    forms = materialize(
        balanced_join(
            word_stats.filter(col("form_rank") < col("rank")), candidates, ["form_rank"]
        )
        .filter(col("form_n") >= col("n") * ratio)
        .select("word", col("form_word").alias("form"), "form_n")
    )
    return word_stats.join(_with_roots(forms), "word", "left").select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``(rank, n_near, form_rank)`` for words with a neighbour at edit distance one."""
    ranked = words.select("rank", "word")
    long_words = ranked.filter(F.length("word") >= _LITERAL_PREFIX_LENGTH)
    hashed = map_batches(
        long_words, _hashed_rotations, "prefix binary, rank long, rest byte"
    )
    rotations = _literal_rotations(spread(ranked, "rank")).union(hashed)
    sorted_rotations = spread(rotations, "prefix").sortWithinPartitions(
        "prefix", "rank"
    )
    return (
        map_batches(sorted_rotations, _scan_ranges, "rank long, others long, best long")
        .groupBy("rank")
        .agg(F.sum("others").alias("n_near"), F.min("best").alias("form_rank"))
    )


def _literal_rotations(words: DataFrame) -> DataFrame:
    """Emit two prefixes for each short rotation: with and without its last letter."""
    word = col("word")
    length = F.length("word")
    position = col("at")
    skipped = col("skipped")
    tail = substr(word, position + skipped + 1)
    head = left(word, position)
    prefix = concat(tail.cast("binary"), lit(_TERMINATOR), head.cast("binary"))
    is_doubled = head.endswith(substr(word, position + 1, lit(1)))
    suffix_type = (
        when(skipped == 0, _NOTHING).when(is_doubled, _DOUBLED).otherwise(_LETTER)
    )
    return (
        words.withColumn("skipped", explode(lit([0, 1])))
        .filter(length - skipped < _LITERAL_PREFIX_LENGTH)
        .withColumn("at", explode(sequence(lit(0), length - skipped)))
        .select(prefix.alias("prefix"), "rank", suffix_type.cast("byte").alias("rest"))
    )


def _hashed_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rotations too long for ``_literal_rotations``, hashing each side of the split."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        word = row["word"]
        head_digests = _prefix_digests(word)
        tail_digests = _prefix_digests(word[::-1])[::-1]
        code_points = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        letter_types = np.where(
            np.append(False, code_points[1:] == code_points[:-1]), _DOUBLED, _LETTER
        )
        for skipped, suffix_types in enumerate(
            [np.full(len(word) + 1, _NOTHING), letter_types]
        ):
            if len(word) - skipped < _LITERAL_PREFIX_LENGTH:
                continue
            for start in range(0, len(suffix_types), _ROTATIONS_PER_BATCH):
                positions = np.arange(
                    start, min(start + _ROTATIONS_PER_BATCH, len(suffix_types))
                )
                prefixes = [
                    *map(
                        bytes,
                        np.hstack(
                            [tail_digests[positions + skipped], head_digests[positions]]
                        ),
                    )
                ]
                columns = [
                    prefixes,
                    np.full(len(positions), row["rank"]),
                    suffix_types[positions].astype(np.int8),
                ]
                yield pa.record_batch(columns, ["prefix", "rank", "rest"])


def _prefix_digests(word: str) -> np.ndarray:
    """Return one row of digest bytes per prefix, from the empty string to the whole word."""
    hasher = hashlib.blake2s(digest_size=_DIGEST_BYTES)
    digests = bytearray(hasher.digest())
    for character in word:
        hasher.update(character.encode())
        digests += hasher.digest()
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rotations, buffering each batch's last range as it may continue in the next."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()[0]
        prefix_changed = pc.not_equal(rows["prefix"][1:], rows["prefix"][:-1])
        starts = np.append(
            0, np.flatnonzero(prefix_changed.to_numpy(zero_copy_only=False)) + 1
        )
        pending = [rows[starts[-1] :]]
        yield _range_neighbours(rows[: starts[-1]], starts)
    for rows in pending:
        yield _range_neighbours(rows, np.array([0, len(rows)]))


def _range_neighbours(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
    """Return each rotation's neighbour count and lowest neighbour rank, skipping singleton ranges.

    Deleting either letter of a doubled pair gives the same word, so only the first is counted.
    """
    ranks, suffix_types, sizes = (
        rows["rank"].to_numpy(),
        rows["rest"].to_numpy(),
        np.diff(offsets),
    )
    row_indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
    range_ids = np.repeat(np.arange(len(sizes)), sizes)[row_indices]
    range_starts, suffix_types = offsets[range_ids], suffix_types[row_indices]
    deletions, insertions = (
        np.bincount(range_ids, suffix_types == kind)[range_ids]
        for kind in (_NOTHING, _LETTER)
    )
    substitutions = sizes[range_ids] - deletions - 1
    neighbour_counts = np.choose(
        suffix_types, [insertions, substitutions + deletions, substitutions]
    ).astype(np.int64)
    best_ranks = ranks[range_starts + (row_indices == range_starts)]
    return pa.record_batch(
        [ranks[row_indices], neighbour_counts, best_ranks], ["rank", "others", "best"]
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Chains are short, as counts along them grow geometrically."""
    chains = forms.withColumn("root", col("form"))
    changed = True
    while changed:
        next_hops = chains.select(
            col("word").alias("root"), col("root").alias("further")
        )
        updated = balanced_join(chains, next_hops, ["root"], "left").select(
            *forms.columns,
            coalesce("further", "root").alias("root"),
            col("further").isNotNull().alias("moved"),
        )
        previous = chains
        chains, changed = materialize_and_aggregate(updated, bool_or("moved"))
        drop_materialized(forms, previous)
    return chains
