"""Training corpus vocabulary, with ids in descending frequency order, and its unigram model."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, desc, lit, size

from linernotes.llm.columns import row_without_text
from linernotes.llm.ngram_shards import GoodTuring, context_weights
from linernotes.llm.packing import pack_columns
from linernotes.llm.tasks import map_rows, store
from linernotes.llm.vectors import sizes_to_offsets
from linernotes.llm.word_blocks import (
    apply_word_table,
    dictionary_encode_blocks,
    read_codes,
)
from linernotes.llm.words import spaced_words
from linernotes.operators.numbering import add_sequential_ids
from linernotes.sources.scratch import drop_materialized

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)

_TOKENS_PER_STEP = 1 << 20


class Unigrams:
    """Unigram counts and probabilities by token id, derived from counts of counts.

    Words with the same count have contiguous ids. N tokens allow at most ``sqrt(2 N)`` distinct
    counts, so the model stays small regardless of vocabulary size.
    """

    def __init__(
        self, words_by_count: dict[int, int], texts: int, max_discounted_count: int
    ):
        buckets = [(0, END), (texts, 1), *sorted(words_by_count.items(), reverse=True)]
        self._counts, sizes = np.array(buckets).T
        self._starts = sizes_to_offsets(sizes)
        self.texts, self.tokens = texts, int(self._counts @ sizes)
        vocab_size = sizes[self._counts > 0].sum()
        self._add_one = np.log10((self._counts + 1) / (self.tokens + vocab_size + 1))

        counts_of_counts = [
            sizes[self._counts == count].sum()
            for count in range(1, max_discounted_count + 2)
        ]
        discounted = GoodTuring.estimate(counts_of_counts).discounted(self._counts)
        denominator, unknown_prob = context_weights(self.tokens, discounted @ sizes, 0)
        self._probabilities = np.where(
            self._counts > 0, discounted / denominator, unknown_prob
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return Good-Turing probabilities. The discounted mass goes to the unknown token."""
        return self._probabilities[self._bands(ids)]

    def describe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each id's count and log10 probability under add-one and Good-Turing smoothing."""
        buckets = self._bands(ids)
        return (
            self._counts[buckets],
            self._add_one[buckets],
            np.log10(self._probabilities)[buckets],
        )

    def frequent(self, min_count: int) -> dict[tuple[int, ...], int]:
        """Return the counts of words that occur at least ``min_count`` times."""
        ids = np.arange(
            FIRST_WORD,
            self._starts[2 + np.count_nonzero(self._counts[2:] >= min_count)],
        )
        return {(word_id,): count for word_id, count in zip(ids, self.describe(ids)[0])}

    def _bands(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, ids, "right") - 1


@dataclass(frozen=True)
class Vocabulary:
    """A stored ``(value, word, count)`` table and its unigram model. ``value`` is the word id."""

    words: DataFrame
    unigrams: Broadcast[Unigrams]

    @classmethod
    def count(cls, blocks: DataFrame, max_discounted_count: int) -> "Vocabulary":
        """Build the vocabulary from the training documents in ``build_token_blocks`` output."""

        def count_block(block: pa.RecordBatch) -> Iterator[pa.Table]:
            codes, offsets = read_codes(block["packed"][0])
            is_training = (
                block["rows"][0].values.field("training").to_numpy(zero_copy_only=False)
            )
            words = block["dictionary"][0].values
            counts = np.bincount(
                codes[np.repeat(is_training, np.diff(offsets))], minlength=len(words)
            )
            yield pa.table({"word": words, "count": counts}).filter(counts > 0)

        block_counts = map_rows(blocks, count_block, "word string, count long")
        counts = store(block_counts.groupBy("word").agg(F.sum("count").alias("count")))
        words = add_sequential_ids(counts, "value", [desc("count"), "word"], FIRST_WORD)
        words_by_count = dict(counts.groupBy("count").agg(F.count("*")).collect())
        drop_materialized(counts)
        num_texts = blocks.agg(
            F.sum(size(array_remove("rows.training", False)))
        ).first()[0]
        unigrams = Unigrams(words_by_count, num_texts or 0, max_discounted_count)
        return cls(words, blocks.sparkSession.sparkContext.broadcast(unigrams))

    def number(self, blocks: DataFrame) -> DataFrame:
        """Store token blocks with vocabulary ids replacing their local codes and dictionaries."""

        def encode_block(block: pa.Table, ids: np.ndarray) -> pa.Table:
            codes, offsets = read_codes(block["packed"][0])
            packed = pack_columns([ids[codes], np.diff(offsets)])
            return pa.table(
                {"block": block["block"], "rows": block["rows"], "packed": [packed]}
            )

        schema = blocks.select("block", "rows", "packed").schema
        encoded = apply_word_table(
            blocks, self.words.drop("count"), encode_block, schema
        )
        return store(encoded, bucket_by="block")


def build_token_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Tokenise documents and store them as blocks whose rows are ``(columns, training)``."""
    flagged = documents.select(
        row_without_text().alias("columns"),
        coalesce(is_training, lit(False)).alias("training"),
        "text",
    )
    return dictionary_encode_blocks(
        flagged, lambda texts: spaced_words(pc.ascii_lower(texts))
    )


def iter_block_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of document indices and n-grams for the tokens of an id-encoded block."""
    ids, offsets = read_codes(block["packed"][0])
    tokens = np.insert(ids, offsets[1:], END)
    offsets += np.arange(len(offsets))
    for start in range(0, len(tokens), _TOKENS_PER_STEP):
        stop = min(start + _TOKENS_PER_STEP, len(tokens))
        doc_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(offsets.clip(start, stop))
        )
        positions = np.arange(start, stop) + np.arange(1 - order, 1)[:, None]
        yield doc_indices, np.where(
            positions >= offsets[doc_indices],
            tokens.take(positions, mode="clip"),
            BEGIN,
        )
