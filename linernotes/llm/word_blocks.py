"""Join every word of a corpus to a lookup table of any size without one row per occurrence.

Documents are stored in blocks, each with a dictionary of its distinct words and the compressed
sequence of their codes. Only the dictionaries are exploded and joined, so a word produces one row
per block regardless of its frequency. This bounds join key skew by the number of blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from linernotes.llm.columns import row_without_text, sanitise_text
from linernotes.llm.packing import pack_columns, unpack_columns
from linernotes.llm.tasks import (
    map_batches,
    map_cogroups,
    map_groups,
    store,
    batch_texts_by_bytes,
)
from linernotes.llm.vectors import sizes_to_offsets
from linernotes.llm.words import Words
from linernotes.operators.joins import disable_broadcast
from linernotes.operators.rows import spread
from linernotes.sources.scratch import union_materialized

BLOCK_BYTES = 14 << 20
JOIN_PASSES = 3


def dictionary_encode_blocks(
    documents: DataFrame,
    tokenise: Callable[[pa.Array], Words],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Store ``(rows, dictionary, packed, block)``, with all columns except ``text`` in ``rows``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parts, buffered_bytes = [], [], 0
        for batch in batches:
            for chunk in map(batch.__getitem__, batch_texts_by_bytes(batch["text"])):
                rows.append(pa.concat_arrays([chunk["row"]]))
                parts.append(tokenise(chunk["text"]))
                buffered_bytes += chunk.nbytes
                if buffered_bytes >= block_bytes:
                    yield _build_block(rows, parts)
                    rows, parts, buffered_bytes = [], [], 0
        if rows:
            yield _build_block(rows, parts)

    texts = documents.select(
        row_without_text().alias("row"), sanitise_text().alias("text")
    )
    schema = StructType.fromDDL("dictionary array<string>, packed binary")
    schema.add("rows", ArrayType(texts.schema["row"].dataType))
    blocks = map_batches(texts, encode_batches, schema)
    return store(
        blocks.withColumn("block", monotonically_increasing_id()), bucket_by="block"
    )


def explode_block_words(blocks: DataFrame) -> DataFrame:
    """Return ``(block, code, word)`` for every entry in each block's dictionary."""
    return blocks.select("block", posexplode("dictionary").alias("code", "word"))


def read_codes(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a block's word codes and the document offsets into them."""
    codes, lengths = unpack_columns(packed.as_py())
    return codes, sizes_to_offsets(lengths)


def apply_word_table(
    blocks: DataFrame,
    lookup: DataFrame,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func`` with each block and its words' values from a ``(word, value)`` lookup table.

    Values are integers indexed by code, and default to 0 for words missing from the table.
    """

    def apply_dense(
        block: pa.Table, codes: np.ndarray, matched_values: np.ndarray
    ) -> pa.Table:
        values = np.zeros(block["words"][0].as_py(), np.int64)
        values[codes] = matched_values
        return func(block, values)

    return apply_word_rows(blocks, lookup, apply_dense, schema)


def apply_word_rows(
    blocks: DataFrame,
    lookup: DataFrame,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: StructType,
    spelled: bool = False,
    key: Callable[[Column], Column] = lambda word: word,
) -> DataFrame:
    """Call ``func`` with each block and the code and ``value`` of each matching lookup row.

    ``key`` maps a word to its join key, which is matched against ``word`` in ``lookup``. Matches
    are sorted by code, then by any extra columns. The block keeps its dictionary only if
    ``spelled`` is set. Blocks stay in their buckets, and words are joined in several passes so
    that only a fraction of them is in shuffle files at any time.
    """
    sort_keys = [
        (name, "ascending") for name in ["code", *lookup.drop("word", "value").columns]
    ]
    words = explode_block_words(blocks).withColumn("word", key(col("word")))

    def apply_to_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        passes = (unpack_columns(packed.as_py()) for packed in matches["packed"])
        rows = [np.array([np.cumsum(deltas), values]) for deltas, values in passes]
        rows = np.hstack([np.empty((2, 0), np.int64), *rows])
        return func(block, *rows[:, rows[0].argsort(kind="stable")])

    def pack_values(matches: pa.Table) -> pa.Table:
        matches = matches.sort_by(sort_keys)
        packed = pack_columns([np.diff(matches["code"], prepend=0), matches["value"]])
        return pa.table({"home": matches["block"][:1], "packed": [packed]})

    def run_join_pass(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64("word"), lit(JOIN_PASSES)) == pass_index
        matches = (
            disable_broadcast(words).join(lookup.filter(in_pass), "word").drop("word")
        )
        by_block = spread(matches, "block").groupBy("block")
        return store(map_groups(by_block, pack_values, "home long, packed binary"))

    matches = union_materialized([*map(run_join_pass, range(JOIN_PASSES))]).groupBy(
        "home"
    )
    sized_blocks = blocks.withColumn("words", size("dictionary"))
    sized_blocks = sized_blocks if spelled else sized_blocks.drop("dictionary")
    return map_cogroups(sized_blocks.groupBy("block"), matches, apply_to_block, schema)


def to_single_row_list(values: pa.Array) -> pa.Array:
    """Wrap the values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_block(rows: list[pa.Array], parts: list[Words]) -> pa.RecordBatch:
    """Merge the parts' dictionaries. Frequent words get the lowest codes, which compress best."""
    merged = pa.concat_arrays([part.dictionary for part in parts]).dictionary_encode()
    starts = sizes_to_offsets([len(part.dictionary) for part in parts])
    code_map = merged.indices.to_numpy()
    codes = np.concatenate(
        [code_map[start:][part.codes] for start, part in zip(starts, parts)]
    )
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return pa.record_batch(
        {
            "dictionary": to_single_row_list(merged.dictionary.take(frequency_order)),
            "packed": [pack_columns([np.argsort(frequency_order)[codes], lengths])],
            "rows": to_single_row_list(pa.concat_arrays(rows)),
        }
    )
