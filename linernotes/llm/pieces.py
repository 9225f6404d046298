"""SentencePiece encoding and decoding, with segmentation over a relational lattice.

Each distinct word in the corpus is segmented once, using the joins and fold in ``lattice``. The
segmentations are then joined back to the documents. The ids match the SentencePiece library's.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from linernotes.llm.lattice import PART_CHARS, segment_words, word_key
from linernotes.llm.piece_model import PieceModel
from linernotes.llm.tasks import ship_library, store
from linernotes.llm.vectors import expand_ranges, sizes_to_offsets, runs
from linernotes.llm.word_blocks import (
    apply_word_rows,
    explode_block_words,
    dictionary_encode_blocks,
    read_codes,
)
from linernotes.llm.words import Utf8Buffer, Words, code_points
from linernotes.sources.scratch import drop_materialized

_PAIR_SLOTS = 1 << 22
_IDS_PER_STEP = 1 << 18


def encode_pieces(
    documents: DataFrame, model_path: str, decoded: bool = False
) -> DataFrame:
    """Replace each row's ``text`` with an array of token ``ids``, preserving duplicate rows.

    Null or empty text has no ids, and long text is not truncated. No BOS or EOS tokens are added.
    An existing ``ids`` column is replaced, and empty input gives empty output. Other columns are
    carried in the blocks, so drop wide ones first. Words of any length go through the lattice.
    When two unigram segmentations tie, the library's choice depends on rounding; this function
    picks the one whose last multi-character piece starts first.

    If ``decoded`` is set, append a ``text`` column with the decoded ids for round-trip checks.
    """
    model = PieceModel.read(model_path)
    codec = documents.sparkSession.sparkContext.broadcast(_PieceCodec(model))
    blocks = dictionary_encode_blocks(
        documents.drop("ids"), lambda texts: codec.value.words(texts)
    )
    segmentations = store(segment_words(explode_block_words(blocks), model))

    def encode_block(
        block: pa.Table, word_indices: np.ndarray, merge_masks: np.ndarray
    ) -> pa.Table:
        word_ids = codec.value.word_ids(
            block["dictionary"][0].values, word_indices, merge_masks
        )
        codes, offsets = read_codes(block["packed"][0])
        tables = []
        for chunk in runs(np.diff(offsets), _IDS_PER_STEP):
            bounds = offsets[chunk.start : chunk.stop + 1]
            ids = _expand_and_concat_lists(
                word_ids, codes[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            ids = codec.value.without_repeated_unknowns(ids)
            text = (
                codec.value.spell(ids) if decoded else pa.nulls(len(ids), pa.binary())
            )
            tables.append(
                pa.table(
                    {"row": block["rows"][0].values[chunk], "ids": ids, "text": text}
                )
            )
        return pa.concat_tables(tables)

    schema = StructType().add("row", blocks.schema["rows"].dataType.elementType)
    schema.add("ids", ArrayType(IntegerType())).add("text", BinaryType())
    encoded = apply_word_rows(
        blocks, segmentations, encode_block, schema, spelled=True, key=word_key
    )
    drop_materialized(segmentations)
    text = (
        [make_valid_utf8(col("text").cast("string")).alias("text")] if decoded else []
    )
    passthrough_cols = encoded.select("row.*").drop("text").columns
    return encoded.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "ids", *text
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids. Null decodes to an empty string; out-of-range ids are skipped.

    As in the library, the result is normalised text, with ``▁`` replaced by a space.
    """
    spark = SparkSession.active()
    ship_library(spark)
    codec = spark.sparkContext.broadcast(_PieceCodec(PieceModel.read(model_path)))

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = runs(id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_STEP)
        return pa.concat_arrays(
            [codec.value.spell(id_lists[chunk]) for chunk in chunks]
        )

    return make_valid_utf8(decode_batch(ids).cast("string"))


class _PieceCodec:
    """Executor-side conversions around the lattice: text to words, words to ids, ids to text."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = model.ids()
        self._joinable = np.zeros(_PAIR_SLOTS, bool)
        slots = _pair_slots(code_points("".join(self._ids)))
        self._joinable[
            np.delete(slots, sizes_to_offsets([*map(len, self._ids)])[:-1])
        ] = True
        surfaces = model.surfaces()
        self._visible = np.append(pc.binary_length(surfaces).to_numpy() > 0, False)
        self._spellings = pa.concat_arrays([surfaces, model.surfaces(opening=True)])

    def words(self, texts: pa.Array) -> Words:
        """Normalise texts and split between characters that are not adjacent in any piece."""
        normalised = [
            self._model.processor.normalize(text) for text in texts.to_pylist()
        ]
        text = Utf8Buffer(pa.array(normalised))
        starts = text.character_starts()
        starts[starts] = ~self._joinable[_pair_slots(code_points("".join(normalised)))]
        return text.cut(starts)

    def word_ids(
        self, words: pa.Array, word_indices: np.ndarray, merge_masks: np.ndarray
    ) -> pa.Array:
        """Return each word's token ids, given the word index and merge bitmask of each part.

        Out-of-vocabulary characters fall back to the SentencePiece encoder.
        """
        text = Utf8Buffer(words)
        lengths = pc.utf8_length(words).to_numpy()
        part_offsets = sizes_to_offsets(-(-lengths // PART_CHARS))
        part_masks = np.zeros(part_offsets[-1], "<i8")
        part_masks[
            part_offsets[word_indices]
            + np.arange(len(word_indices))
            - word_indices.searchsorted(word_indices)
        ] = merge_masks
        bits = np.unpackbits(part_masks.view(np.uint8), bitorder="little")
        starts = text.character_starts()
        starts[starts] = (
            np.roll(bits[expand_ranges(part_offsets[:-1] * PART_CHARS, lengths)], 1)
            == 0
        )
        pieces = text.cut(starts)
        ids = [
            (
                [self._ids[piece]]
                if piece in self._ids
                else self._model.verbatim.encode(piece)
            )
            for piece in pieces.dictionary.to_pylist()
        ]
        return _expand_and_concat_lists(
            pa.array(ids, pa.list_(pa.int32())), pieces.codes, pieces.offsets
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        vocab_size = len(self._spellings) // 2
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_visible = self._visible[np.clip(ids, -1, vocab_size)]
        offsets = sizes_to_offsets(is_visible)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_visible]
        ids[offsets[offsets < len(ids)]] += vocab_size
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )

    def without_repeated_unknowns(self, id_lists: pa.Array) -> pa.Array:
        """Collapse consecutive unknown ids into one, as models without byte fallback do."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        unk_positions = np.flatnonzero(ids == self._model.processor.unk_id())
        repeats = np.setdiff1d(unk_positions[1:][np.diff(unk_positions) == 1], offsets)
        if not len(repeats):
            return id_lists
        offsets = offsets - np.searchsorted(repeats, offsets)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, repeats))


def _pair_slots(codepoints: np.ndarray) -> np.ndarray:
    """Hash each character and its predecessor to a slot. Collisions only make words longer."""
    return (np.roll(codepoints, 1) * np.uint32(2053) + codepoints) & np.uint32(
        _PAIR_SLOTS - 1
    )


def _expand_and_concat_lists(
    lists: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look up each code's list and concatenate the lists between consecutive offsets."""
    expanded = lists.take(codes)
    return pa.ListArray.from_arrays(expanded.offsets.take(offsets), expanded.values)
