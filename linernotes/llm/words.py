"""Tokenise batches of text into dictionary-encoded words without a Python object per word."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from linernotes.llm.vectors import chain

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPT = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Text ``i`` is ``dictionary[codes[offsets[i]:offsets[i + 1]]]``."""

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, stable across tasks."""
        word_bytes = self.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class Utf8Buffer:
    """Contiguous bytes of non-null texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a character."""
        return self.data & 0xC0 != 0x80

    def white_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def within(self, character_class: str) -> np.ndarray:
        """Return a mask of the bytes whose character matches a regex character class."""
        table = class_table(character_class)
        mask = table[self.data]
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        char_indices = np.cumsum(non_ascii_bytes >= 0xC0) - 1
        mask[non_ascii_indices] = table[
            code_points(non_ascii_bytes.tobytes().decode())
        ][char_indices]
        return mask

    def cut(self, start_mask: np.ndarray, keep_mask: np.ndarray | None = None) -> Words:
        """Split into words at ``start_mask`` and text boundaries, using only ``keep_mask`` bytes."""
        start_mask[self.offsets[self.offsets < len(start_mask)]] = True
        if keep_mask is not None:
            start_mask &= keep_mask
        data = self.data
        word_starts = np.flatnonzero(start_mask)
        offsets = np.searchsorted(word_starts, self.offsets)
        if keep_mask is not None:
            data = data[keep_mask]
            word_starts = np.flatnonzero(start_mask[keep_mask])
        word_offsets = pa.py_buffer(np.append(word_starts, len(data)).astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(word_starts), word_offsets, pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def spaced_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    buffer = Utf8Buffer(texts)
    is_space = buffer.white_space()
    return buffer.cut(np.roll(is_space, 1), ~is_space)


def tokenise_script_aware(texts: pa.Array) -> Words:
    """Tokenise like ``spaced_words``, but split scripts without spaces into single characters."""
    buffer = Utf8Buffer(texts)
    # Characters in those scripts take at least three bytes in UTF-8.
    if buffer.data.max(initial=0) < 0xE0:
        return spaced_words(texts)
    is_space = buffer.white_space()
    is_unspaced = buffer.within(_UNSPACED_SCRIPT)
    return buffer.cut(
        (is_unspaced | np.roll(is_unspaced | is_space, 1)) & buffer.character_starts(),
        ~is_space,
    )


def tokenise_alphanumeric(texts: pa.Array) -> Words:
    """Extract lower-cased alphanumeric tokens, one per character in scripts without spaces."""
    buffer = Utf8Buffer(pc.utf8_lower(texts))
    is_alnum = buffer.within(_WORD_CHARACTER)
    is_unspaced = buffer.within(_UNSPACED_SCRIPT)
    return buffer.cut(
        (is_unspaced | np.roll(is_unspaced | ~is_alnum, 1)) & buffer.character_starts(),
        is_alnum,
    )


def ngram_hashes(symbols: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in ``symbols``, for each n from 1 to ``max_order``."""
    hashes = np.zeros(len(symbols) + 1, np.uint64)
    for offset in range(max_order):
        hashes = chain(hashes[:-1], symbols[offset:])
        yield hashes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=16)
def class_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_characters = all_code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(all_code_points), bool)
    for match in regex.finditer(f"{character_class}+", all_characters):
        table[match.start() : match.end()] = True
    return table
