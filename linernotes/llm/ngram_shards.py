"""Sharded n-gram tables and the computations that run within a shard.

N-grams are matrices with one row per word position and one column per n-gram. They are shuffled as
*messages*: ``(shard, block, size, packed)`` rows holding all of one block's entries for one shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.llm.packing import pack_columns, unpack_columns
from linernotes.llm.vectors import chain, find, hash_rows, sizes_to_offsets
from linernotes.llm.words import Utf8Buffer

SHARD_MESSAGE_SCHEMA = "shard long, block long, size long, packed binary"
MAX_SPLIT_CONTEXTS = 1 << 20

_COMPRESSION_THRESHOLD = 32
_ARROW_SHARD_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "size": pa.int64(),
        "packed": pa.binary(),
    }
)


class Sharding:
    """Hash-partitions n-grams by context. To limit skew, frequent contexts are salted with the
    n-gram's last word and split across several shards."""

    def __init__(
        self, tokens: int, shard_tokens: int, hot_keys: dict[tuple[int, ...], int]
    ):
        self.count = max(1, math.ceil(tokens / shard_tokens))
        self.split, indices = np.unique(
            hash_rows(np.array([*hot_keys]).T), return_index=True
        )
        num_parts = (
            np.array([*hot_keys.values()])[indices] // self.quota(tokens, shard_tokens)
            + 1
        )
        self._parts = np.append(num_parts, 1)

    @staticmethod
    def quota(tokens: int, shard_tokens: int) -> int:
        """Return the count at which a context is split. At most ``MAX_SPLIT_CONTEXTS`` reach it."""
        return max(1, shard_tokens // 4, math.ceil(tokens / MAX_SPLIT_CONTEXTS))

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        context_hashes = hash_rows(ngrams[:-1])
        salt = ngrams[-1] % self._parts[find(self.split, context_hashes)]
        return (chain(context_hashes, salt) % np.uint64(self.count)).astype(np.int64)


@dataclass(frozen=True)
class GoodTuring:
    """Discount ``ratios`` indexed by n-gram count. The last is 1 and covers all higher counts."""

    ratios: np.ndarray

    @classmethod
    def estimate(cls, frequencies: Sequence[int]) -> "GoodTuring":
        """Estimate Katz discounts from the numbers of n-grams seen 1, 2, ..., k + 1 times.

        A count is not discounted if the sample is too irregular to give a ratio in (0, 1].
        """
        counts = np.arange(1, len(frequencies) + 1)
        freqs = np.array(frequencies, float)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = counts[-1] * freqs[-1] / freqs[0]
            ratios = ((counts * freqs)[1:] / (counts * freqs)[:-1] - correction) / (
                1 - correction
            )
        is_valid = (ratios > 0) & (ratios <= 1) & (correction < 1)
        return cls(np.concatenate([[1], np.where(is_valid, ratios, 1), [1]]))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.ratios[np.minimum(counts, len(self.ratios) - 1)]


def context_weights(
    total: np.ndarray, discounted: np.ndarray, lower_prob: np.ndarray
) -> np.ndarray:
    """Compute the denominators and backoff weights that normalise each context's probabilities.

    The arguments are per-context sums of raw counts, discounted counts and lower-order
    probabilities. If discounting frees no probability mass, one count is reserved instead.
    """
    denominator = total + (total - discounted < 1e-9)
    return np.array(
        [denominator, (denominator - discounted) / denominator / (1 - lower_prob)]
    )


class Shard:
    """The sorted n-grams of one shard, with their counts and context ``weights``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        self.ngrams = ngrams
        self.counts = counts
        self.weights = weights

    def to_table(self, shard_id: int) -> pa.Table:
        columns = [*self.ngrams, self.counts, *self.weights.view(np.int64)]
        return pa.table(
            [[shard_id], [0], [len(self.counts)], [pack_columns(columns)]],
            schema=_ARROW_SHARD_MESSAGE_SCHEMA,
        )

    @classmethod
    def from_table(cls, table: pa.Table | pa.RecordBatch, order: int) -> "Shard":
        """Deserialize a shard from a single-row table. An empty table gives an empty shard."""
        if not table.num_rows:
            return cls(
                np.empty((order, 0), np.int64), np.empty(0, np.int64), np.empty((2, 0))
            )
        columns = unpack_columns(table["packed"][0].as_py())
        weights = np.array(columns[order + 1 :]).view(np.float64)
        return cls(np.array(columns[:order]), columns[order], weights)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, given one key per column."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def sum_ngram_counts(columns: np.ndarray, order: int) -> np.ndarray:
    """Sort n-grams and sum the counts in row ``order``. Later rows must be constant per n-gram."""
    ngrams = columns[:order]
    shape = [int(row.max(initial=0)) + 1 for row in ngrams]
    fits_int64 = math.prod(shape) < 2**63
    sort_idx = (
        np.argsort(np.ravel_multi_index(ngrams, shape))
        if fits_int64
        else np.lexsort(ngrams[::-1])
    )
    columns = columns.take(sort_idx, axis=1)
    starts = group_starts(columns[:order])
    totals = columns.take(starts, axis=1)
    totals[order] = np.add.reduceat(columns[order], starts)
    return totals


def lookup_hash_positions(hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the first index of each query in ``hashes``, or -1 if it is missing."""
    return pc.index_in(queries, pa.array(hashes)).fill_null(-1).to_numpy()


def scatter(
    shards: np.ndarray, blocks: np.ndarray | int, columns: np.ndarray
) -> pa.Table:
    """Serialize columns into messages, one per run of entries with the same shard and block.

    Messages shrink as the shard count grows. Those too small to compress hold raw integers and
    are built in one vectorised pass, so they cost no more than one row per entry would.
    """
    sort_idx = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    keys = np.array([shards, np.broadcast_to(blocks, shards.shape)]).take(
        sort_idx, axis=1
    )
    starts = group_starts(keys)
    sizes = np.diff(starts, append=len(shards))
    is_small = sizes < _COMPRESSION_THRESHOLD

    values = columns.take(sort_idx[np.repeat(is_small, sizes)], axis=1).T.tobytes()
    offsets = sizes_to_offsets(sizes[is_small] * 8 * len(columns)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    raw = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    packed = [
        pack_columns(columns.take(sort_idx[start : start + size], axis=1))
        for start, size in zip(starts[~is_small], sizes[~is_small])
    ]
    return pa.concat_tables(
        pa.table(
            [*keys[:, starts[mask]], sizes[mask], payloads],
            schema=_ARROW_SHARD_MESSAGE_SCHEMA,
        )
        for mask, payloads in [(is_small, raw), (~is_small, packed)]
    )


def gather(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one or more messages into per-entry block ids and the entries' columns."""
    is_small = messages["size"].to_numpy() < _COMPRESSION_THRESHOLD
    raw = messages.filter(is_small)
    packed = messages.filter(~is_small)
    blocks = [
        np.repeat(tbl["block"].to_numpy(), tbl["size"].to_numpy())
        for tbl in (packed, raw)
    ]
    columns = [unpack_columns(payload.as_py()) for payload in packed["packed"]]
    if raw.num_rows:
        values = Utf8Buffer(raw["packed"].combine_chunks()).data.view(np.int64)
        columns.append(values.reshape(len(blocks[1]), -1).T)
    return np.concatenate(blocks), np.hstack(columns)
