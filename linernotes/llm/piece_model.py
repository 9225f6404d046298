"""Convert a SentencePiece model to lookup tables for lattice encoding and decoding.

Viterbi needs weights under which the best path is the model's segmentation. A unigram model's
scores work directly. A BPE model's do not: it always applies the best-ranked merge next, which often
differs from the path with the highest total score. BPE pieces are therefore weighted by the merges
that build them, and paths are compared by their merge lists in application order. The greedy order
gives the best such list for every prefix of a word, so Viterbi reproduces it exactly.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
PLACE_BITS = 31

# A serialised normaliser spec that disables the character map, dummy prefix and whitespace removal.
# Appending it to a model overrides those fields, because concatenated protobuf messages merge.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. ``verbatim`` is the same processor with normalisation disabled."""

    processor: SentencePieceProcessor
    verbatim: SentencePieceProcessor

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        content = Path(path).read_bytes()
        protos = (content, content + _NO_NORMALISATION)
        return cls(*(SentencePieceProcessor(model_proto=proto) for proto in protos))

    def is_unigram(self) -> bool:
        """Detect a unigram model by trying n-best encoding, which other model types reject."""
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    def ids(self) -> dict[str, int]:
        """Map pieces to ids, excluding control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(model.piece_size())
            if not any(check(i) for check in special_checks)
        )
        return {model.id_to_piece(piece_id): piece_id for piece_id in regular_ids}

    def edge_weights(self) -> tuple[pa.Table, int]:
        """Return a ``(piece, weight)`` table of multi-character pieces, and a bit shift.

        A weight is a score or a list of merge keys, followed by a *marker* that stores the piece's
        length in the bits below the shift. Add ``position << shift`` to offset a key or marker.
        """
        ids = self.ids()
        scores = {
            piece: self.processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        pieces = [piece for piece in scores if len(piece) > 1]
        if self.is_unigram():
            unk_score = min(scores.values()) - 10
            shift = PLACE_BITS
            weights = {
                piece: [_score_gain(piece, scores, unk_score), len(piece)]
                for piece in pieces
            }
        else:
            ranks = np.unique(-np.array([*scores.values()]), return_inverse=True)[
                1
            ].tolist()
            ranks = dict(zip(scores, ranks))
            merges = {
                piece: trace
                for piece in pieces
                if (trace := _trace_merges(piece, ranks))
            }
            unreachable = (piece for piece in pieces if piece not in merges)
            if any(
                self.verbatim.encode(piece) == [ids[piece]] for piece in unreachable
            ):
                raise ValueError(
                    "BPE models with user-defined symbols are not supported"
                )
            weights, shift = _merge_sort_keys(merges, max(ranks.values()) + 1)
        schema = pa.schema({"piece": pa.string(), "weight": pa.list_(pa.int64())})
        return pa.table([list(weights), list(weights.values())], schema=schema), shift

    def rivals(self) -> pa.Table:
        """Return ``(pair, before, after)``: the neighbours whose merges compete with a BPE pair.

        Next to any other characters the pair always merges, so no piece boundary falls inside it.
        The table is empty for a unigram model.
        """
        ids = {} if self.is_unigram() else self.ids()
        scores = {
            piece: self.processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        left_scores = defaultdict(dict)
        right_scores = defaultdict(dict)
        for piece in sorted((p for p in scores if len(p) > 1), key=scores.get):
            left_scores[piece[-1]][piece[-2]] = right_scores[piece[0]][piece[1]] = (
                scores[piece]
            )

        def find_competing_chars(pair: str, neighbours: dict[str, float]) -> str:
            return "".join(
                char for char, score in neighbours.items() if score >= scores[pair]
            )

        pairs = [piece for piece in scores if len(piece) == 2]
        before = [find_competing_chars(pair, left_scores[pair[0]]) for pair in pairs]
        after = [find_competing_chars(pair, right_scores[pair[1]]) for pair in pairs]
        schema = pa.schema(dict.fromkeys(["pair", "before", "after"], pa.string()))
        return pa.table([pairs, before, after], schema=schema)

    def surfaces(self, opening: bool = False) -> pa.Array:
        """Return each id's decoded bytes. ``opening`` strips a first token's dummy prefix."""
        model = self.processor
        prefix = SPACE if opening and model.normalize("a").startswith(SPACE) else ""

        def decode_piece(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return piece.removeprefix(prefix).replace(SPACE, " ").encode()

        return pa.array(map(decode_piece, range(model.piece_size())), pa.binary())


class _Merge(NamedTuple):
    """A sort key that orders merges as BPE applies them, even across different pieces.

    A merge's priority is its rank and start position. One that outranks an earlier merge was
    enabled by it and follows immediately. So ``rank`` and ``place`` identify the lowest-priority
    merge so far, and ``sequel`` holds the steps since then and this merge's rank and relative start.
    """

    rank: int
    place: int
    sequel: tuple[int, int, int]


def _score_gain(piece: str, scores: dict[str, float], unk_score: float) -> int:
    """Return a piece's score minus the sum of its character scores, in fixed point."""
    gain = scores[piece] - sum(scores.get(character, unk_score) for character in piece)
    return round(gain * 2**32)


def _trace_merges(piece: str, ranks: dict[str, int]) -> list[_Merge] | None:
    """Return the merges that build ``piece`` from its characters, or None if it is unreachable."""
    bounds = list(range(len(piece) + 1))
    merges = []
    worst = (-1, 0)
    steps = 0
    while len(bounds) > 2:
        candidates = [
            ((ranks[piece[start:end]], start), boundary)
            for (start, boundary), end in zip(pairwise(bounds), bounds[2:])
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        best, boundary = min(candidates)
        worst, steps = (best, 0) if best > worst else (worst, steps + 1)
        merges.append(_Merge(*worst, (steps, best[0], best[1] - worst[1])))
        bounds.remove(boundary)
    return merges


def _merge_sort_keys(
    merges: dict[str, list[_Merge]], num_ranks: int
) -> tuple[dict[str, list[int]], int]:
    """Return each piece's integer merge keys plus a marker that sorts last, and the position shift."""
    suffixes = sorted(
        {(merge.rank, merge.sequel) for trace in merges.values() for merge in trace}
    )
    by_rank = groupby(suffixes, lambda suffix: suffix[0])
    ordinals = {suffix: i for _, group in by_rank for i, suffix in enumerate(group)}
    shift = max([1, *ordinals.values(), *map(len, merges)]).bit_length()
    if num_ranks.bit_length() + PLACE_BITS + shift > 63:
        raise ValueError(
            "the merges of this model are too many to be ordered by 64-bit keys"
        )

    def pack_key(rank: int, pos: int, low_bits: int) -> int:
        return (rank << PLACE_BITS | pos) << shift | low_bits

    def build_keys(piece: str) -> list[int]:
        keys = (
            pack_key(rank, pos, ordinals[rank, suffix])
            for rank, pos, suffix in merges[piece]
        )
        return [*keys, pack_key(num_ranks, 0, len(piece))]

    return {piece: build_keys(piece) for piece in merges}, shift
