"""Near-duplicate detection for embeddings using iterative quantisation and multi-index hashing.

Iterative quantisation (ITQ) learns rotations that balance the sign bits and minimise quantisation
error (Gong and Lazebnik, "Iterative quantization"). Each binary code is split into substrings, one
key per hash table (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing"). Vectors that share a key and lie within a Hamming radius are verified by exact cosine
similarity. A recall of 1 bypasses the codes and compares all pairs, tile by tile.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from linernotes.llm.columns import text_digest
from linernotes.llm.links import SKETCH_SCHEMA, Tiling, link_rows
from linernotes.llm.sampling import sample_per_label
from linernotes.llm.tasks import ship_library
from linernotes.llm.vectors import distinct, sizes_to_offsets, runs

_VALUES_PER_STEP = 1 << 20
_PRODUCT_ROWS = 64


@dataclass(frozen=True)
class IndexConfig:
    """Index size limits within which the keys and Hamming radius are tuned to the target recall.

    Codes are learned on the top ``components`` principal components and split into at most
    ``tables`` keys, with an initial length of at least ``key_bits``. ``bucket_vectors`` is the
    target number of vectors that share a key by chance: larger buckets need fewer tables, and
    computing a Hamming distance is much cheaper than shuffling another index entry. The distance
    uses roughly the first ``head_bits`` bits, and always covers at least one key.
    """

    components: int = 128
    tables: int = 512
    key_bits: int = 10
    bucket_vectors: int = 64
    head_bits: int = 256


class Vectors:
    """Variable-length vectors stored in a flat float64 array."""

    def __init__(self, vectors: pa.Array):
        self.sizes = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self._owners = np.repeat(np.arange(len(vectors)), self.sizes)
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        max_abs = np.zeros(len(vectors))
        np.maximum.at(
            max_abs, self._owners, np.where(np.isfinite(values), np.abs(values), np.inf)
        )
        self.valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        scaled = np.ldexp(values, -np.frexp(max_abs)[1][self._owners])
        self.values = np.where(self.valid[self._owners], scaled, 0)
        squared_norms = np.bincount(self._owners, self.values**2, len(vectors))
        self._norms = np.sqrt(np.where(self.valid, squared_norms, 1))

    def directions(self, dimension: int) -> np.ndarray:
        """Return the L2-normalised vectors as rows of a matrix with ``dimension`` columns.

        Shorter vectors are zero-padded. Longer ones are summed by index modulo ``dimension``.
        """
        indices = (np.arange(len(self.values)) - self.starts[self._owners]) % dimension
        indices += self._owners * dimension
        flat_matrix = np.bincount(indices, self.values, len(self.sizes) * dimension)
        return flat_matrix.reshape(-1, dimension) / self._norms[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each pair of valid vectors, or NaN if lengths differ.

        Pairs should be sorted by ``left``, because each batch of left vectors is multiplied with
        all of its right vectors in a single matrix product.
        """
        dots = np.full(len(left), np.nan)
        sizes = np.where(self.sizes[left] == self.sizes[right], self.sizes[left], 0)
        for size in distinct(sizes[sizes > 0]):
            pairs = np.flatnonzero(sizes == size)
            windows = sliding_window_view(self.values, size)
            for batch in np.split(
                pairs, np.flatnonzero(np.diff(left[pairs] // _PRODUCT_ROWS)) + 1
            ):
                lhs, rhs = (
                    pa.array(side[batch]).dictionary_encode() for side in (left, right)
                )
                lhs_rows, rhs_rows = (
                    windows[self.starts[side.dictionary]] for side in (lhs, rhs)
                )
                dots[batch] = (lhs_rows @ rhs_rows.T)[lhs.indices, rhs.indices]
        return dots / (self._norms[left] * self._norms[right])


@dataclass(frozen=True)
class QuantisedCosine:
    """Cosine ``Similarity`` that uses learned binary codes to find candidate pairs."""

    threshold: float
    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    head_bits: int
    radius: int

    cheap_screen = True

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    @property
    def head_tables(self) -> int:
        return min(self.tables, self.head_bits // self.key_bits)

    @property
    def key_bytes(self) -> int:
        return math.ceil(self.key_bits / 8)

    def sketch(self, payload: Column) -> Column:
        ship_library(SparkSession.active())

        @arrow_udf(SKETCH_SCHEMA)
        def sketch_udf(vectors: pa.Array) -> pa.Array:
            slices = runs(
                np.full(len(vectors), max(self.projection.shape)), _VALUES_PER_STEP
            )
            return pa.concat_arrays(
                [self._sketch_vectors(Vectors(vectors[s])) for s in slices]
            )

        return sketch_udf(payload)

    def screen(
        self, codes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        distances = np.zeros(len(left), np.int32)
        for word in np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64).T:
            distances += np.bitwise_count(word[left] ^ word[right])
        return np.flatnonzero(distances <= self.radius)

    def verify(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return Vectors(payloads).cosines(left, right) >= self.threshold

    def _sketch_vectors(self, vectors: Vectors) -> pa.Array:
        bits = (
            vectors.directions(len(self.centre)) - self.centre
        ) @ self.projection > 0
        codes = np.packbits(_split_bit_substrings(bits, self.key_bits), axis=2)
        fingerprints = [
            (
                xxhash.xxh3_128_digest(vectors.values[start : start + size])
                if valid
                else None
            )
            for start, size, valid in zip(vectors.starts, vectors.sizes, vectors.valid)
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(fingerprints, pa.binary()),
                vectors.sizes,
                [row.tobytes() for row in codes],
            ],
            ["identity", "weight", "code"],
        )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating binarisation and Procrustes updates until convergence."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    objective = 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        if singular_values.sum() <= objective * 1.001:
            return rotation
        rotation = u @ vt
        objective = singular_values.sum()


def fit_quantiser(
    sample: np.ndarray,
    rows: int,
    threshold: float = 0.9,
    recall: float = 0.98,
    shape: IndexConfig = IndexConfig(),
) -> QuantisedCosine:
    """Learn binary codes from a sample of unit vectors, for an index of ``rows`` vectors.

    Key length grows with ``log2(rows)`` to keep bucket sizes stable, and enough rotations are
    learned to fill the tables required at that length. Keys are then shortened until a fraction
    ``recall`` of calibration pairs at the threshold collide. More similar pairs are more likely to
    collide. Learned codes cannot guarantee a recall of 1, so in that case every vector gets the
    same code.
    """
    if recall == 1:
        return QuantisedCosine(
            threshold, np.zeros(1), np.zeros((1, 1)), key_bits=1, head_bits=1, radius=0
        )
    rng = np.random.default_rng(0)
    key_bits = max(
        shape.key_bits, math.ceil(math.log2(rows / shape.bucket_vectors + 1))
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** key_bits
    code_bits = key_bits * min(
        shape.tables, math.ceil(-math.log(1 - recall) / collision_prob)
    )

    # Clip the centre's norm: near the unit sphere, it could fall between two similar vectors.
    centre = sample.mean(axis=0)
    centre /= max(1.0, np.linalg.norm(centre) / 0.75)
    holdout_size = max(1, len(sample) // 4)
    centred = sample[holdout_size:] - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -shape.components :]
    rotations = [
        learn_rotation(centred @ components, rng)
        for _ in range(math.ceil(code_bits / components.shape[1]))
    ]
    projection = components @ np.hstack(rotations)

    left, right = _generate_calibration_pairs(sample[:holdout_size], threshold, rng)
    flipped = ((left - centre) @ projection > 0) != ((right - centre) @ projection > 0)
    while (
        key_bits > 1
        and _split_bit_substrings(flipped, key_bits).any(2).all(1).mean() > 1 - recall
    ):
        key_bits -= 1
    code_bits = key_bits * min(shape.tables, projection.shape[1] // key_bits)
    head_bits = min(code_bits, max(shape.head_bits, key_bits))
    radius = math.ceil(1.1 * flipped[:, :head_bits].sum(axis=1).max())
    return QuantisedCosine(
        threshold, centre, projection[:, :code_bits], key_bits, head_bits, radius
    )


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    max_sample: int = 4096,
    tiling: Tiling = Tiling(),
    shape: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Pairs are linked only if their double-precision cosine similarity is at least ``threshold``.
    Codes are learned from at most ``max_sample`` vectors, but every row is indexed.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` is true
    when it equals the row's ``vec_id``. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked, nor are vectors of different lengths. Repeated rows count
    as duplicates, null ids sort last, other columns are ignored, and empty input gives empty output.

    The threshold is inclusive, and a pair exactly at it is found with probability of about
    ``recall``. A recall of 1 finds every link. Task size stays bounded, but total work is quadratic
    in the number of distinct vectors, so use it to audit an index or when false negatives matter
    more than runtime.
    """
    if not 0 < threshold < 1 or not 0 < recall <= 1:
        raise ValueError("the threshold must lie in (0, 1), and the recall in (0, 1]")
    digest = text_digest(coalesce(col("embedding").cast("string"), lit("")))
    rows = embeddings.select(
        col("vec_id").alias("id"),
        digest.alias("digest"),
        col("embedding").alias("payload"),
    )
    similarity = fit_quantiser(
        _sample_unit_vectors(rows, max_sample), rows.count(), threshold, recall, shape
    )
    return link_rows(rows, similarity, tiling).select(
        col("id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )


def _sample_unit_vectors(rows: DataFrame, sample_size: int) -> np.ndarray:
    """Sample unit vectors of the most common dimension, or return a 2x2 identity if none is valid."""
    non_empty_df = rows.filter(F.size("payload") > 0).select(
        "payload", lit(True).alias("label")
    )
    sample = sample_per_label(non_empty_df, sample_size).toArrow().sort_by("rank")
    vectors = Vectors(sample["payload"].combine_chunks())
    if not vectors.valid.any():
        return np.eye(2)
    dimension = np.bincount(vectors.sizes[vectors.valid]).argmax()
    return vectors.directions(dimension)[vectors.valid & (vectors.sizes == dimension)]


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator, n_pairs: int = 2000
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with the given cosine similarity, centred on sampled vectors.

    Offset directions are also drawn from the sample, so they reflect the data distribution.
    """
    midpoint, offset = sample[rng.integers(len(sample), size=(2, n_pairs))]
    offset = offset + rng.normal(
        scale=0.5 / math.sqrt(sample.shape[1]), size=offset.shape
    )
    offset -= midpoint * (offset * midpoint).sum(axis=1, keepdims=True)
    offset /= np.maximum(np.linalg.norm(offset, axis=1, keepdims=True), 1e-12)
    half_angle = math.acos(cosine) / 2
    midpoint = midpoint * math.cos(half_angle)
    offset = offset * math.sin(half_angle)
    return midpoint + offset, midpoint - offset


def _split_bit_substrings(bits: np.ndarray, length: int) -> np.ndarray:
    """Split each row into substrings of ``length`` bits, dropping any remainder."""
    return bits[:, : bits.shape[1] // length * length].reshape(len(bits), -1, length)
