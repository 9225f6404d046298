"""Tests near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from linernotes.llm.embeddings import (
    IndexConfig,
    Vectors,
    deduplicate_embeddings,
    fit_quantiser,
    learn_rotation,
)
from linernotes.llm.links import Tiling, link_rows
from linernotes.llm.queries import near_duplicate_vectors
from tests.llm.support import collect_sorted, brute_force_components
from tests.support.frames import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(vectors, cosines, rng):
    """Return a random neighbour of each unit vector at the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def deduplicate(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return collect_sorted(deduplicate_embeddings(df, **options))


@pytest.mark.parametrize("density", [0, 0.001, 1])
def test_cosines_match_pairwise_reference_for_mixed_dimensions(density):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=size) for size in rng.choice([1, 3, 40], 200)]
    left_indices, right_indices = np.nonzero(
        np.triu(rng.random((200, 200)) < density, 1)
    )
    expected = [
        (
            left @ right / math.hypot(*left) / math.hypot(*right)
            if len(left) == len(right)
            else np.nan
        )
        for left, right in (
            (vectors[i], vectors[j]) for i, j in zip(left_indices, right_indices)
        )
    ]
    np.testing.assert_allclose(
        Vectors(pa.array(vectors)).cosines(left_indices, right_indices), expected
    )


@pytest.mark.parametrize("dimension, offset", [(64, 0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, offset):
    rng = np.random.default_rng(5)
    base = normalize(rng.normal(size=(1500, dimension)) + offset)
    cosines = rng.uniform(0.89, 0.91, (len(base), 1))
    vectors = np.vstack([base, generate_neighbours(base, cosines, rng)])
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual_counts = np.array([row.n_links for row in deduplicate(spark, vectors)])
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.95 * expected_counts.sum() > 1000


def test_billion_vector_index_maintains_recall_with_short_heads(spark):
    rng = np.random.default_rng(8)
    base = normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [base, generate_neighbours(base, rng.uniform(0.89, 0.91, (1000, 1)), rng)]
    )
    similarity = fit_quantiser(base, rows=10**9)
    assert similarity.head_tables * similarity.key_bytes <= 48 < similarity.tables

    df = spark.createDataFrame(
        [*enumerate(vectors.tolist())], "id long, payload array<double>"
    )
    rows = collect_sorted(link_rows(df.withColumn("digest", col("id")), similarity))
    actual_counts = np.array([row.n_links for row in rows])
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.95 * expected_counts.sum() > 800


def test_cluster_spanning_many_tiles_matches_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(6)
    base = normalize(rng.normal(size=(300, 32)))
    duplicates = np.repeat(base[:1], 150, axis=0)
    vectors = np.vstack([base, duplicates, generate_neighbours(duplicates, 0.99, rng)])
    rows = deduplicate(
        spark, vectors * 3, tiling=Tiling(screened_nodes=20, block_nodes=16)
    )
    adjacency = vectors @ vectors.T >= 0.9
    assert [row[1:3] for row in rows] == brute_force_components(
        len(vectors), lambda i, j: adjacency[i, j]
    )


def test_full_recall_finds_all_links(spark):
    rng = np.random.default_rng(9)
    base = normalize(rng.normal(size=(300, 48)))
    vectors = np.vstack(
        [base, generate_neighbours(base, rng.uniform(0.899, 0.901, (300, 1)), rng)]
    )
    rows = deduplicate(
        spark, vectors, recall=1, tiling=Tiling(screened_nodes=100, block_nodes=64)
    )
    adjacency = vectors @ vectors.T >= 0.9
    assert [row[1:3] for row in rows] == brute_force_components(
        len(vectors), lambda i, j: adjacency[i, j]
    )


def test_similarity_threshold_is_inclusive(spark):
    # The second vector has norm 10, so its cosine similarity with the first is 9 / 10.
    vectors = np.array([[1, 0, 0, 0], [9, 3, 3, 1], [9, -3, -3, -1.000001]])
    rows = deduplicate(spark, vectors, recall=1)
    assert [row[1:3] for row in rows] == [(1, 0), (1, 0), (0, 2)]


def test_smaller_index_maintains_recall(spark):
    rng = np.random.default_rng(10)
    base = normalize(rng.normal(size=(400, 64)))
    vectors = np.vstack([base, generate_neighbours(base, 0.901, rng)])
    config = IndexConfig(components=32, tables=4, head_bits=8)
    assert fit_quantiser(vectors, len(vectors), shape=config).tables == 4
    assert (
        sum(row.n_links for row in deduplicate(spark, vectors, shape=config))
        >= 0.95 * 800
    )


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1.0, 2.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows], VECTORS_SCHEMA
    )
    assert_rows(
        deduplicate_embeddings(df.withColumns({"kept": lit(1), "payload": lit(2)})),
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + [
            (20, 2, 20, True),
            (20, 2, 20, True),
            (None, 2, 20, False),
            (21, 0, 21, True),
        ],
    )


def test_handles_empty_input(spark):
    assert (
        deduplicate_embeddings(spark.createDataFrame([], VECTORS_SCHEMA)).count() == 0
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus_database):
    embedding_rows = corpus_database.sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id"
    ).fetchall()
    vectors = normalize(np.array([vector for (vector,) in embedding_rows]))
    adjacency = vectors @ vectors.T >= 0.9
    rows = collect_sorted(near_duplicate_vectors(spark, corpus_dir))
    assert [row[1:3] for row in rows] == brute_force_components(
        len(vectors), lambda i, j: adjacency[i, j]
    )
