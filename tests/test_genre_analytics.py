"""Tests for genre analytics that cannot be expressed in SQL, using brute-force references."""

import random
from collections import Counter

import numpy as np

from linernotes import schemas
from linernotes.analytics import genres as analytics
from linernotes.analytics.bands import find_similar_bands
from linernotes.operators import nearest_sets
from linernotes.operators.spelling import join_near_spellings
from linernotes.queries import genres, quality
from tests.support import brute_force
from tests.support.frames import assert_rows


def get_genres_by_band(catalogue):
    return brute_force.sets_by_key(row[:2] for row in catalogue.rows("wh_band_genres"))


def test_centrality_matches_reference_pagerank(spark, catalogue):
    graph = brute_force.build_cooccurrence_graph(get_genres_by_band(catalogue).values())
    assert_rows(
        genres.genre_centrality(spark, catalogue.folder),
        brute_force.pagerank(graph, 30),
    )


def test_frequent_itemsets_match_brute_force(spark, catalogue):
    genre_sets = get_genres_by_band(catalogue)
    bands_by_genre = brute_force.sets_by_key(
        (name, band) for band in genre_sets for name in genre_sets[band]
    )
    itemsets = [([name], bands) for name, bands in bands_by_genre.items()]
    for names, bands in itemsets:
        candidates = (
            ([*names, name], bands & bands_by_genre[name])
            for name in bands_by_genre
            if name > names[-1]
        )
        itemsets.extend(
            item for item in candidates if len(item[1]) >= max(3, len(genre_sets) / 500)
        )
    expected = [
        (n, len(n), len(b), len(b) / len(genre_sets)) for n, b in itemsets if len(n) > 1
    ]
    assert_rows(genres.frequent_genre_sets(spark, catalogue.folder), expected)


def test_suspected_misspellings_match_brute_force(spark, catalogue):
    counts = Counter(
        name for names in get_genres_by_band(catalogue).values() for name in names
    )
    expected = []
    for name, band_count in counts.items():
        candidates = [other for other in counts if counts[other] >= 10 * band_count]
        ranked = sorted(
            (brute_force.edit_distance(name, c), -counts[c], c) for c in candidates
        )
        if len(name) >= 5 and ranked and ranked[0][0] <= 2:
            distance, _, best_match = ranked[0]
            expected.append(
                (name, band_count, best_match, counts[best_match], distance)
            )
    assert expected
    assert_rows(quality.genre_spelling_suspects(spark, catalogue.folder), expected)


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("ab🜏", k=rng.randrange(9))) for _ in range(250)}
    words_df = spark.createDataFrame([(word,) for word in words], "one string")
    pairs = ((a, b, brute_force.edit_distance(a, b)) for a in words for b in words)
    result_df = join_near_spellings(words_df, "one", words_df.toDF("other"), "other", 2)
    assert_rows(result_df.distinct(), [pair for pair in pairs if pair[2] <= 2])


def test_families_recover_known_clusters(spark):
    clusters = [
        ["death", "grind", "slam"],
        ["doom", "sludge", "stoner"],
        ["folk", "pagan", "viking"],
    ]
    bands = [
        *clusters * 5,
        ["death", "doom"],
        ["doom", "folk"],
        ["folk", "death"],
        ["polka"],
    ]
    rows = [(band, name, None) for band, names in enumerate(bands) for name in names]
    expected = [
        (name, cluster[0], 3, *((7, 10 / 12) if name == cluster[0] else (5, 1.0)))
        for cluster in clusters
        for name in cluster
    ]
    result_df = analytics.cluster_genre_families(
        spark.createDataFrame(rows * 2, schemas.BAND_GENRES)
    )
    assert_rows(result_df, [*expected, ("polka", "polka", 1, 1, None)])


def test_families_cover_all_genres_with_high_modularity(spark, sample):
    genre_sets = get_genres_by_band(sample).values()
    rows = genres.genre_families(spark, sample.folder).collect()
    assert sorted(row.genre_name for row in rows) == sorted(set().union(*genre_sets))
    labels = {row.genre_name: row.family for row in rows}
    assert (
        brute_force.modularity(brute_force.build_cooccurrence_graph(genre_sets), labels)
        > 0.25
    )


def test_similar_bands_are_nearest_neighbors(spark, catalogue):
    genre_sets = get_genres_by_band(catalogue)
    neighbors = {band: [] for band in genre_sets}
    for row in sorted(genres.approx_similar_bands(spark, catalogue.folder).collect()):
        assert row.rank == len(neighbors[row.band_id]) + 1
        assert row.jaccard == brute_force.jaccard(
            genre_sets[row.band_id], genre_sets[row.similar_band_id]
        )
        neighbors[row.band_id].append(row)
    for band, rows in neighbors.items():
        assert len({row.similar_band_id for row in rows} - {band}) == len(rows)
        scores = (
            brute_force.jaccard(genre_sets[band], genre_sets[other])
            for other in genre_sets
            if other != band
        )
        top_scores = sorted(filter(None, scores), reverse=True)[:5]
        assert [row.jaccard for row in rows] == top_scores


def generate_heavily_tagged_bands(spark, num_bands):
    """Return random band tags and each band's top five Jaccard scores.

    Most bands have 15 to 25 of the 300 genres.
    """
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(15, 26, num_bands), rng.integers(1, 9, 100))
    tag_matrix = np.array([rng.permutation(300) < size for size in sizes], dtype=float)
    tags_df = spark.createDataFrame(
        np.argwhere(tag_matrix).tolist(), "band_id long, genre_name string"
    )
    overlap = tag_matrix @ tag_matrix.T
    np.fill_diagonal(overlap, 0)
    return tags_df, -np.sort(-overlap / (sizes + sizes[:, None] - overlap))[:, :5]


def test_exact_search_finds_nearest_neighbors_of_heavily_tagged_bands(spark):
    tags_df, expected = generate_heavily_tagged_bands(spark, 5000)
    actual = [
        row.jaccard for row in sorted(find_similar_bands(tags_df, exact=True).collect())
    ]
    assert actual == expected.ravel().tolist()


def test_approx_search_is_accurate_and_subquadratic_for_heavily_tagged_bands(
    spark, monkeypatch
):
    join_row_counts = []

    def make_join_spy(join_fn):
        def join_spy(*args, **kwargs):
            join_row_counts[-1] += (joined_df := join_fn(*args, **kwargs)).count()
            return joined_df

        return join_spy

    for name in ("balanced_join", "many_to_many_join"):
        monkeypatch.setattr(
            nearest_sets, name, make_join_spy(getattr(nearest_sets, name))
        )
    for num_bands in (2500, 5000):
        join_row_counts.append(0)
        tags_df, expected = generate_heavily_tagged_bands(spark, num_bands)
        actual = np.reshape(
            [row.jaccard for row in sorted(find_similar_bands(tags_df).collect())],
            (-1, 5),
        )
        assert np.mean(actual.sum(axis=1) >= 0.9 * expected.sum(axis=1)) >= 0.95
    assert join_row_counts[1] < 3 * join_row_counts[0]
