"""Tests that approximate queries on the track table stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from linernotes.analytics import sketches
from linernotes.operators import similar_sets
from linernotes.operators.pairs import member_pairs
from linernotes.operators.similar_sets import similar_set_pairs
from linernotes.queries import releases
from tests.support import brute_force
from tests.support.frames import assert_rows


def test_approx_distinct_counts_are_within_error_bounds(spark, catalogue):
    exact = {
        row[0]: row[1:]
        for row in catalogue.expected("exact_titles_by_genre").fetchall()
    }
    rows = releases.approx_titles_by_genre(spark, catalogue.folder).collect()
    assert sorted(row.genre_name for row in rows) == sorted(exact)
    for genre, *estimates in rows:
        for estimate, count in zip(estimates, exact[genre], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_track_length_quantiles_are_within_error_bounds(spark, catalogue):
    exact = dict(catalogue.expected("track_lengths_by_type").fetchall())
    rows = releases.approx_track_length_quantiles(spark, catalogue.folder).collect()
    assert sorted(row.album_type for row in rows) == sorted(exact)
    for row in rows:
        lengths = exact[row.album_type]
        assert row.track_count == len(lengths)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in lengths
            assert bisect_left(lengths, row[name]) / len(lengths) <= quantile + 0.005
            assert bisect_right(lengths, row[name]) / len(lengths) >= quantile - 0.005


def test_frequent_titles_are_within_error_bounds(spark, catalogue):
    titles = (
        catalogue.expected("parsed_tracks").filter("title IS NOT NULL").select("title")
    )
    counts = Counter(title for (title,) in titles.fetchall())
    total = counts.total()
    estimates = dict(releases.approx_frequent_titles(spark, catalogue.folder).collect())
    assert {
        title for title, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    for title, estimate in estimates.items():
        assert counts[title] >= total / 2000
        assert abs(estimate - counts[title]) <= total / 2000


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    name_col = (
        when(id_col % 1000 == 0, "At threshold")
        .when(id_col % 2002 == 1, "Below half")
        .otherwise(id_col.cast("string"))
    )
    tracks_df = spark.range(1_000_000, numPartitions=6).select(
        name_col.alias("track_name")
    )
    [(title, estimate)] = sketches.find_frequent_titles(tracks_df).collect()
    assert title == "at threshold"
    assert abs(estimate - 1000) <= 250


def test_approx_duplicate_releases_match_exact_result(spark, catalogue):
    exact = catalogue.expected("exact_duplicate_releases").fetchall()
    assert exact
    assert_rows(releases.approx_duplicate_releases(spark, catalogue.folder), exact)


@pytest.mark.parametrize("longest_array", [30, 2000])
def test_similarity_join_finds_all_pairs_across_set_sizes(spark, longest_array):
    rng = random.Random(2)
    sets = [
        set(
            rng.sample(
                range(size * 1000, size * 1001), rng.randint(size * 2 // 3, size)
            )
        )
        for size in (6, 10, 20, 24, 40, 50, 80, 170)
        for _ in range(25)
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    elements_df = spark.createDataFrame(rows + rows[:50], "owner long, element long")
    pairs = [
        (a, b, brute_force.jaccard(sets[a], sets[b]))
        for a, b in combinations(range(200), 2)
    ]
    result_df = similar_set_pairs(elements_df, 0.7, longest_array)
    assert_rows(result_df, [pair for pair in pairs if pair[2] >= 0.7])


def test_common_element_in_large_sets_does_not_cause_pair_explosion(
    spark, no_broadcast, monkeypatch
):
    pair_counts = []

    def member_pairs_spy(members_df):
        pairs_df = member_pairs(members_df)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(similar_sets, "member_pairs", member_pairs_spy)
    sets = {set_id: [-1, *range(set_id * 9, set_id * 9 + 9)] for set_id in range(300)}
    sets[300] = sets[0][:-1]
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    elements_df = spark.createDataFrame(rows, "owner long, element long")
    assert_rows(similar_set_pairs(elements_df, 0.7, longest_array=5), [(0, 300, 0.9)])
    assert sum(pair_counts) == 8
