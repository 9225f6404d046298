"""Tests for model quality on held-out data and prediction coverage of edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from linernotes import schemas
from linernotes.models import album_type, band_activity, genre_styles, review_score
from linernotes.models.features import fit_count_vectoriser
from linernotes.operators.rows import empty_table
from linernotes.queries import predictions
from linernotes.sources.tables import read_table
from tests.support import brute_force
from tests.support.frames import assert_rows, collect_column

GENRES_SQL = "SELECT band_id, genre_name FROM wh_band_genres"


def visible_genres(genres_by_band):
    return {
        band: names - {max(names)} if band % 5 == 0 and len(names) > 1 else names
        for band, names in genres_by_band.items()
    }


def test_activity_ranks_active_bands_higher(spark, large_sample):
    rows = predictions.predict_band_activity(spark, large_sample.folder).toPandas()
    held_out = rows[rows.held_out]
    active, inactive = (
        held_out.p_active[held_out.label == label].to_numpy() for label in (1, 0)
    )
    assert (active[:, None] > inactive[None, :]).mean() >= 0.7


@pytest.mark.parametrize(
    ("status", "expected"), [("Active", 1), ("Split-up", 0), (None, 0.5)]
)
def test_activity_is_constant_with_fewer_than_two_classes(spark, status, expected):
    rows = [(band, band, "B", None, None, status, None, 0) for band in range(1, 7)]
    predicted = band_activity.predict_band_activity(
        spark.createDataFrame(rows, schemas.BANDS),
        empty_table(spark, schemas.ALBUMS),
        empty_table(spark, schemas.BAND_GENRES),
    )
    assert collect_column(predicted, "p_active") == [expected] * 6


def test_album_type_meets_accuracy_threshold(spark, sample):
    rows = predictions.predict_album_type(spark, sample.folder).toPandas()
    held_out = rows[rows.held_out & rows.label.notna()]
    assert (held_out.label == held_out.predicted_type).mean() >= 0.65


def test_album_type_learns_rarest_of_many_classes(spark):
    sizes = [size for size in range(1, 81) for _ in range(8 if size == 40 else 15)]
    albums = [
        (1, "B", i, "A", f"type {size}", None, None, "u")
        for i, size in enumerate(sizes)
    ]
    tracks = [
        (1, "B", i, "A", "u", "T", n, None)
        for i, k in enumerate(sizes)
        for n in range(k)
    ]
    predicted = album_type.predict_album_type(
        spark.createDataFrame(tracks, schemas.TRACK_ROWS),
        spark.createDataFrame(albums, schemas.ALBUM_ROWS),
    )
    assert (
        collect_column(predicted.where("label = 'type 40'"), "predicted_type")
        == ["type 40"] * 8
    )


def test_review_score_beats_mean_baseline(spark, large_sample):
    rows = (
        predictions.predict_review_score(spark, large_sample.folder).dropna().toPandas()
    )
    held_out = rows[rows.held_out]
    train_mean = rows.score[~rows.held_out].mean()
    error = np.linalg.norm(held_out.score - held_out.predicted_score)
    assert error <= 0.85 * np.linalg.norm(held_out.score - train_mean)


def test_held_out_reviews_do_not_influence_predictions(spark, sample):
    albums = read_table(spark, sample.folder, "wh_albums")
    modified_review = when(col("album_id") % 5 == 0, "9 (1%)").otherwise(col("review"))
    before, after = (
        review_score.predict_review_score(df).select("album_id", "predicted_score")
        for df in (albums, albums.withColumn("review", modified_review))
    )
    assert_rows(after, before.collect())


@pytest.mark.parametrize(
    ("name", "keys", "valid"),
    [
        ("predict_band_activity", "band_id FROM wh_bands", "p_active BETWEEN 0 AND 1"),
        (
            "predict_album_type",
            "source_album_id FROM track_rows",
            "predicted_type IS NOT NULL",
        ),
        (
            "predict_review_score",
            "album_id FROM wh_albums",
            "predicted_score BETWEEN 0 AND 100",
        ),
    ],
)
def test_predicts_every_edge_case_row(
    spark, awkward_catalogue, no_broadcast, name, keys, valid
):
    predicted = getattr(predictions, name)(spark, awkward_catalogue.folder).where(valid)
    expected = awkward_catalogue.query(f"SELECT DISTINCT {keys}")
    assert_rows(predicted.select(predicted.columns[0]), expected)


def test_clusters_explain_genre_variance(spark, catalogue):
    genres = brute_force.sets_by_key(catalogue.query(GENRES_SQL))
    rows = predictions.cluster_bands_by_genre(spark, catalogue.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (band, len(genres[band])) for band in genres
    )
    assignments = brute_force.sets_by_key(
        (frozenset(genres[r.band_id]), r.cluster) for r in rows
    )
    assert all(len(clusters) == 1 for clusters in assignments.values())

    names = sorted(set().union(*genres.values()))
    vectors = np.array(
        [[name in genres[row.band_id] for name in names] for row in rows], dtype=float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) <= set(range(8))
    cluster_vectors = (vectors[clusters == cluster] for cluster in set(clusters))
    within_cluster_sse = sum(
        len(group) * group.var(axis=0).sum() for group in cluster_vectors
    )
    assert within_cluster_sse <= 0.8 * len(vectors) * vectors.var(axis=0).sum()


def test_suggestions_match_brute_force_scoring(spark, catalogue):
    visible = visible_genres(brute_force.sets_by_key(catalogue.query(GENRES_SQL)))
    cooccurrences = brute_force.build_cooccurrence_graph(visible.values())
    bands = brute_force.sets_by_key(
        (name, band) for band in visible for name in visible[band]
    )

    def sort_key(genres, name):
        counts = cooccurrences.get(name, {})
        scores = (
            counts.get(g, 0) / (len(bands[g]) + genre_styles.SMOOTHING_BANDS)
            for g in genres
        )
        return -max(scores), -len(bands[name]), name

    expected = [
        (band, rank, candidate[2])
        for band, genres in visible.items()
        for rank, candidate in enumerate(
            sorted(sort_key(genres, n) for n in bands.keys() - genres), 1
        )
        if rank <= 5
    ]
    assert_rows(predictions.suggest_band_genres(spark, catalogue.folder), expected)


def test_suggestions_meet_recall_threshold(spark, large_sample):
    genres = brute_force.sets_by_key(large_sample.query(GENRES_SQL))
    held_out = {
        (b, g)
        for b, visible in visible_genres(genres).items()
        for g in genres[b] - visible
    }
    suggested = (
        predictions.suggest_band_genres(spark, large_sample.folder)
        .drop("rank")
        .collect()
    )
    assert len(held_out & set(map(tuple, suggested))) >= 0.4 * len(held_out)


def test_band_with_many_genres_gets_suggestions(spark):
    bands = [
        (1, [f"genre {number:04d}" for number in range(1000)]),
        (2, ["genre 0999", "polka"]),
    ]
    df = spark.createDataFrame(bands, "band_id long, genres array<string>")
    expected = [(1, 1, "polka"), (2, 1, "genre 0000"), (2, 2, "genre 0001")]
    assert_rows(genre_styles.suggest_genres(df, count=2), expected)


def test_vectoriser_raises_when_vocabulary_exceeds_limit(spark):
    df = spark.createDataFrame([(["a", "b"],), (["c"],)], "genres array<string>")
    assert sorted(fit_count_vectoriser(df, "genres", "held", 3).vocabulary) == [
        "a",
        "b",
        "c",
    ]
    with pytest.raises(ValueError, match="max_genres"):
        fit_count_vectoriser(df, "genres", "held", 2)
