"""Predict a release's type from its track list alone."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when

from linernotes.analytics.tracks import with_duration_seconds
from linernotes.models.holdout import is_held_out
from linernotes.sources.scratch import materialize

# Tree depth beyond the minimum needed to give every type a leaf.
EXTRA_TREE_DEPTH = 2
MIN_LEAF_RELEASES = 5


def predict_album_type(
    tracks: DataFrame, albums: DataFrame, max_types: int = 1000
) -> DataFrame:
    """Return ``(source_album_id, label, held_out, predicted_type)`` for each release.

    ``label`` is the release's type if all its album rows agree. Predictions come from a decision
    tree, whose memory use grows with the number of classes, so training is limited to the
    ``max_types`` most frequent types. The source site has ten.
    """
    min_label = F.min("album_type")
    max_label = F.max("album_type")
    labels = albums.groupBy("source_album_id").agg(
        when(min_label == max_label, min_label).alias("label")
    )
    features = _track_list_features(tracks)
    releases = materialize(
        features.join(labels, "source_album_id", "left").withColumn(
            "held_out", is_held_out("source_album_id")
        )
    )
    training_releases = releases.filter(col("label").isNotNull() & ~col("held_out"))
    top_labels = (
        training_releases.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_types)
    )
    types = [row["label"] for row in top_labels]
    columns = ["source_album_id", "label", "held_out"]
    if not types:
        return releases.select(
            *columns, lit(None).cast("string").alias("predicted_type")
        )

    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    indexer = StringIndexerModel.from_labels(types, inputCol="label", outputCol="class")
    training = indexer.transform(
        assembler.transform(training_releases.filter(col("label").isin(types)))
    )
    tree = DecisionTreeClassifier(
        labelCol="class",
        impurity="entropy",
        maxDepth=len(types).bit_length() + EXTRA_TREE_DEPTH,
        maxBins=max(32, 2 * len(types)),
        minInstancesPerNode=MIN_LEAF_RELEASES,
        seed=1,
    ).fit(training)
    predicted_type = lit(types)[col("prediction").cast("int")]
    return tree.transform(assembler.transform(releases)).select(
        *columns, predicted_type.alias("predicted_type")
    )


def _track_list_features(tracks: DataFrame) -> DataFrame:
    """Return ``source_album_id`` followed by numeric features of the release's distinct tracks."""
    track_name = col("track_name")
    band_id = col("source_band_id")
    distinct_tracks = tracks.groupBy(
        "source_album_id", "track_number", "track_name", "track_length"
    ).agg((F.min(band_id) < F.max(band_id)).cast("int").alias("shared"))
    return (
        with_duration_seconds(distinct_tracks)
        .groupBy("source_album_id")
        .agg(
            count("*").alias("tracks"),
            count_if(col("track_number") == 1).alias("discs"),
            F.max("shared").alias("shared"),
            F.sum("seconds").alias("total_seconds"),
            avg("seconds").alias("mean_seconds"),
            (count("seconds") / count("*")).alias("timed_share"),
            avg(track_name.rlike(r"(?i)\blive\b").cast("int")).alias("live_share"),
        )
        .fillna(0)
    )
