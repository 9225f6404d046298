"""Predict an album's review score as the global mean plus type-by-decade and band effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, xxhash64, zeroifnull

from linernotes.functions.fields import decade, review_score
from linernotes.models.holdout import is_held_out
from linernotes.operators.joins import balanced_join
from linernotes.sources.scratch import materialize, materialize_and_aggregate

# Pseudocount of average albums added to each group, by factor. It shrinks the effect of groups with
# few reviews towards zero. Bands vary much more than ``kind`` groups, so they need less shrinkage.
PRIOR_ALBUM_COUNTS = {"kind": 20.0, "source_band_id": 1.0}


def predict_review_score(albums: DataFrame) -> DataFrame:
    """Return ``(album_id, score, held_out, predicted_score)`` for every album, reviewed or not.

    ``kind`` combines an album's type and decade. Each factor is fitted in one aggregation to the
    residuals of the previous factors, so the model is a table that grows with the number of bands.
    """
    album_features = albums.select(
        "album_id",
        review_score(col("review")).alias("score"),
        is_held_out("album_id").alias("held_out"),
        "source_band_id",
        xxhash64("album_type", decade(col("year"))).alias("kind"),
    )
    training, global_mean = materialize_and_aggregate(
        album_features.filter(col("score").isNotNull() & ~col("held_out")), avg("score")
    )
    baseline = lit(global_mean).cast("double")
    fitted = training.withColumn("guess", baseline)
    predicted = album_features.withColumn("guess", baseline)
    estimate = col("guess")
    for factor, prior_count in PRIOR_ALBUM_COUNTS.items():
        effect = F.sum(col("score") - estimate) / (count("*") + prior_count)
        effects = materialize(fitted.groupBy(factor).agg(effect.alias("effect")))
        fitted = _add_effect(fitted, effects, factor, training)
        predicted = _add_effect(predicted, effects, factor, album_features)
    clipped = when(estimate < 0, 0.0).when(estimate > 100, 100.0).otherwise(estimate)
    return predicted.select(
        "album_id", "score", "held_out", clipped.alias("predicted_score")
    )


def _add_effect(
    df: DataFrame, effects: DataFrame, factor: str, key_source: DataFrame
) -> DataFrame:
    joined = balanced_join(df, effects, [factor], "left", keys_like=key_source)
    return joined.withColumn("guess", col("guess") + zeroifnull("effect")).drop(
        "effect"
    )
