"""Predict whether a band is still active from its releases, genres and country."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    log2,
    transform,
    when,
)

from linernotes.analytics.genres import genres_by_band
from linernotes.models import UNTIL_CONVERGED
from linernotes.models.features import fit_count_vectoriser
from linernotes.models.holdout import is_held_out
from linernotes.operators.joins import balanced_join
from linernotes.sources.scratch import materialize_and_aggregate

YEAR_BIN_WIDTHS = (3, 5, 10, 30)
# The L2 penalty is per training set, not per row, so its effect decreases as the data grows.
REGULARISATION_STRENGTH = 10.0


def predict_band_activity(
    bands: DataFrame, albums: DataFrame, tags: DataFrame, max_traits: int = 2**18
) -> DataFrame:
    """Return ``(band_id, label, held_out, p_active)`` for every band, using logistic regression.

    ``label`` is 1 for an active band, 0 for one that split up, and null for any other status.
    Training runs until convergence. The model has a coefficient for every genre, country and other
    categorical feature. Raises ``ValueError`` if there are more than ``max_traits`` features.
    """
    status = col("band_status")
    release_stats = albums.groupBy("source_band_id").agg(
        count("*").alias("releases"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    is_training = col("label").isNotNull() & ~col("held_out")
    band_features, training_count = materialize_and_aggregate(
        balanced_join(bands, release_stats, ["source_band_id"], "left")
        .join(genres_by_band(tags), "band_id", "left")
        .select(
            "band_id",
            when(status == "Active", 1).when(status == "Split-up", 0).alias("label"),
            is_held_out("source_band_id").alias("held_out"),
            _band_feature_tokens().alias("traits"),
        ),
        count_if(is_training),
    )
    if not training_count:
        return band_features.select(
            "band_id", "label", "held_out", lit(0.5).alias("p_active")
        )

    vectoriser = fit_count_vectoriser(
        band_features.filter(is_training), "traits", "features", max_traits
    )
    examples = vectoriser.transform(band_features)
    model = LogisticRegression(
        regParam=REGULARISATION_STRENGTH / training_count,
        standardization=False,
        maxIter=UNTIL_CONVERGED,
        tol=1e-4,
    ).fit(examples.filter(is_training))
    p_active = vector_to_array(col("probability"))[1]
    if model.numClasses < 2:
        p_active = lit(0.0)
    return model.transform(examples).select(
        "band_id", "label", "held_out", p_active.alias("p_active")
    )


def _band_feature_tokens() -> Column:
    """Encode band features as tokens. Overlapping year bins let nearby years share features."""

    def make_token(name: str, value: Column) -> Column:
        return concat_ws("=", lit(name), value)

    base_tokens = [
        make_token("country", col("country_id")),
        make_token("releases", floor(log2("releases"))),
        make_token("first_decade", floor(col("first_year") / 10)),
        *(
            make_token(f"last/{width}", floor(col("last_year") / width))
            for width in YEAR_BIN_WIDTHS
        ),
    ]
    genre_tokens = transform(
        coalesce("genres", array()), lambda genre: make_token("genre", genre)
    )
    return concat(array(*base_tokens), genre_tokens)
