"""Convert token arrays into feature vectors."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame


def fit_count_vectoriser(
    df: DataFrame, input_col: str, output_col: str, limit: int
) -> CountVectorizerModel:
    """Fit one feature per distinct token. Raises if over ``limit``, since models are broadcast."""
    model = CountVectorizer(
        inputCol=input_col, outputCol=output_col, vocabSize=limit + 1
    ).fit(df)
    if len(model.vocabulary) > limit:
        raise ValueError(
            f"there are more than {limit} different {input_col}; raise max_{input_col}"
        )
    return model
