"""Train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

NUM_FOLDS = 5


def is_held_out(id_column: str) -> Column:
    """Flag one id in five. The split is deterministic, so scores are comparable across runs."""
    return col(id_column) % NUM_FOLDS == 0
