"""Bounded, deterministic sampling for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

_DRAW_RANGE = 1 << 40
_OVERSAMPLING_FACTOR = 2


def sample_per_label(df: DataFrame, max_rows: int, max_labels: int = 1000) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` distinct rows, split equally by ``label``.

    Every label gets at least one row, and null labels are dropped. ``rank`` numbers each label's
    rows from 1 in pseudorandom order. Rows are filtered by hash before the shuffle, so the sample
    does not depend on partitioning and only about twice its size is shuffled. Duplicates share a
    hash, so a label's sampling rate is based on its distinct row count.
    """
    labelled = df.filter(col("label").isNotNull())
    row_hash = xxhash64(*df.columns)
    label_counts = (
        labelled.groupBy("label")
        .agg(approx_count_distinct(row_hash))
        .take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"at most {max_labels} labels are told apart; raise max_labels"
        )
    rows_per_label = max(1, max_rows // max(len(label_counts), 1))
    rates = (
        when(col("label") == label, (_OVERSAMPLING_FACTOR * rows_per_label + 10) / n)
        for label, n in label_counts
    )
    hash_fraction = pmod(row_hash, lit(_DRAW_RANGE)) / _DRAW_RANGE
    return (
        labelled.filter(hash_fraction < coalesce(*rates, lit(0.0)))
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("label").orderBy(hash_fraction)),
        )
        .filter(col("rank") <= rows_per_label)
    )
