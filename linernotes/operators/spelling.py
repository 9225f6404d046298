"""Exact edit-distance similarity join that avoids a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
)

from linernotes.operators.joins import many_to_many_join, disable_broadcast


def join_near_spellings(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose words are within ``max_distance`` edits, adding a ``distance`` column.

    If the right word is split into ``max_distance + 1`` segments, at least one appears unchanged
    near the same position in any matching word (Li et al., "Pass-Join"). The join key is therefore
    (length, segment number, segment), and the number of keys per word is independent of its length.
    A pair appears once for each shared segment.
    """
    num_segments = max_distance + 1
    segment_numbers = sequence(lit(0), lit(max_distance))
    shifts = sequence(lit(-max_distance), lit(max_distance))
    length = col("_length")
    segment_number = col("_number")
    start = floor(length * segment_number / num_segments)
    end = floor(length * (segment_number + 1) / num_segments)

    def extract_segment(word_col: str, shift: Column) -> Column:
        return substr(word_col, greatest(start + shift, lit(0)) + 1, end - start)

    index = (
        right.withColumn("_length", F.length(right_col))
        .withColumn("_number", explode(segment_numbers))
        .withColumn("_segment", extract_segment(right_col, lit(0)))
    )
    probe_segments = array_distinct(
        transform(shifts, lambda shift: extract_segment(left_col, shift))
    )
    probes = (
        left.withColumn("_length", explode(shifts))
        .withColumn("_length", length + F.length(left_col))
        .withColumn("_number", explode(segment_numbers))
        .withColumn("_segment", explode(probe_segments))
    )
    join_keys = ["_length", "_number", "_segment"]
    return (
        many_to_many_join(disable_broadcast(probes), index, join_keys)
        .drop(*join_keys)
        .withColumn("distance", levenshtein(left_col, right_col, max_distance))
        .filter(col("distance") >= 0)
    )
