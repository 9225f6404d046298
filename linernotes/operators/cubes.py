"""Exact distinct counts over a cube, without replicating each row for every grouping set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    getbit,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from linernotes.functions.expressions import struct_of


def distinct_count_cube(
    df: DataFrame, dimensions: Sequence[str], counted: Mapping[str, str]
) -> DataFrame:
    """Compute distinct counts over ``cube(*dimensions)``, with the grouping id as ``level``.

    ``counted`` maps each output column to the input column whose distinct values it counts. Spark's
    built-in plan shuffles every value once per grouping set. Here each value is shuffled once, with
    the set of cells it occurs in, which is bounded by the cube size. Only the distinct cell sets
    are then rolled up.
    """

    def roll_up(cell: Column) -> Column:
        bits = reversed(range(len(dimensions)))
        flags = (getbit("level", lit(bit)) == 0 for bit in bits)
        return struct_of(
            **{dim: when(keep, cell[dim]) for dim, keep in zip(dimensions, flags)}
        )

    values = array(*(col(name).cast("string") for name in counted.values()))
    totals = (
        F.sum(when(col("measure") == index, col("count")).otherwise(0)).alias(name)
        for index, name in enumerate(counted)
    )
    return (
        df.select(*dimensions, posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .agg(sort_array(collect_set(struct(*dimensions))).alias("cells"))
        .groupBy("measure", "cells")
        .agg(count("value").alias("count"))
        .withColumn("level", explode(sequence(lit(0), lit(2 ** len(dimensions) - 1))))
        .select("*", inline(array_distinct(transform("cells", roll_up))))
        .groupBy("level", *dimensions)
        .agg(*totals)
    )
