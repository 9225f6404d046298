"""Shared DataFrame helpers for ranking, combining, cleaning and quarantining rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, struct, to_json, when
from pyspark.sql.types import StringType, StructType

from linernotes.functions.text import null_if_empty
from linernotes.schemas import QUARANTINE
from linernotes.session import shuffle_partitions


@dataclass(frozen=True)
class Screened:
    """A validation result: accepted rows, and rejected rows in the quarantine schema."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def split(cls, validated: DataFrame) -> "Screened":
        """Split rows that have the quarantine columns, accepting those with a null ``reason``."""
        is_valid = col("reason").isNull()
        columns = QUARANTINE.names
        return cls(
            validated.filter(is_valid).drop(*columns),
            validated.filter(~is_valid).select(*columns),
        )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before a step that explodes rows or is expensive per row.

    Spark sizes tasks by input bytes, so a small input would otherwise run in a single task.
    """
    return frame.repartition(shuffle_partitions(frame.sparkSession), *keys)


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    in every task before the shuffle, so a large group never ends up whole in one partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(frame, keys, order_by, 1).drop("rank")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def symmetric_difference(
    columns: Sequence[str], label_col: str, **sides: DataFrame
) -> DataFrame:
    """Return distinct ``columns`` values found on only one side, with its name in ``label_col``."""
    tagged = union_all(
        side.select(*columns, lit(index).alias("_side"))
        for index, side in enumerate(sides.values())
    )
    side_name = when(F.min("_side") == F.max("_side"), lit(list(sides))[F.min("_side")])
    return (
        tagged.groupBy(*columns)
        .agg(side_name.alias(label_col))
        .filter(col(label_col).isNotNull())
    )


def empty_text_to_null(frame: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns. Values such as ``N/A`` are kept."""
    string_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, StringType)
    ]
    return frame.withColumns({name: null_if_empty(col(name)) for name in string_cols})


def row_counts(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its ``row_count``."""
    return union_all(
        frame.agg(lit(name).alias(label_col), count("*").alias("row_count"))
        for name, frame in frames.items()
    )


def quarantine_columns(origin: Column, reason: Column, record: Column) -> list[Column]:
    """Build the quarantine schema's columns, which are all null when ``reason`` is null."""
    values = zip(QUARANTINE.names, [origin.cast("string"), reason, record])
    return [when(reason.isNotNull(), value).alias(name) for name, value in values]


def screen(frame: DataFrame, origin: Column, reason: Column) -> Screened:
    """Quarantine rows with a non-null ``reason``, preserving each full record as JSON."""
    record = to_json(struct(*frame.columns))
    return Screened.split(
        frame.select("*", *quarantine_columns(origin, reason, record))
    )
