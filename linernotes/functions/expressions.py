"""Helpers for building expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    from_json,
    lit,
    size,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside array functions, so an expensive
    expression would otherwise be recomputed at every use.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def struct_of(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays, which must not contain duplicates."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array of any length, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
