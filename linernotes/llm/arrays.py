"""Array expressions that scale to very large arrays.

Appending to an array copies it, and ``substring`` scans from the start of the string, so calling
either once per element takes quadratic time. These helpers process arrays in chunks instead.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    substring,
    transform,
    try_element_at,
)

from linernotes.functions.expressions import let, struct_of

CHUNK_SIZE = 128


def chunk_array(values: Column) -> Column:
    """Split an array into chunks of up to ``CHUNK_SIZE``. An empty array yields one empty chunk."""

    def split_into_chunks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, CHUNK_SIZE))

    return let(values, split_into_chunks)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return ``[0, combine(0, v1), combine(combine(0, v1), v2), ...]`` for an integer array."""

    def scan_value(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        results = aggregate(chunk, F.slice(element_at(acc, -1), -1, 1), scan_value)
        return array_append(acc, F.slice(results, 2, CHUNK_SIZE))

    return flatten(aggregate(chunk_array(values), F.array(F.array(lit(0))), scan_chunk))


def prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""
    return prefix_scan(values, lambda total, value: total + value)


def span(start: Column, end: Column) -> Column:
    """Build a half-open span ``[start, end)`` of zero-based code point offsets."""
    return struct_of(start=start, end=end)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. Spans must be sorted and non-overlapping."""

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return substring(source, start + 1, end - start)

    def extract_chunk(chunk: Column) -> Column:
        offset = get(chunk, 0)["start"]
        return let(
            slice_text(text, offset, try_element_at(chunk, lit(-1))["end"]),
            lambda chunk_text: transform(
                chunk,
                lambda s: slice_text(
                    chunk_text, s["start"] - offset, s["end"] - offset
                ),
            ),
        )

    return flatten(transform(chunk_array(spans), extract_chunk))
