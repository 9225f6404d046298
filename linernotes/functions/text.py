"""General-purpose string expressions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lower,
    regexp_replace,
    substring_index,
    trim,
    when,
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s++|\s(?<!\s\s)\s*+\z", "")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def last_path_segment(url: Column) -> Column:
    """Return the part of a URL after the last slash."""
    return substring_index(url, "/", -1)


def fold_name(name: Column) -> Column:
    """Normalise a name by removing accents, lowercasing and trimming spaces."""

    # Spark has no built-in Unicode normalisation, so this step uses an Arrow UDF.
    @arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    return trim(lower(regexp_replace(decompose(name), r"\p{M}", "")))
