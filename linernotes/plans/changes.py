"""Preview the warehouse changes that a new bands extract or new genre rules would cause."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, max_by, struct

from linernotes.functions.genres import DEFAULT_RULES, GenreRules
from linernotes.operators.joins import balanced_join
from linernotes.operators.rows import symmetric_difference, union_all
from linernotes.plans.lookups import with_country_name
from linernotes.plans.staging import band_tags
from linernotes.schemas import BAND_KEY

# Maps each compared extract column to its warehouse column.
_COMPARED_COLUMNS = {
    "genre": "genre",
    "country": "country_name",
    "status": "band_status",
}


def band_changes(
    extract: DataFrame, bands: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return ``(source_band_id, change, old_value, new_value)`` for each distinct change.

    ``change`` is ``new``, ``gone``, ``renamed``, ``genre``, ``country`` or ``status``.
    """
    incoming = extract.select(
        "source_band_id", col("name").alias("band_name"), *_COMPARED_COLUMNS
    )
    existing = with_country_name(bands, countries).select(
        *BAND_KEY, struct(*_COMPARED_COLUMNS.values()).alias("stored")
    )
    joined = balanced_join(incoming, existing, BAND_KEY, "left")
    changes = [
        symmetric_difference(["source_band_id"], "change", new=extract, gone=bands),
        _detect_renames(joined.filter(col("stored").isNull()), bands),
        _detect_attribute_changes(joined.filter(col("stored").isNotNull())),
    ]
    return union_all(changes).select(
        "source_band_id", "change", "old_value", "new_value"
    )


def tag_drift(
    bands: DataFrame, tags: DataFrame, rules: GenreRules = DEFAULT_RULES
) -> DataFrame:
    """Return the tags that would be ``added`` or ``removed`` by re-tagging genre descriptions."""
    recomputed_tags = band_tags(bands, "band_id", rules=rules)
    return symmetric_difference(
        tags.columns, "change", added=recomputed_tags, removed=tags
    )


def _detect_renames(unmatched: DataFrame, bands: DataFrame) -> DataFrame:
    new_names = unmatched.select("source_band_id", col("band_name").alias("new_value"))
    previous_names = bands.groupBy("source_band_id").agg(
        lit("renamed").alias("change"),
        max_by("band_name", "band_id").alias("old_value"),
    )
    return balanced_join(
        new_names.dropna().distinct(), previous_names, ["source_band_id"]
    )


def _detect_attribute_changes(matched: DataFrame) -> DataFrame:
    comparisons = (
        struct(
            lit(extract_col).alias("change"),
            col("stored")[warehouse_col].alias("old_value"),
            col(extract_col).alias("new_value"),
        )
        for extract_col, warehouse_col in _COMPARED_COLUMNS.items()
    )
    return (
        matched.select("source_band_id", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .distinct()
    )
