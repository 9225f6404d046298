"""Version history (SCD Type 2) of warehouse bands, preserving the values that loads overwrite.

The history is append-only. Each version records the load that created it and is valid until the
band's next version. Load 0 is the state of the warehouse before the first recorded load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead, lit

from linernotes import schemas
from linernotes.plans.lookups import with_country_name
from linernotes.sources.store import Draft, Snapshot

_STATE_COLUMNS = schemas.BAND_VERSIONS.names[:-1]


def recorded_loads(warehouse: Snapshot) -> list[str | None]:
    """Return the label of each load in the history, starting from load 1."""
    # A history written without labels has one load per store version.
    unlabelled_count = (
        warehouse.store.current().version if warehouse.paths("band_versions") else 0
    )
    return warehouse.notes.get("loads", [None] * unlabelled_count)


def record_load(
    draft: Draft,
    old_bands: DataFrame,
    old_countries: DataFrame,
    label: str | None = None,
) -> None:
    """Append the new band versions and quarantined bands in ``draft`` to the history tables."""
    draft.notes["loads"] = [*recorded_loads(draft), label]
    load_number = len(recorded_loads(draft))
    before = with_country_name(old_bands, old_countries).select(*_STATE_COLUMNS)
    after = with_country_name(draft.read("bands"), draft.read("countries")).select(
        *_STATE_COLUMNS
    )
    new_versions = after.subtract(before).withColumn("from_load", lit(load_number))
    if load_number == 1:
        new_versions = new_versions.union(before.withColumn("from_load", lit(0)))
    quarantined = draft.read("bands_quarantine").withColumn("load", lit(load_number))
    draft.append_all(band_versions=new_versions, quarantine_history=quarantined)


def band_versions(warehouse: Snapshot) -> DataFrame:
    """Return each version with ``to_load``, the load that superseded it (null if current)."""
    band_window = Window.partitionBy("band_id").orderBy("from_load")
    return warehouse.read("band_versions").withColumn(
        "to_load", lead("from_load").over(band_window)
    )
