"""Merge the duplicate warehouse rows created by band renames into one row per band.

Loads key bands by source id and name, so a renamed band gets a second row and is double-counted in
reports. A merge keeps the latest row as the survivor. ``former_bands`` maps every row removed by
any merge to its current survivor, for consumers that still reference an old id or name.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
)

from linernotes import schemas
from linernotes.operators.joins import balanced_join
from linernotes.plans import releases
from linernotes.schemas import BAND_KEY
from linernotes.session import run_concurrently
from linernotes.sources.scratch import materialize, scratch_scope
from linernotes.sources.store import Snapshot, TableStore


def merge_renamed_bands(
    store: TableStore, seeds: Mapping[str, DataFrame | None]
) -> Snapshot:
    """Atomically publish the merged bands, tags and albums and the ``former_bands`` mapping.

    ``seeds`` provides initial data for tables not yet in the store. The merge is idempotent.
    """
    with scratch_scope(), store.publish() as draft:
        bands, tags, albums, former_bands = (
            draft.read(name, seeds.get(name))
            for name in ("bands", "band_genres", "albums", "former_bands")
        )
        survivor_ids = materialize(
            bands.groupBy("source_band_id").agg(F.max("band_id").alias("survivor_id"))
        )
        mapped_bands = materialize(
            balanced_join(bands, survivor_ids, ["source_band_id"])
        )
        is_survivor = col("band_id") == col("survivor_id")
        remapped_former = balanced_join(
            former_bands.drop("survivor_id"), survivor_ids, ["source_band_id"], "left"
        )

        def merge_albums() -> None:
            deduplicated = releases.deduplicate_albums(
                get_survivor_albums(mapped_bands.filter(is_survivor), albums)
            )
            unmatched_albums = balanced_join(
                albums, survivor_ids, ["source_band_id"], "left_anti"
            )
            releases.highest_album_id(draft, albums)
            draft.replace("albums", deduplicated.accepted.unionByName(unmatched_albums))
            draft.append("albums_quarantine", deduplicated.rejected)

        run_concurrently(
            store.spark,
            merge_albums,
            lambda: draft.replace("band_genres", reassign_tags(tags, mapped_bands)),
            lambda: draft.replace_all(
                bands=mapped_bands.filter(is_survivor),
                former_bands=remapped_former.unionByName(
                    mapped_bands.filter(~is_survivor).select(*remapped_former.columns)
                ),
            ),
        )
    return draft


def reassign_tags(tags: DataFrame, mapped_bands: DataFrame) -> DataFrame:
    """Remap tags to surviving bands and deduplicate them. Tags of unknown bands are unchanged."""
    id_mapping = mapped_bands.select("band_id", "survivor_id")
    joined = materialize(balanced_join(tags, id_mapping, ["band_id"], "left"))
    remapped = (
        joined.withColumn("band_id", col("survivor_id"))
        .dropna(subset="band_id")
        .distinct()
    )
    return remapped.union(joined.filter(isnull("survivor_id"))).select(
        *schemas.BAND_GENRES.names
    )


def get_survivor_albums(survivors: DataFrame, albums: DataFrame) -> DataFrame:
    """Return the albums matching a survivor's source id, with the survivor's ``band_name``."""
    joined = balanced_join(
        albums.drop("band_name"), survivors.select(*BAND_KEY), ["source_band_id"]
    )
    return materialize(joined.select(*albums.columns))


def summarize_merged_bands(warehouse: Snapshot) -> DataFrame:
    """Return every band with its ``former_names`` (oldest first), tag count and album count."""
    sorted_names = sort_array(collect_list(struct("band_id", "band_name")))["band_name"]
    former_names = (
        warehouse.read("former_bands")
        .groupBy("survivor_id")
        .agg(sorted_names.alias("names"))
    )
    tag_counts = (
        warehouse.read("band_genres")
        .groupBy("band_id")
        .agg(count("*").alias("tag_count"))
    )
    album_counts = (
        warehouse.read("albums").groupBy(*BAND_KEY).agg(count("*").alias("album_count"))
    )
    return (
        warehouse.read("bands")
        .join(
            former_names.withColumnRenamed("survivor_id", "band_id"), "band_id", "left"
        )
        .join(tag_counts, "band_id", "left")
        .join(album_counts, BAND_KEY, "left")
        .withColumn("former_names", coalesce("names", array()))
        .select("band_id", *BAND_KEY, "former_names", "tag_count", "album_count")
        .fillna(0, ["tag_count", "album_count"])
    )
