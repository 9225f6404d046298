"""Tests for band version history across warehouse loads."""

from collections import Counter

from linernotes import schemas
from linernotes.plans import history
from linernotes.queries import loading
from tests.support import pages
from tests.support.catalogue import write_tables
from tests.support.frames import assert_rows


def replayed_versions(catalogue):
    """Build the expected band history by replaying each load in plain Python."""
    existing_bands = catalogue.query(
        "SELECT source_band_id, band_name, genre, country_name, band_status, band_url"
        " FROM wh_bands LEFT JOIN wh_countries USING (country_id)"
    )
    versions = {row[:2]: [(row[2:], 0)] for row in existing_bands}
    extracts = [
        catalogue.rows("band_rows"),
        catalogue.expected("ingest_bands").fetchall(),
    ]
    for load, rows in enumerate(extracts, 1):
        rows = {tuple(None if value == "" else value for value in row) for row in rows}
        id_counts = Counter(row[0] for row in rows)
        for row in rows:
            if id_counts[row[0]] == 1 and row[1]:
                band_versions = versions.setdefault(row[:2], [])
                if not band_versions or (row[3] and row[2:] != band_versions[-1][0]):
                    band_versions.append((row[2:], load))
    return [
        (*band_key, *values, load, next_load)
        for band_key, band_versions in versions.items()
        for (values, load), (_, next_load) in zip(
            band_versions, [*band_versions[1:], (None, None)]
        )
    ]


def test_history_matches_replayed_loads(spark, catalogue):
    versions = loading.band_history(spark, catalogue.folder)
    assert_rows(versions.drop("band_id"), replayed_versions(catalogue))
    ids = {
        tuple(row) for row in versions.select("band_id", *schemas.BAND_KEY).collect()
    }
    assert len(ids) == len({row[0] for row in ids}) == len({row[1:] for row in ids})
    assert ids >= set(
        catalogue.query("SELECT band_id, source_band_id, band_name FROM wh_bands")
    )


def test_history_is_initialized_for_warehouse_without_history(spark, tmp_path):
    bands = [(1, "One", "Doom", "Norway", "Active", pages.band_url(1))]
    response = pages.response(
        pages.listing_url("O"), pages.listing(pages.entry(1, "One"))
    )
    data_dir = write_tables(
        tmp_path / "data", {"band_rows": bands, "responses": [response]}
    ).folder
    output_dir = str(tmp_path / "output")
    for job in (loading.warehouse_incremental_load, loading.merge_renamed_bands):
        job(spark, data_dir, output_dir)
    versions = loading.band_history(spark, data_dir, output_dir).select(
        "genre", "from_load", "to_load"
    )
    assert_rows(versions, [("Doom", 0, 2), ("Death Metal", 2, None)])
