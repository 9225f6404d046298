"""Tests for warehouse staging of five fictional bands from CSV, and for batched track loads."""

import csv

import pytest

from linernotes import schemas
from linernotes.plans import staging
from linernotes.sources.tables import read_table_in_batches
from tests.support.frames import assert_rows, collect_column

BANDS = [
    (
        101,
        "Ashen Vale",
        "Folk, Black Metal (early); Doom (later)",
        "Norway",
        "Active",
        "u101",
    ),
    (
        102,
        "Iron Moth",
        "Doom Metal (early, later), Ambient (mid)",
        "Sweden",
        "Split-up",
        "u102",
    ),
    (103, "Iron Moth", "Death Metal", "Norway", "Active", "u103"),
    (104, "N/A", "Metal", "Brazil", "On hold", "u104"),
    (105, 'Salt, "Rust"', "déath metal", "Sweden", "Active", "u105"),
]
ALBUMS = [
    (101, "Ashen Vale", 900, "Ash", "Demo", "1994", None, "a900"),
    (101, "Ashen Vale", 901, "Two Roads", "Split", "199?", None, "a901"),
    (102, "Iron Moth", 901, "Two Roads", "Split", "199?", None, "a901"),
    (999, "Nobody", 902, "Lost", "EP", None, None, "a902"),
]
TRACKS = [
    (101, "Ashen Vale", 900, "Ash", "a900", "Thaw", n, "04:31") for n in (1, 1, None)
]
NEXT_BANDS = [
    (*BANDS[0][:4], None, "u101"),
    (102, "Iron Moth", "Drone", None, "Active", "moved"),
    (103, "Iron Moth II", *BANDS[2][2:]),
    BANDS[4],
    (106, "Kivi", "Death Metal", "Finland", "Active", "u106"),
    (107, "Torn", "Doom", "Norway", "Active", "u107"),
    (107, "Torn", "Folk", "Norway", "Active", "u107"),
    (108, "", "Doom", "Norway", "Active", "u108"),
]


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("five-bands")
    extracts = {"bands": BANDS + BANDS[:1], "albums": ALBUMS, "tracks": TRACKS}
    for name, rows in extracts.items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([schemas.EXTRACT_TABLES[name].names, *rows])
    paths = ([str(folder / f"{name}.csv")] for name in extracts)
    return staging.stage_catalog(
        *paths, staging.staging_store(spark, str(folder / "staging"))
    )


def test_staging_tables(spark, staged):
    row_counts = dict(
        zip(schemas.STAGING_TABLES, [5, 4, 2, 3, 8, 6, 6, 12], strict=True)
    )
    assert_rows(
        staging.staging_summary(staged), [(*entry, 0) for entry in row_counts.items()]
    )
    assert_rows(staged.read("stg_countries"), enumerate(["Brazil", "Norway", "Sweden"]))
    assert collect_column(staged.read("tracks_quarantine"), "reason") == [
        "no_track_number"
    ]
    combinations = staged.read("stg_genre_combos").drop("stg_genre_combination_id")
    assert_rows(combinations, [(1, 3), (1, 5), (3, 5), (0, 3), (0, 3), (3, 3)])
    query = (
        "SELECT stg_genre_id, genre_name FROM band_genres_vw WHERE phase_name = 'early'"
    )
    assert_rows(spark.sql(query), [(1, "black"), (3, "doom")])


def test_batched_track_reload_assigns_contiguous_ids(
    spark, awkward_catalogue, tmp_path
):
    batches = read_table_in_batches(
        spark, awkward_catalogue.folder, "track_rows", files_per_piece=2
    )
    for _ in range(2):
        with staging.staging_store(spark, str(tmp_path)).publish() as draft:
            staging.load_tracks(map(staging.screen_tracks, batches), draft)
    expected = awkward_catalogue.expected("staged_track_rows").fetchall()
    assert len(draft.paths("stg_tracks")) == 2
    assert collect_column(draft.read("stg_tracks"), "stg_track_id") == list(
        range(len(expected))
    )
    assert_rows(draft.read("stg_tracks").drop("stg_track_id"), expected)
    rejected_count = len(awkward_catalogue.rows("track_rows")) - len(expected)
    assert draft.read("tracks_quarantine").count() == rejected_count
