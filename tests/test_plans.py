"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from linernotes.cli import get_query_functions
from linernotes.plans import extract, tracks
from linernotes.sources.tables import read_table, read_tables
from tests.support.ahead import run_ahead
from tests.support.catalogue import write_tables
from tests.support.frames import get_formatted_plan, settings

QUERIES = get_query_functions()
FORBIDDEN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "BatchEvalPython",
]
EMPTY_INPUT_ROW_COUNTS = {
    "database_round_trip": 8,
    "extract_profile": 22,
    "incremental_extract": 9,
    "ingest_progress": 1,
    "refresh_reports": 6,
    "stage_catalog": 8,
}


@contextmanager
def checked_plans():
    """Yield a check for forbidden plan operators, and run it on every DataFrame written."""
    original_init = DataFrameWriter.__init__

    def check_plan(df):
        check_plan.plans.append(plan := get_formatted_plan(df))
        assert not [node for node in FORBIDDEN_OPERATORS if node in plan]
        return df

    check_plan.plans = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, check_plan(df)),
        )
        yield check_plan


@pytest.fixture(scope="class")
def rows_from_nothing(request, shuffling_spark, tmp_path_factory):
    """Run each job on empty tables, checking the plans of its result and of every write."""
    empty_catalogue = write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)

    def run_query(name):
        return check_plan(
            QUERIES[name](shuffling_spark, empty_catalogue.folder)
        ).collect()

    with checked_plans() as check_plan, run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(QUERIES))
class TestEveryJob:
    def test_empty_input_and_no_forced_broadcast(
        self, request, rows_from_nothing, name
    ):
        assert len(
            rows_from_nothing[request.node].result()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", ["plan_retries", "plan_discography_requests"])
def test_planning_does_not_read_page_bodies(spark, sample, name):
    assert "body:string" not in get_formatted_plan(QUERIES[name](spark, sample.folder))


@pytest.mark.parametrize("name", ["choose_responses", "longest_tracks_per_band"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample, name):
    assert ", Partial\n" in get_formatted_plan(QUERIES[name](spark, sample.folder))


@pytest.mark.parametrize(
    ("name", "costly_step"),
    [
        ("listing_entries", '{"page":'),
        ("band_genres_normalize", "bossa nova"),
        ("genre_tag_drift", "bossa nova"),
    ],
)
def test_optimizer_does_not_duplicate_expensive_expressions(
    spark, sample, name, costly_step
):
    assert (
        get_formatted_plan(QUERIES[name](spark, sample.folder)).count(costly_step) == 1
    )


def test_clustered_tracks_support_data_skipping(spark, sample, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tracks.write_clustered_tracks(
            read_table(spark, sample.folder, "track_rows"), str(tmp_path)
        )
    files = sorted(tmp_path.glob("tracks/*/*.parquet"))
    keys = [
        (row["source_band_id"], row["source_album_id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) == 8
    assert keys == sorted(keys)

    band, album = keys[-1]
    matches = tracks.find_tracks(spark, str(tmp_path), band, album)
    assert (
        f"EqualTo(source_band_id,{band}), EqualTo(source_album_id,{album})"
        in get_formatted_plan(matches)
    )
    assert matches.count() == keys.count((band, album))


def test_album_pages_are_filtered_and_deduplicated_before_parsing(
    shuffling_spark, sample
):
    albums, responses = read_tables(
        shuffling_spark, sample.folder, "album_rows", "responses"
    )
    plan = get_formatted_plan(extract.album_pages(albums, responses)).partition(
        "\n(1) "
    )[2]
    assert (
        plan.index("LeftSemi") < plan.index("row_number") < plan.index("table_lyrics")
    )


@pytest.mark.parametrize("name", ["track_facts", "pending_albums"])
def test_skewed_input_is_salted_and_not_broadcast(
    shuffling_spark, awkward_catalogue, name
):
    with checked_plans() as check_plan:
        check_plan(QUERIES[name](shuffling_spark, awkward_catalogue.folder))
    assert any("_salt" in plan for plan in check_plan.plans)


def test_micro_batch_prunes_and_prefilters_albums_before_shuffle(spark, sample):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_formatted_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        QUERIES["stream_track_ingest"](session, sample.folder)
    [join_plan] = [
        plan for plan in plans if re.search(r"PartitionFilters: \[key_partition", plan)
    ]
    shuffle_match = re.search(r"\) Exchange\nInput \[\d+\]: .*band_name", join_plan)
    assert join_plan.index(") BroadcastHashJoin") < shuffle_match.start()
