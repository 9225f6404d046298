"""Tests that crawl rounds process only new responses and match a full recomputation."""

import random
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from linernotes import schemas, site
from linernotes.operators.rows import empty_table
from linernotes.plans import cycle, extract
from linernotes.plans.intake import Arrivals, ResponseBatch
from linernotes.queries import extraction
from linernotes.sources.csv import extract_store
from linernotes.sources.store import Draft
from linernotes.sources.tables import EXTRACT_NAMES, read_table
from tests.support import pages
from tests.support.catalogue import write_file
from tests.support.frames import (
    assert_rows,
    collect_column,
    get_formatted_plan,
    settings,
)
from tests.support.replay import Replay, classify_url

# A synthetic crawl of two bands that share release 11.
LISTING = pages.response(pages.listing_url("A"), pages.listing(pages.entry(1, "One")))
FIRST_RESPONSES = [
    LISTING,
    pages.response(
        pages.discography_url(1),
        pages.discography(*map(pages.release_row, [10, 11, "x"])),
    ),
    pages.response(
        pages.discography_url(2), pages.discography(*map(pages.release_row, [11, 20]))
    ),
    pages.response(pages.album_url(10), pages.album_page(pages.track_row(1))),
    pages.response(pages.album_url(11), "Back soon"),
    pages.response(
        pages.album_url(20), pages.album_page(pages.track_row(1), pages.track_row(2))
    ),
]
SECOND_BAND = pages.response(
    pages.listing_url("T"), pages.listing(pages.entry(2, "Two")), seconds=100
)


@pytest.fixture
def advance(spark, tmp_path):
    """Return a function that runs one crawl round against an initially empty extract store."""
    store = extract_store(spark, str(tmp_path / "extracts"))
    log_dirs = []
    seeds = {
        name: empty_table(spark, store.schemas[name]) for name in EXTRACT_NAMES.values()
    }

    def run_round(responses, seeds=seeds):
        log_dirs.append(tmp_path / f"log-{len(log_dirs)}")
        write_file(log_dirs[-1] / "responses.parquet", "responses", responses)
        return cycle.advance_crawl(
            read_table(spark, str(log_dirs[-1]), "responses"), store, seeds
        )

    return run_round


def assert_matches_replay(extracts, replay):
    for name in EXTRACT_NAMES.values():
        assert_rows(extracts.read(name), getattr(replay, name))
    assert_rows(extracts.read("work_list"), replay.work_list())


def read_last_round(extracts, *metric_cols):
    round_number = cycle.CrawlState.of(extracts).rounds
    return (
        extracts.read("rounds")
        .filter(f"round_number = {round_number}")
        .select("kind", *metric_cols)
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_rounds_by_cutoff_match_replay_and_are_idempotent(spark, sample, tmp_path):
    replay = Replay.of(sample)
    responses = sample.rows("responses")
    expected = []
    for round_number, day in enumerate([8, 14, 31], 1):
        cut_off = datetime(2024, 3, day, tzinfo=responses[0][4].tzinfo and timezone.utc)
        seen = [row for row in responses if row[4] < cut_off]
        expected += [(round_number, *row) for row in replay.advance(seen)]

    def run_extract(**options):
        return extraction.incremental_extract(
            spark, sample.folder, str(tmp_path), **options
        )

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(run_extract(cut_offs="2024-03-08", rest=False), expected[:3])
    assert_rows(run_extract(), expected)
    assert_matches_replay(extract_store(spark, str(tmp_path)).current(), replay)
    mtimes = get_file_mtimes(tmp_path)
    assert_rows(run_extract(), expected)
    assert_rows(
        extraction.crawl_round(spark, sample.folder, str(tmp_path)), replay.work_list()
    )
    assert get_file_mtimes(tmp_path) == mtimes


def test_out_of_order_responses_match_replay(
    spark, awkward_catalogue, advance, no_broadcast
):
    replay = Replay.of(awkward_catalogue)
    responses = awkward_catalogue.rows("responses")
    random.Random(7).shuffle(responses)
    data_dir = awkward_catalogue.folder
    seeds = {
        name: read_table(spark, data_dir, table)
        for table, name in EXTRACT_NAMES.items()
    }
    for count in (20, 40, len(responses)):
        extracts = advance(responses[:count], seeds)
        metrics_df = read_last_round(
            extracts, "new_attempts", "changed_pages", "saved_rows"
        )
        assert_rows(metrics_df, replay.advance(responses[:count]))
        assert_matches_replay(extracts, replay)


def test_incremental_round_parses_and_writes_only_new_pages(spark, advance):
    def make_band_responses(band_id, seconds):
        listing = pages.listing(pages.entry(band_id, f"Band {band_id}"))
        bodies = {
            pages.listing_url("B", 500 * band_id): listing,
            pages.discography_url(band_id): pages.discography(
                pages.release_row(band_id)
            ),
            pages.album_url(band_id): pages.album_page(pages.track_row(1)),
        }
        return [
            pages.response(url, body, seconds=seconds) for url, body in bodies.items()
        ]

    old, new = [
        row for n in range(198) for row in make_band_responses(n, 0)
    ], make_band_responses(198, 9)
    new += make_band_responses(199, 9)
    first = advance(old)
    # Reparsing an old body would add a spurious band, and reading the corrupted tracks would fail.
    altered = [
        (*row[:3], pages.listing(pages.entry(999, "Wrong")), row[4]) for row in old
    ]
    mtimes = {
        name: get_file_mtimes(first.paths(name)[0]) for name in ("bands", "albums")
    }
    for file in (
        file for path in first.paths("tracks") for file in Path(path).glob("*.csv")
    ):
        file.write_text("no longer what its checksum says")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "320"}):
        second = advance(altered + new)
    metrics_df = read_last_round(
        second, "changed_pages", "parsed_pages", "added_rows", "saved_rows"
    )
    assert_rows(metrics_df, [(classify_url(row[0]), 2, 2, 2, 200) for row in new[:3]])
    for name in ("bands", "albums", "tracks"):
        assert second.paths(name)[:-1] == first.paths(name)
        assert collect_column(second.pieces(name)[-1], "source_band_id") == [198, 199]
    assert mtimes == {name: get_file_mtimes(second.paths(name)[0]) for name in mtimes}


def test_change_detection_compares_only_changed_minute_buckets(spark, tmp_path):
    def make_response(album_id, minute, attempt=1):
        return pages.response(
            pages.album_url(album_id), "page", attempt, seconds=60 * minute
        )

    def ingest(rows):
        log_df = spark.createDataFrame(rows, schemas.RESPONSES).coalesce(2)
        with extract_store(spark, str(tmp_path)).publish() as draft:
            arrivals = Arrivals.since(draft, log_df)
            return arrivals, ResponseBatch(
                log_df, arrivals, draft, draft.version, afresh=draft.version == 1
            )

    old = [make_response(album_id, minute=album_id // 2) for album_id in range(200)]
    ingest([*old, *[make_response(800, minute=7)] * 2])
    # In an already processed minute, two duplicate rows arrive late while two others expire.
    log = [
        *old,
        *[make_response(900, minute=7)] * 2,
        make_response(3, minute=500, attempt=2),
    ]
    arrivals, batch = ingest(log)
    assert (arrivals.count, arrivals.compared) == (2, 4)
    expected = [(pages.album_url(3), 2, 1), (pages.album_url(900), 1, 1)]
    assert_rows(batch.touched.select("url", "attempts", "new_attempts"), expected)
    urls_df = spark.createDataFrame(
        [(pages.album_url(n),) for n in (4, 4, 999)], "url string"
    )
    assert_rows(
        batch.pages(urls_df).select("url", "due"), [(pages.album_url(4), False)]
    )
    assert ingest(log[::-1])[0].compared == 0


def test_parse_parallelism_scales_with_page_count(spark, tmp_path):
    # Synthetic listings in a single file, with many duplicates of the first one.
    log = [
        pages.response(pages.listing_url("A", 500 * n), str(n)) for n in range(12_000)
    ]
    write_file(tmp_path / "responses.parquet", "responses", log + log[:1] * 3000)
    responses_df = read_table(spark, str(tmp_path), "responses")
    with extract_store(spark, str(tmp_path / "extracts")).publish() as draft:
        batch = ResponseBatch(
            responses_df, Arrivals.since(draft, responses_df), draft, 1, afresh=True
        )
        for threshold in ("10m", "-1"):
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
                columns = {"text": col("body"), "task": spark_partition_id()}
                parsed_df = batch.parse(site.LISTING, batch.due, **columns)
            assert_rows(
                parsed_df.select("url", "text"), [(row[0], row[3]) for row in log]
            )
            assert max(collect_column(parsed_df.groupBy("task").count(), "count")) < 600


def test_pending_albums_use_a_single_join(spark, no_broadcast):
    def make_album(album_id):
        return (
            1,
            "One",
            album_id,
            "Album",
            pages.album_url(album_id) if album_id else None,
        )

    def make_df(*album_ids):
        schema = "source_band_id long, band_name string, source_album_id long, album_name string"
        return spark.createDataFrame(
            map(make_album, album_ids), f"{schema}, album_url string"
        ).coalesce(1)

    progress = extract.TrackProgress(tracks=make_df(1, 1, 4), failures=make_df(3, 4, 5))
    pending_df = extract.get_pending_albums(
        make_df(0, 1, 2).union(make_df(2, 3)), progress
    )
    assert get_formatted_plan(pending_df).count("Join type") == 1
    expected_flags = {
        0: (True, False),
        2: (True, False),
        3: (True, True),
        5: (False, True),
    }
    assert_rows(
        pending_df, [(*make_album(n), *flags) for n, flags in expected_flags.items()]
    )


def test_old_page_is_reparsed_only_when_a_new_row_depends_on_it(advance):
    edited = pages.listing(pages.entry(1, "One", genre="Doom"))
    renamed = pages.listing(pages.entry(1, "Uno"))
    batches = [
        (FIRST_RESPONSES, [1, 1, 2]),
        ([SECOND_BAND, pages.response(LISTING[0], edited, 2, seconds=100)], [2, 1, 2]),
        ([pages.response(LISTING[0], renamed, 3, seconds=200)], [1, 1, 1]),
    ]
    replay, log = Replay([], [], [], []), []
    for responses, expected in batches:
        extracts = advance(log := log + responses)
        replay.advance(log)
        assert [
            row[1] for row in read_last_round(extracts, "parsed_pages").collect()
        ] == expected
    assert_matches_replay(extracts, replay)
    assert collect_column(extracts.read("albums_quarantine"), "reason") == ["bad_id"]
    assert collect_column(extracts.read("failed_albums"), "band_name") == [
        "One",
        "Two",
        "Uno",
    ]


def test_page_expired_from_log_is_requeued(advance):
    advance(FIRST_RESPONSES)
    extracts = advance([SECOND_BAND])
    pending_df = extracts.read("work_list").filter("kind = 'discography'")
    assert_rows(pending_df, [("discography", pages.discography_url(2), 1, False)])

    refetched = pages.response(
        FIRST_RESPONSES[2][0], FIRST_RESPONSES[2][3], 2, seconds=200
    )
    replay = Replay([], [], [], [])
    log = [*FIRST_RESPONSES, SECOND_BAND, refetched]
    replay.advance(log)
    assert_matches_replay(advance(log), replay)


def test_no_loss_or_duplicates_after_interrupted_round_and_external_write(
    spark, advance, monkeypatch
):
    replay = Replay([], [], [], [])
    log = [*FIRST_RESPONSES, SECOND_BAND]
    replay.advance(log)
    store = advance(FIRST_RESPONSES).store
    original_append = Draft.append

    def fail_on_rounds_append(draft, name, df):
        if name == "rounds":
            raise InterruptedError
        original_append(draft, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "append", fail_on_rounds_append)
        advance(log)
    assert store.current().version == 1

    extract.ingest_bands(spark.createDataFrame(log * 2, schemas.RESPONSES), store)
    extracts = advance(log)
    assert_matches_replay(extracts, replay)
    assert_rows(
        extracts.read("attempts").select("url", "attempt"), [row[:2] for row in log]
    )
