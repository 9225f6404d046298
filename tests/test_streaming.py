"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from linernotes import schemas
from linernotes.operators.rows import empty_table
from linernotes.queries import streams
from linernotes.sources.store import TableStore
from linernotes.streaming import catalog, crawl
from linernotes.streaming.job import read_stream
from tests.support import brute_force, pages
from tests.support.catalogue import write_file
from tests.support.frames import assert_rows, collect_column


def expected_tracks(catalogue):
    return brute_force.extract_new_tracks(
        *map(catalogue.rows, ["album_rows", "track_rows", "responses"])
    )


def expected_lags(catalogue):
    successes = {row for row in catalogue.rows("responses") if row[2] == 200}
    fetches = brute_force.sets_by_key((row[0], (row[1], row[4])) for row in successes)
    return {
        (
            url,
            attempt,
            release[-1],
            album_attempt,
            int((fetched_at - listed_at).total_seconds()),
        )
        for url, attempt, _, body, listed_at in successes
        if "/band/discography/" in url
        for release in brute_force.parse_releases(body)
        for album_attempt, fetched_at in fetches.get(release[-1], ())
        if timedelta(0) <= fetched_at - listed_at <= timedelta(hours=24)
    }


REFERENCE_IMPLEMENTATIONS = {
    "stream_track_ingest": expected_tracks,
    "stream_album_fetch_lag": expected_lags,
}


def expected_result(catalogue, name):
    if name in REFERENCE_IMPLEMENTATIONS:
        return REFERENCE_IMPLEMENTATIONS[name](catalogue)
    return catalogue.expected(name).fetchall()


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after its output was written."""
    for path in (output_dir / "_checkpoint" / "commits").glob(f"*{batch_id}*"):
        path.unlink()


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_stream_matches_brute_force(spark, sample, name):
    assert_rows(
        getattr(streams, name)(spark, sample.folder),
        REFERENCE_IMPLEMENTATIONS[name](sample),
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_track_ingest", "responses"),
        ("stream_band_upsert", "responses"),
        ("stream_retry_queue", "responses"),
        ("stream_crawl_health", "responses"),
        ("stream_album_fetch_lag", "responses"),
        ("stream_genre_counts", "band_rows"),
    ],
)
def test_stream_handles_out_of_order_input_restarts_and_replay(
    spark, awkward_catalogue, tmp_path, name, source
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for table in ("album_rows", "track_rows"):
        write_file(data_dir / f"{table}.parquet", table, awkward_catalogue.rows(table))
    rows = awkward_catalogue.rows(source)
    random.Random(4).shuffle(rows)
    for batch in range(3):
        write_file(
            data_dir / f"{source}.parquet" / f"{batch}.parquet", source, rows[batch::3]
        )
        result = getattr(streams, name)(spark, str(data_dir), str(output_dir))
        if batch == 1:
            delete_checkpoint_commit(output_dir, batch)

    expected = expected_result(awkward_catalogue, name)
    assert expected
    assert_rows(result, expected)


def test_failed_album_is_cleared_after_successful_retry(spark, tmp_path):
    url = pages.album_url(10)
    landing = tmp_path / "landing"
    write_file(
        landing / "0.parquet", "responses", [pages.response(url, "error", 1, 520)]
    )
    job = catalog.build_track_ingest_job(
        read_stream(spark, str(landing), schemas.RESPONSES),
        spark.createDataFrame(
            [(1, "B", 10, "A", None, None, None, url)], schemas.ALBUM_ROWS
        ),
        empty_table(spark, schemas.TRACK_ROWS),
        str(tmp_path / "output"),
    )
    assert job.run().isEmpty()
    assert_rows(catalog.failed_albums(job), [(1, "B", 10, "A", url)])

    success = pages.response(url, pages.album_page(pages.track_row(1)), attempt=2)
    write_file(landing / "1.parquet", "responses", [success])
    assert collect_column(job.run(), "track_name") == ["Song"]
    assert catalog.failed_albums(job).isEmpty()


@pytest.mark.parametrize("files_per_batch", ["1", "3"])
def test_rejected_listing_entries_are_quarantined_once(
    spark, tmp_path, files_per_batch
):
    body = pages.listing(*[pages.entry("x", "Bad id")] * 2)
    landing = tmp_path / "landing"
    for file_index, attempt in enumerate([1, 1, 2]):
        page = pages.response(pages.listing_url("A"), body, attempt)
        write_file(landing / f"{file_index}.parquet", "responses", [page, page])
    read_options = {"maxFilesPerTrigger": files_per_batch}
    responses = read_stream(spark, str(landing), schemas.RESPONSES, read_options)
    job = catalog.band_upsert(responses, str(tmp_path / "output"))
    assert job.run().isEmpty()
    quarantine = job.store.current().read("quarantine")
    assert_rows(
        quarantine.select("attempt", "reason"), [(1, "bad_id"), (2, "bad_id")] * 2
    )


def test_resume_fails_when_checkpoint_is_missing(spark, sample, tmp_path):
    with TableStore(spark, str(tmp_path), {}).publish() as draft:
        draft.last_batch = 5
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        streams.stream_retry_queue(spark, sample.folder, str(tmp_path))


def test_compaction_preserves_result(spark, awkward_catalogue, tmp_path):
    landing = f"{awkward_catalogue.folder}/responses.parquet"
    responses = read_stream(
        spark, landing, schemas.RESPONSES, {"maxFilesPerTrigger": "1"}
    )
    job = replace(crawl.retry_queue(responses, str(tmp_path)), compact_after=1)
    assert_rows(job.run(), awkward_catalogue.expected("stream_retry_queue").fetchall())
    assert job.store.current().last_batch == 2
    assert len(job.store.current().paths("requests")) == 1


@pytest.mark.parametrize(
    ("name", "build"),
    [
        ("stream_retry_queue", crawl.retry_queue),
        ("stream_band_upsert", catalog.band_upsert),
        ("stream_album_fetch_lag", crawl.album_fetch_lag),
    ],
)
def test_partial_compaction_limits_folder_count(
    spark, awkward_catalogue, tmp_path, name, build
):
    landing = tmp_path / "landing"
    rows = awkward_catalogue.rows("responses")
    for batch in range(5):
        write_file(landing / f"{batch}.parquet", "responses", rows[batch::5])
    responses = read_stream(
        spark, str(landing), schemas.RESPONSES, {"maxFilesPerTrigger": "1"}
    )
    job = replace(build(responses, str(tmp_path / "output")), compact_after=2)
    assert_rows(job.run(), expected_result(awkward_catalogue, name))
    assert all(len(folders) <= 2 for folders in job.store.current().folders.values())
