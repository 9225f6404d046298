"""Tests for the extraction jobs against a standard library parser and across restarts."""

from collections import Counter
from itertools import product

import pytest

from linernotes import schemas
from linernotes.plans import extract
from linernotes.queries import extraction, streams
from linernotes.sources.csv import extract_store
from linernotes.sources.store import Draft
from linernotes.sources.tables import read_table
from tests.support import brute_force, pages
from tests.support.catalogue import write_file, write_tables
from tests.support.frames import assert_rows, collect_column
from tests.support.replay import empty_strings_to_null

# A synthetic crawl with malformed input at every stage.
CRAWL = [
    pages.response(
        pages.listing_url("A"), pages.listing(pages.entry(1, "One"), ["no link"])
    ),
    pages.response(pages.listing_url("B"), "Back soon"),
    pages.response(
        pages.discography_url(1),
        pages.discography(
            pages.release_row(10), pages.release_row("x"), pages.release_row(11)
        ),
    ),
    pages.response(
        pages.album_url(10),
        pages.album_page(pages.track_row(1), '<tr class="odd"><td>2.</tr>'),
    ),
    pages.response(pages.album_url(11), "error", status=520),
]
LATE_SUCCESS = pages.response(
    pages.album_url(11), pages.album_page(pages.track_row(1)), attempt=2
)


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_albums_match_reference_parser(spark, catalogue):
    expected = brute_force.extract_albums(
        catalogue.rows("band_rows"), catalogue.rows("responses")
    )
    assert_rows(extraction.ingest_albums(spark, catalogue.folder), expected)


def test_tracks_match_reference_parser(spark, catalogue, tmp_path):
    albums, existing_tracks, responses = map(
        catalogue.rows, ["album_rows", "track_rows", "responses"]
    )
    expected = existing_tracks + brute_force.extract_new_tracks(
        albums, existing_tracks, responses
    )
    assert_rows(
        extraction.ingest_tracks(spark, catalogue.folder, str(tmp_path)), expected
    )
    stored_df = extract_store(spark, str(tmp_path)).current().read("tracks")
    assert_rows(stored_df, empty_strings_to_null(expected))


def test_failed_albums_match_reference_parser(spark, catalogue):
    tables = map(
        catalogue.rows, ["album_rows", "track_rows", "failed_albums", "responses"]
    )
    failures_df = extraction.ingest_failed_albums(spark, catalogue.folder)
    assert_rows(failures_df, brute_force.find_failed_albums(*tables))


def test_full_extraction_counts_rows_per_band(spark, catalogue):
    responses = catalogue.rows("responses")
    bands = empty_strings_to_null(catalogue.expected("ingest_bands").fetchall())
    albums = empty_strings_to_null(brute_force.extract_albums(bands, responses))
    tracks = brute_force.extract_new_tracks(albums, [], responses)
    failures = brute_force.find_failed_albums(albums, [], [], responses)
    counts = [
        Counter(row[0] for row in rows) for rows in (bands, albums, tracks, failures)
    ]
    expected = [(band, *(count[band] for count in counts)) for band in counts[0]]
    assert_rows(extraction.extract_catalog(spark, catalogue.folder), expected)


def test_stages_run_independently_quarantine_bad_rows_and_resume(spark, tmp_path):
    store = extract_store(spark, str(tmp_path / "new" / "folder"))
    first = extract.extract_catalog(
        landed(spark, CRAWL), store, albums=False, tracks=False
    )
    assert first.read("bands_raw").count() == 2
    assert collect_column(first.read("bands_quarantine"), "reason") == [
        "bad_cells",
        "unreadable_page",
    ]
    assert first.paths("albums") == []

    second = extract.extract_catalog(landed(spark, CRAWL), store, bands=False)
    assert second.paths("bands") == first.paths("bands")
    assert_rows(extract.rows_per_band(second), [(1, 1, 2, 1, 1)])
    assert collect_column(second.read("albums_quarantine"), "reason") == ["bad_id"]

    resumed = extract.extract_catalog(
        landed(spark, [LATE_SUCCESS]), store, bands=False, albums=False
    )
    assert collect_column(resumed.read("tracks"), "source_album_id") == [10, 11]
    assert resumed.paths("tracks")[0] == second.paths("tracks")[0]
    assert resumed.paths("failed_albums") == []
    assert collect_column(resumed.read("tracks_quarantine"), "reason") == ["short_row"]


def test_parse_report_deduplicates_pages_before_counting(spark):
    expected = {
        "listing": ["ok", "bad_cells", "unreadable_page"],
        "discography": ["ok", "ok", "bad_id"],
        "album": ["ok", "short_row"],
    }
    rows = [
        (kind, *item) for kind in expected for item in Counter(expected[kind]).items()
    ]
    assert_rows(extract.parse_report(landed(spark, CRAWL * 2)), rows)


def test_no_loss_or_duplicates_after_interrupted_track_ingest(
    spark, tmp_path, monkeypatch
):
    store = extract_store(spark, str(tmp_path))
    rows = [
        (1, "One", album, "A", "EP", None, None, pages.album_url(album))
        for album in (10, 11)
    ]
    albums_df = spark.createDataFrame(rows, schemas.ALBUM_ROWS)
    extract.ingest_tracks(albums_df, landed(spark, CRAWL), store)
    all_responses_df = landed(spark, [*CRAWL, LATE_SUCCESS])

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "replace", interrupt)
        extract.ingest_tracks(albums_df, all_responses_df, store)
    assert collect_column(store.current().read("tracks"), "source_album_id") == [10]

    for _ in range(2):
        extract.ingest_tracks(albums_df, all_responses_df, store)
        assert collect_column(store.current().read("tracks"), "source_album_id") == [
            10,
            11,
        ]


def test_second_run_resumes_from_output_instead_of_seed(spark, tmp_path):
    albums = [
        (1, "One", n, "A", "EP", None, None, pages.album_url(n)) for n in (10, 11)
    ]
    seed_tracks = [(1, "One", 9, "A", pages.album_url(9), "Old", 1, None)]
    for run, responses in enumerate([CRAWL, [LATE_SUCCESS]]):
        tables = {
            "album_rows": albums,
            "track_rows": seed_tracks,
            "responses": responses,
        }
        data = write_tables(tmp_path / f"data-{run}", tables)
        tracks_df = extraction.ingest_tracks(
            spark, data.folder, str(tmp_path / "output")
        )
    assert collect_column(tracks_df, "source_album_id") == [9, 10, 11]


def test_missing_previous_output_is_treated_as_empty(spark, tmp_path):
    write_file(tmp_path / "responses.parquet", "responses", CRAWL)
    album = (1, "One", 10, "A", "EP", None, None, pages.album_url(10))
    write_file(tmp_path / "album_rows.parquet", "album_rows", [album])
    assert collect_column(
        extraction.ingest_tracks(spark, str(tmp_path)), "track_name"
    ) == ["Song"]


def test_batch_and_stream_extract_all_tracks_from_nested_tables(spark, tmp_path):
    bodies = {depth: pages.nested_album_page(depth) for depth in (1, 4, 20)}
    bodies[99] = pages.nested_album_page(4).rpartition("</table>")[0]
    albums = [(1, "One", n, "A", "EP", None, None, pages.album_url(n)) for n in bodies]
    responses = [pages.response(pages.album_url(n), body) for n, body in bodies.items()]
    data = write_tables(tmp_path, {"album_rows": albums, "responses": responses})
    expected = brute_force.extract_new_tracks(albums, [], responses)
    assert [row[5] for row in expected] == ["Before", "Around", "Within", "After"] * 3
    assert_rows(extraction.ingest_tracks(spark, data.folder), expected)
    assert_rows(streams.stream_track_ingest(spark, data.folder), expected)


def test_reruns_leave_failed_albums_unchanged(spark, tmp_path):
    url = pages.album_url(11)
    output_dir = str(tmp_path / "output")
    failures = [
        (1, "", 11, None, url),
        (1, None, 11, None, url),
        (2, "a\r\nb", 11, "", url),
    ]
    albums = [(*failure[:4], "EP", None, None, url) for failure in failures]
    data = write_tables(tmp_path / "data", {"album_rows": albums, "responses": CRAWL})
    for _ in range(2):
        assert_rows(
            extraction.ingest_failed_albums(spark, data.folder, output_dir), failures
        )
        extraction.ingest_tracks(spark, data.folder, output_dir)
        assert_rows(
            extract_store(spark, output_dir).current().read("failed_albums"), failures
        )


def test_crawl_round_persists_all_extracts_and_lists_pending_urls(
    spark, catalogue, tmp_path
):
    names = ["band_rows", "album_rows", "track_rows", "failed_albums"]
    bands, albums, tracks, failures = (
        empty_strings_to_null(catalogue.rows(name)) for name in names
    )
    responses = catalogue.rows("responses")
    bands = {
        *bands,
        *empty_strings_to_null(catalogue.expected("ingest_bands").fetchall()),
    }
    albums = {
        *albums,
        *empty_strings_to_null(brute_force.extract_albums(bands, responses)),
    }
    failures = brute_force.find_failed_albums(albums, tracks, failures, responses)
    tracks += brute_force.extract_new_tracks(albums, tracks, responses)
    listings = (
        catalogue.expected("plan_listing_requests").filter("NOT landed").select("url")
    )
    fetched_urls = brute_force.latest_bodies(responses).keys()
    pending = {
        "listing": {url for (url,) in listings.fetchall()},
        "discography": {pages.discography_url(band[0]) for band in bands}
        - fetched_urls,
        "album": {album[7] for album in albums}
        - {track[4] for track in tracks}
        - {None},
    }
    attempts = brute_force.sets_by_key(response[:2] for response in responses)
    failed_urls = {failure[4] for failure in failures}
    expected = [
        (k, u, len(attempts.get(u, ())), u in failed_urls)
        for k in pending
        for u in pending[k]
    ]

    for _ in range(2):
        assert_rows(
            extraction.crawl_round(spark, catalogue.folder, str(tmp_path)), expected
        )
        for name, rows in zip(names, [bands, albums, tracks, failures]):
            assert_rows(read_table(spark, str(tmp_path), name), rows)


def nested_discographies():
    """Build discography pages with a table nested in each cell, with and without an inner release."""
    link = f'<a href="{pages.album_url(2)}">Outer</a>'
    bodies = []
    for depth, index in product((1, 2, 9), range(5)):
        release = f"<TABLE>{pages.release_row(3, 'Inner')}</TABLE>"
        for table in (
            pages.nest_in_tables("note", depth),
            "<table></table>" * depth,
            release * depth,
        ):
            cells = [link, "EP", "2001", " 1 (50%) ", "more"]
            cells[index] = (
                f"{table}{cells[index]}" if depth == 2 else f"{cells[index]}{table}"
            )
            for end_tag in ("</td>", ""):
                row = (
                    "<tr>"
                    + "".join(f"<td>{content}{end_tag}" for content in cells)
                    + "</tr>"
                )
                bodies.append(
                    pages.discography(pages.release_row(1), row, pages.release_row(4))
                )
    header_row = pages.release_row(5).replace(
        "<td>", f"<th>{pages.nest_in_tables('x', 1)}</th><td>", 1
    )
    variants = [pages.nest_in_tables(bodies[10], 1), f"</table>{bodies[10]}{bodies[4]}"]
    return [
        *bodies,
        *variants,
        pages.discography(header_row),
        bodies[10].removesuffix("</table>"),
    ]


def test_extracts_all_albums_with_nested_table_in_any_cell(spark, tmp_path):
    bodies = nested_discographies()
    bands = [
        (n, "Band", None, None, None, pages.band_url(n)) for n in range(len(bodies))
    ]
    responses = [
        pages.response(pages.discography_url(n), body) for n, body in enumerate(bodies)
    ]
    data = write_tables(tmp_path, {"band_rows": bands, "responses": responses})
    expected = brute_force.extract_albums(bands, responses)
    assert {row[0] for row in expected if "2001" in row[5]} >= set(
        range(len(bodies) - 4)
    )
    assert_rows(extraction.ingest_albums(spark, data.folder), expected)


def test_reports_releases_cut_off_by_nested_row_without_link(spark):
    nested_rows = [
        pages.release_row(1, kind=pages.nest_in_tables("EP", 1)),
        pages.release_row(2),
    ]
    terminated_rows = [
        pages.release_row(3),
        "<tr><td>Nothing more</td></tr>",
        pages.release_row(4),
    ]
    bodies = [pages.discography(*nested_rows), pages.discography(*terminated_rows)]
    responses = [
        pages.response(pages.discography_url(n), body) for n, body in enumerate(bodies)
    ]
    report_df = extract.parse_report(landed(spark, responses))
    assert_rows(report_df, [("discography", "ok", 2), ("discography", "cut_off", 1)])
