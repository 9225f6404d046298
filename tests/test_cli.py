"""Tests for the command-line interface."""

import pytest

from linernotes import cli
from linernotes.queries import crawl
from linernotes.schemas import WAREHOUSE_TABLES
from tests.support import pages
from tests.support.catalogue import write_tables
from tests.support.frames import assert_rows, collect_column
from tests.test_extraction import CRAWL


def test_job_parameters_are_parsed_as_typed_options():
    arguments = ["extract_catalog", "in", "--output=out", "--no-tracks"]
    options = cli.build_parser().parse_args(arguments)
    assert (options.output, options.bands, options.tracks) == ("out", True, False)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in cli.get_query_functions())


def test_pipeline_stages_run_as_separate_commands(spark, awkward_catalogue, tmp_path):
    extracts_dir, staging_dir, warehouse_dir, result_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    cli.main(
        [
            "extract_catalog",
            awkward_catalogue.folder,
            "--output",
            extracts_dir,
            "--no-tracks",
        ]
    )
    cli.main(["stage_files", extracts_dir, staging_dir])
    cli.main(["load_staged", staging_dir, warehouse_dir, "--incremental"])
    sql = "SELECT band_name, count(*) FROM albums_vw JOIN bands USING (band_id) GROUP BY band_name"
    cli.main(["query_warehouse", warehouse_dir, sql, "--save", result_dir])
    assert_rows(spark.read.parquet(result_dir), [("New", 3), ("Unplanned", 2)])


def test_load_staged_raises_when_staging_tables_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(
            ["load_staged", str(tmp_path / "mistyped"), str(tmp_path / "warehouse")]
        )


def test_lookup_tracks_reads_clustered_table(spark, sample, tmp_path):
    clustered_dir = str(tmp_path / "clustered")
    result_dir = str(tmp_path / "result")
    cli.main(["tracks_clustered", sample.folder, "--output", clustered_dir])
    cli.main(["lookup_tracks", clustered_dir, "77", "--save", result_dir])
    expected = sample.query("SELECT * FROM track_rows WHERE source_band_id = 77")
    assert expected
    assert_rows(spark.read.parquet(result_dir), expected)


def test_work_lists_reflect_extracts_written_to_data_dir(spark, tmp_path):
    album = (1, "One", 10, "A", "EP", None, None, pages.album_url(10))
    data_dir = write_tables(
        tmp_path, {"responses": CRAWL, "album_rows": [album]}
    ).folder
    assert collect_column(crawl.pending_albums(spark, data_dir), "source_album_id") == [
        10
    ]
    assert crawl.ingest_progress(spark, data_dir).first().percentage == 0

    cli.main(["extract_catalog", data_dir, "--output", f"{data_dir}/extracts"])
    for input_dir in (data_dir, f"{data_dir}/extracts"):
        pending_df = crawl.pending_albums(spark, input_dir)
        assert_rows(pending_df.select("source_album_id", "failed_before"), [(11, True)])
        assert crawl.ingest_progress(spark, input_dir).first().percentage == 50
    assert collect_column(
        crawl.plan_discography_requests(spark, data_dir), "landed"
    ) == [True]
