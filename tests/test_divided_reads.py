"""Tests for partition pruning, key filtering and evenly partitioned JDBC reads."""

import os
import random
import sqlite3
from collections import Counter
from contextlib import closing
from pathlib import Path

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name, spark_partition_id, when

from linernotes import schemas, steps
from linernotes.operators.joins import filter_by_keys, bloom_filter_by_keys
from linernotes.operators.rows import empty_table
from linernotes.queries import streams
from linernotes.sources.jdbc import URL_SETTING, configured_database
from linernotes.sources.keyed import KeyedTable
from linernotes.streaming import catalog
from linernotes.streaming.job import read_stream
from tests.support import pages
from tests.support.catalogue import write_file
from tests.support.frames import assert_rows, collect_column, settings

IDS = st.none() | st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)


def get_partition_sizes(df):
    return sorted(Counter(df.select(spark_partition_id()).collect()).values())


def test_small_micro_batch_reads_only_matching_partitions(spark, tmp_path, monkeypatch):
    tables, original_store = [], KeyedTable.store
    monkeypatch.setattr(
        KeyedTable,
        "store",
        lambda *args: tables.append(original_store(*args)) or tables[0],
    )
    rows = [(1, "B", n, "A", None, None, None, pages.album_url(n)) for n in range(400)]
    page = pages.album_page(pages.track_row(1))
    responses = [pages.response(pages.album_url(n), page) for n in (7, 8)]
    write_file(tmp_path / "landing" / "0.parquet", "responses", responses)
    job = catalog.build_track_ingest_job(
        read_stream(spark, str(tmp_path / "landing"), schemas.RESPONSES),
        spark.createDataFrame(rows, schemas.ALBUM_ROWS),
        empty_table(spark, schemas.TRACK_ROWS),
        str(tmp_path / "output"),
    )
    albums_df = tables[0].rows
    matching_files = (
        albums_df.filter("source_album_id IN (7, 8)")
        .select(input_file_name())
        .collect()
    )
    other_files = set(albums_df.inputFiles()) - {row[0] for row in matching_files}
    assert len(other_files) >= tables[0].partitions - 2 > 0
    for file in other_files:
        Path(file.removeprefix("file://")).write_text(
            "reading this would fail the batch"
        )
    assert collect_column(job.run(), "source_album_id") == [7, 8]


def test_restart_reloads_extracts_only_when_files_change(spark, tmp_path):
    data_dir = tmp_path / "data"
    page = pages.album_page(pages.track_row(1))
    albums_path = data_dir / "album_rows.parquet"

    def write_albums(count):
        rows = [
            (1, "B", n, "A", None, None, None, pages.album_url(n)) for n in range(count)
        ]
        write_file(albums_path, "album_rows", rows)

    def ingest_album(album_id):
        responses = [pages.response(pages.album_url(album_id), page)]
        write_file(
            data_dir / "responses.parquet" / f"{album_id}.parquet",
            "responses",
            responses,
        )
        tracks_df = streams.stream_track_ingest(
            spark, str(data_dir), str(tmp_path / "output")
        )
        return collect_column(tracks_df, "source_album_id")

    write_albums(10)
    assert ingest_album(7) == [7]
    original_stat = albums_path.stat()
    albums_path.write_bytes(bytes(original_stat.st_size))
    os.utime(albums_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert ingest_album(8) == [7, 8]
    write_albums(20)
    assert ingest_album(15) == [7, 8, 15]


def test_persisted_table_handles_pruning_empty_input_and_interrupted_rebuild(
    spark, tmp_path
):
    def interrupt():
        raise InterruptedError

    def load_or_build(version, compute):
        return KeyedTable.keep(spark, str(tmp_path), version, compute, "id")

    assert (
        load_or_build("empty", lambda: spark.range(0))
        .matching(spark.range(5))
        .isEmpty()
    )
    df = load_or_build("full", lambda: spark.range(400)).rows
    with pytest.raises(InterruptedError):
        load_or_build("next", interrupt)
    matching_file = df.filter("id = 7").select(input_file_name()).first()[0]
    for file in set(df.inputFiles()) - {matching_file}:
        Path(file.removeprefix("file://")).write_text(
            "reading this would fail the look-up"
        )
    assert collect_column(
        load_or_build("full", interrupt).matching(spark.range(7, 8)), "id"
    ) == [7]


def test_keyed_lookup_handles_hot_key_nulls_and_mismatched_key_type(
    spark, no_broadcast
):
    key = when(col("id") % 3 == 0, 5).when(col("id") > 20, col("id") % 700)
    df = spark.range(6000).withColumn("key", key)
    table = KeyedTable.store(df, "key", rows_per_partition=200)
    assert table.partitions == 30
    keys_df = spark.createDataFrame([(5,), (5,), (41,), (9999,), (None,)], "key int")
    assert_rows(table.matching(keys_df), df.filter("key IN (5, 41)").collect())
    assert table.matching(keys_df.limit(0)).isEmpty()


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        candidate_ids = set(
            collect_column(bloom_filter_by_keys(df, keys_df, ["id"]), "id")
        )
        assert collect_column(
            filter_by_keys(df, keys_df, ["id"]), "id"
        ) == collect_column(keys_df, "id")
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 2000


@pytest.fixture(scope="module")
def plays(spark):
    """Create a table with sparse IDs, a hot key and nulls, and return the database and rows."""
    rng = random.Random(1)
    bands = [
        rng.choice([77, 77, None, n % 900, n % 900, 2**62 + n % 500])
        for n in range(8000)
    ]
    rows = [
        (band, n, f"Song {n}") for n, band in enumerate([*bands, -(2**63), 2**63 - 1])
    ]
    database = configured_database(spark)
    database.replace(
        "plays", spark.createDataFrame(rows, "band long, track int, title string")
    )
    return database, rows


def test_full_table_query_returns_balanced_partitions(plays):
    database, rows = plays
    sql = 'SELECT "band", "track" + 1 AS place, "title" FROM plays -- all of them'
    result_df = database.query(sql, "band", "place")
    assert_rows(result_df, [(band, track + 1, title) for band, track, title in rows])
    sizes = get_partition_sizes(result_df)
    assert len(sizes) > 6 and sizes[-1] < 2 * len(rows) / database.connections
    assert result_df.rdd.getNumPartitions() <= database.connections


def test_hot_key_gets_a_dedicated_partition(plays):
    database, rows = plays
    sizes = get_partition_sizes(database.read("plays", "band"))
    assert sum(sizes) == len(rows) and sizes[-1] == sum(row[0] == 77 for row in rows)


def test_query_handles_empty_results_and_validates_partition_columns(spark, plays):
    session = spark.newSession()
    session.conf.set(URL_SETTING, plays[0].url)
    assert steps.query_database(
        session, 'SELECT * FROM plays WHERE "track" < 0;', "band"
    ).isEmpty()
    assert (
        steps.query_database(session, "SELECT COUNT(*) AS n FROM plays").first()[0]
        == 8002
    )
    with pytest.raises(ValueError, match="title is not an integer"):
        steps.query_database(session, "SELECT * FROM plays", "band, title")
