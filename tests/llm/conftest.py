"""Fixtures for the sample corpora."""

import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus_database(corpus_dir):
    connection = duckdb.connect()
    for table_name in (
        "documents",
        "labels",
        "benchmark",
        "embeddings",
        "conversations",
    ):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus_database):
    rows = corpus_database.sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    return [text for (text,) in rows]
