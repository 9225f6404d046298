"""Shared Spark session and catalogue fixtures."""

import os
from pathlib import Path

import pytest

from linernotes.session import create_session
from tests.support import awkward
from tests.support.catalogue import Catalogue, write_tables
from tests.support.frames import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a separate session with automatic broadcast joins disabled, for concurrent jobs."""
    session = spark.newSession()
    for key, value in NO_BROADCAST_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample():
    return Catalogue(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    return Catalogue(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_catalogue(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(params=["sample", "awkward_catalogue"])
def catalogue(request):
    """Parametrize over the sample and a handwritten edge-case catalogue with broadcasts disabled."""
    if request.param == "awkward_catalogue":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
