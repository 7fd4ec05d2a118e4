from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from deckmill.session import RECOMMENDED_SETTINGS
from deckmill.sources.schemas import SCHEMAS
from deckmill.sources.store import TableStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with DST and a half-hour offset to catch time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with a few thousand decks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    # The space and the accented character must round-trip through file URIs.
    return TableStore(spark, str(tmp_path / "the störe"))
