from __future__ import annotations

import os

import pytest

from tests.building import make_arrow_table, write_tables
from tests.odd_tables import generate_edge_case_tables
from tillwatch.operators.joins import BROADCAST_SETTING
from tillwatch.runtime import build_session
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone; this one has a DST gap within the tested date range.
        "spark.sql.session.timeZone": "Europe/Paris",
        # Keep even tiny tables spread over several tasks, so that groups cross partition boundaries.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    # Retry each failed task once, to mimic task retries on a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory for DataFrames with the schema of an input table."""
    return lambda rows, name="card_transactions": spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), card_buckets=4)
