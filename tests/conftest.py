"""Shared fixtures for Spark sessions and source tables."""

import os
from pathlib import Path

import pytest

from rootzone.operators.skew import TASK_ROWS_SETTING
from rootzone.session import get_spark
from rootzone.sources.catalog import Catalog
from rootzone.sources.schemas import SCHEMAS
from rootzone.workspace import literal_table
from tests import awkward_study

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark("rootzone-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-scale code paths on small data, in a DST time zone."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_table(spark, rows, schema)


@pytest.fixture(scope="session")
def study(spark, tmp_path_factory):
    """Return a factory that writes the source tables to a directory; omitted tables are empty."""

    def write_tables(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("study")
        for name in SCHEMAS.keys() - {"csv_lines"}:
            awkward_study.add_file(output_dir, name, rows_by_table.get(name, []))
        return str(output_dir)

    return write_tables


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_study.write(awkward_study.tables(), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Catalog.from_parquet(spark, awkward_dir)
