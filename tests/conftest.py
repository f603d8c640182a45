import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from candlemill.session import build_session
from candlemill.sources.store import Store
from tests import awkward
from tests.compare import DataSet

DATA_SET_BUILDERS = {"awkward": awkward.tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.001,awkward,empty",
        help="the data that queries run on: 'awkward', 'empty', or folders under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("--data-sets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> DataSet:
    if request.param not in DATA_SET_BUILDERS:
        return DataSet(os.path.join(os.environ["TEST_DATA_DIR"], request.param))
    folder = tmp_path_factory.mktemp(request.param)
    awkward.write_tables(DATA_SET_BUILDERS[request.param](), folder)
    return DataSet(str(folder))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
