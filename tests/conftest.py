import os

import pytest
from hypothesis import settings
from gridshare.session import build_session
from tests import towns

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, max_examples=200
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # On data this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def with_conf(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(with_conf):
    """Disable AQE partition coalescing so that tests on small data still cross partition boundaries."""
    with_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def sample_region(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample regions")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_region():
    return sample_region("sf0.001")


@pytest.fixture(scope="session")
def medium_region():
    return sample_region("sf0.01")


@pytest.fixture(scope="session")
def large_region():
    return sample_region("sf0.1")


@pytest.fixture(scope="session")
def tidy_town(tmp_path_factory):
    return towns.write(tmp_path_factory.mktemp("tidy_town"), towns.tidy_town())


@pytest.fixture(scope="session")
def odd_town(tmp_path_factory):
    return towns.write(tmp_path_factory.mktemp("odd_town"), towns.odd_town())
