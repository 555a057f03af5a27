import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "4g",
        # Tests run many short queries, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Path to a realistic sample dataset with 8,000 products."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, ties, hot keys and unusual text."""
    return made_up.write(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def copies(tmp_path_factory):
    """Path to a dataset whose rows have identical values, so every variance is 0."""
    return made_up.write(
        tmp_path_factory.mktemp("copies"), made_up.make_tables_with_duplicates()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table except saved_models is empty."""
    return made_up.write(
        tmp_path_factory.mktemp("empty"), {"saved_models": made_up.make_models()}
    )


@pytest.fixture
def tables(request):
    """Path to the dataset fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
