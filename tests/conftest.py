import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.sources.files import unique_name
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings, write_data_folder

# Thousands of tiny Spark jobs finish sooner without the JVM's optimising compiler. Turning it off
# also shrinks the code cache, which Spark's generated code would then overflow.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # These two settings let all sessions share the codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sf* samples", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs: no broadcasts, salted joins, many slices."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over sample data, edge-case data (with large-data settings) and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / unique_name("mart")))


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space
