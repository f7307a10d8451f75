import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scoped_retrieval.settings import Settings
from tests.support import awkward
from tests.support.sessions import LARGE_PLAN_CONF, configured

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny queries, so favor startup time over peak throughput.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.fallback", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # The unusual UTC+05:45 offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of typical sample data: 1,000 passages and 300 requests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables: nulls, duplicates, ties, cycles and boundary values."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory containing every input table with its schema but no rows."""
    tables = {
        name: table.slice(0, 0) for name, table in awkward.generate_tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Settings for an isolated, per-test deployment."""
    return Settings(root=str(tmp_path / "deployment"), schema=tmp_path.name.lower())


@pytest.fixture
def large_plans(spark):
    with configured(spark, LARGE_PLAN_CONF):
        yield
