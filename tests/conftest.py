import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from catalogwatch.session import build_session
from catalogwatch.sources.store import Store
from tests.odd_tables import EdgeCaseTableGenerator

# Each example runs a Spark job, so generate a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample crawl tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def spoiled_dir() -> str:
    """Return the directory of sample tables with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("the test data has no spoiled copy")
    return data_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Generate crawl tables with nulls, duplicates, ties and malformed markup, and return their directory."""
    return EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
