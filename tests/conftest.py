import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from series_lake.plans.lake import Lake
from series_lake.session import build_session
from series_lake.sources import text_files

# Test tables are tiny, so task startup dominates. Three partitions are enough to test cross-partition behavior.
_SPARK_CONF = {"spark.default.parallelism": "3", "spark.driver.memory": "4g"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session("local[*, 2]", _SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample dataset for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture(params=["whole", "in ranges"])
def either_range_size(request, monkeypatch) -> None:
    """Run a test twice: with the default range size, and with files read in tiny byte ranges."""
    if request.param == "in ranges":
        monkeypatch.setattr(text_files, "RANGE_BYTES", 3)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
