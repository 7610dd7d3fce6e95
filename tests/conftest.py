import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tarry.session import build_session
from tarry.sinks.table_store import TableStore
from tests.doubles import InputStream
from tests.odd_tables import generate_edge_case_rows, write_tables


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with a non-UTC time zone to catch time-zone-dependent results."""
    conf = {
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def ping_feed(spark: SparkSession, tmp_path: Path) -> InputStream:
    return InputStream(
        spark,
        tmp_path / "feed",
        "id string, mac string, batch_id bigint, event_ms bigint",
    )
