"""Shared pytest fixtures."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lawloom.operators import ordering
from lawloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time, to catch results that depend on the zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # The tests run thousands of tiny jobs, which gain nothing from higher JIT tiers or checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", spark_conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_ranges() -> Iterator[None]:
    """Lower the row threshold so that small test tables are range-partitioned for sorting like large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_ROWS_TO_CUT", 16)
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return get_sample_dir()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the given tables to a data directory, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(tmp_path / "data", **rows_by_table)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")
