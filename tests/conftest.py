from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom import Exports, Warehouse
from clickloom.runtime import FAST_PLANNING_CONFIG
from tests.made_up import Rows, generate_edge_case_exports, write_exports

# Reduce the overhead of planning, compilation and file creation, which dominates the runtime on small data.
_FAST_STARTUP_CONFIG = FAST_PLANNING_CONFIG | {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, Rows]:
    return generate_edge_case_exports(seed=1)


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession,
    awkward_rows: dict[str, Rows],
    tmp_path_factory: pytest.TempPathFactory,
) -> Exports:
    return Exports(
        spark, write_exports(tmp_path_factory.mktemp("awkward"), **awkward_rows)
    )


@pytest.fixture
def export(spark: SparkSession, tmp_path: Path) -> Callable[..., Exports]:
    """Return a function that writes rows, keyed by table name, to this test's exports directory."""
    return lambda part=0, **tables: Exports(
        spark, write_exports(tmp_path / "exports", part, **tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path / "warehouse"))
