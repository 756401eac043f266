"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward_store
from tests.support import write_tables
from tillscope.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        session_builder("tests")
        .master("local[8]")
        .config("spark.sql.shuffle.partitions", "4")
        # A time zone with daylight saving time exposes any step that shifts the timezone-naive invoice dates.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample stores sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stores(
    sample_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of the read-only test datasets, keyed by name."""
    edge_case_tables = awkward_store.tables()
    return {
        "small": str(sample_data / "sf0.001"),
        "medium": str(sample_data / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        "no runs": write_tables(
            tmp_path_factory.mktemp("no_runs"), {**edge_case_tables, "mining_runs": []}
        ),
        "no headers": write_tables(
            tmp_path_factory.mktemp("no_headers"),
            {**edge_case_tables, "transaction_headers": []},
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def make_store(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes tables (lists of tuples) to a new directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("store"), tables)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def reaching(monkeypatch: pytest.MonkeyPatch) -> Callable[[object, str, str], list]:
    """Spy on a module function, recording one column of its input DataFrame in the returned list."""

    def spy_on(module: object, func_name: str, column: str) -> list:
        original_fn = getattr(module, func_name)
        captured_values = []

        def spy(df: DataFrame, *args: object, **kwargs: object) -> object:
            captured_values.extend(value for (value,) in df.select(column).collect())
            return original_fn(df, *args, **kwargs)

        monkeypatch.setattr(module, func_name, spy)
        return captured_values

    return spy_on
