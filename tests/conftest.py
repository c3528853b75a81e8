"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from playerworth.session import build_session
from playerworth.sources.files import HadoopFileSystem
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "playerworth-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xlog:disable",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from the game's, with daylight saving, to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    """Return the path of a dataset with enough accounts to test model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture
def spark_conf(spark):
    """Yield a function that overrides Spark session options for a single test."""
    original_values = {}

    def set_option(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


class Stopped(RuntimeError):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_once(monkeypatch):
    """Inject one failure just before or after the next atomic move whose target path contains `where`."""
    original_move = HadoopFileSystem.move

    def inject_failure(where: str, after: bool = False) -> type[Exception]:
        def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
            if where not in target or after:
                original_move(fs, source, target)
            if where in target:
                monkeypatch.setattr(HadoopFileSystem, "move", original_move)
                raise Stopped(target)

        monkeypatch.setattr(HadoopFileSystem, "move", failing_move)
        return Stopped

    return inject_failure
