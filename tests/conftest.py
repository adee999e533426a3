"""Shared fixtures for the SparkSession, test datasets and DataFrame builder."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cohortcast.files import FileSystemClient
from cohortcast.session import build_session
from tests import odd_tables
from tests.rows import DataFrameBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Short runs are faster with the optimising JIT compiler disabled.
    java_options = (
        f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={temp_dir}/derby.log"
    )
    session = build_session(
        {
            # Allow two attempts per task so that tests can exercise task retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of 12,000 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, conflicts and extreme values."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def make(spark):
    return DataFrameBuilder(spark)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that crashes the nth table write between data write and commit."""
    original_commit = FileSystemClient.create_text

    @contextmanager
    def inject_commit_failure(fail_on_call=1):
        call_counter = itertools.count(1)

        def commit_or_raise(*args):
            if next(call_counter) == fail_on_call:
                raise OSError("stopped by the test")
            return original_commit(*args)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystemClient, "create_text", commit_or_raise)
            yield

    return inject_commit_failure
