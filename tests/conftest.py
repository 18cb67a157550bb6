"""Shared pytest fixtures."""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import tests
from tests.support import LiveRun, create_test_session, table_of

# Pickle by value so that functions defined in tests can run on executors.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """``table(schema or table name, rows)`` builds a DataFrame."""
    return partial(table_of, spark)


@pytest.fixture
def live(spark: SparkSession, tmp_path: Path) -> Callable[..., LiveRun]:
    """``live(start, table names, delay, options)`` sets up a streaming job whose input the test supplies."""
    return partial(LiveRun, spark, tmp_path)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """``setting(key, value)`` overrides a session config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
