"""Spark session and data directory fixtures shared by all tests."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from deskmart.jobs import all_jobs
from deskmart.operators.ordered import MAX_GROUP_ROWS_SETTING
from deskmart.session import local_session
from deskmart.storage.table import StoredTable
from tests.made_up import (
    make_edge_case_tables,
    make_worked_example_tables,
    write_sources,
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # On tables this small, the optimising JIT compiler costs more time than it saves.
    jvm_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = local_session(
        "*",
        {
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark: SparkSession) -> SparkSession:
    """Return a session that splits even small groups and uses a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "12")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("worked"), **make_worked_example_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def skew_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables like large ones, with auto-broadcast off and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def stop_before_publishing(
    monkeypatch: pytest.MonkeyPatch, warehouse_dir: str
) -> Callable[..., None]:
    """Return a function that injects a one-time failure after a table load is written but before it is published."""

    def inject_failure(table: str, after_loads: int = 0) -> None:
        original_publish = StoredTable._publish
        load_counter = itertools.count()

        def failing_publish(self: StoredTable, *args) -> None:
            if (
                self.path.startswith(warehouse_dir)
                and self.path.endswith(table)
                and next(load_counter) == after_loads
            ):
                raise InterruptedError("stopped for the test")
            original_publish(self, *args)

        monkeypatch.setattr(StoredTable, "_publish", failing_publish)

    return inject_failure


@pytest.fixture(scope="session", autouse=True)
def running_queries(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Submit the queries of all selected tests that use `query_result` to a thread pool.

    A single query on small tables leaves most cores idle, so these run concurrently with the other tests.
    """

    def submit_query(name: str, folder: str) -> Future:
        session = request.getfixturevalue(
            "harsh_spark" if folder == "awkward_dir" else "spark"
        )
        source_dir = request.getfixturevalue(folder)
        return pool.submit(lambda: all_jobs()[name](session, source_dir).toArrow())

    pool = ThreadPoolExecutor(4)
    yield {
        test.nodeid: submit_query(**test.callspec.params)
        for test in request.session.items
        if _uses_query_result(test)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(
    request: pytest.FixtureRequest, running_queries: dict[str, Future]
) -> Callable[[], pa.Table]:
    """Return a function that waits for the query result for the test's `name` and `folder` parameters."""
    return running_queries.pop(request.node.nodeid).result


def _uses_query_result(test: pytest.Item) -> bool:
    return "query_result" in test.fixturenames


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_uses_query_result)
