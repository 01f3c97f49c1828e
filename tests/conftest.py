"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchlake.session import build_session
from tests.inputs import write_tables
from tests.rough_tables import generate_dirty_tables

_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    jvm_startup_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{jvm_startup_options} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to folders: three supplied scale factors, dirty data and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "rough": write_tables(
            tmp_path_factory.mktemp("rough"), **generate_dirty_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), hero_catalog=[], item_catalog=[]
        ),
    }


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def started_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def outcome(request, started_cases) -> Callable:
    """Provide ``outcome(job)``, which returns ``job(**params)`` for the current parametrized case.

    Query planning dominates the runtime on small tables, so the first call runs ``job`` for all
    selected cases concurrently. ``job`` must therefore use only session-scoped fixtures.
    """

    def get_result(job: Callable):
        if request.node.nodeid not in started_cases:
            with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        started_cases[case.nodeid] = pool.submit(
                            job, **case.callspec.params
                        )
        return started_cases.pop(request.node.nodeid).result()

    return get_result
