"""Shared fixtures: a single Spark session for the test suite and common data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import write_data_dir
from tillstar.session import build_session
from tillstar.sources.scratch import ScratchDir, scratch_scope
from tillstar.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def session(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared") / "scratch [a]"),
        # Use a zone far from UTC so every test also checks that results are independent of the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Limit JIT compilation: on tiny inputs, optimizing the code takes longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    spark = build_session("local[*,2]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plans_run(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes or collects."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


@pytest.fixture
def scratch(spark) -> Iterator[ScratchDir]:
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house+[1]"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward") / "sales data [2026]",
        **generate_edge_case_tables(seed=7),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the three shared data directories."""
    return data_dirs[request.param]
