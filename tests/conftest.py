"""Shared pytest fixtures for the Spark session and test datasets."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_raw
from trialtide.operators.ranking import MAX_GROUP_ROWS_SETTING
from trialtide.plans.database.build import build_study_database
from trialtide.session import create_session
from trialtide.sources import files
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that injects a failure into a table's nth write.

    The write fails after its data files are written but before its commit marker is created.
    """

    @contextmanager
    def inject_write_failure(name, n_th=1):
        original_touch, attempts = files.touch, count(1)

        def failing_touch(spark, path):
            if f"/{name}/v" in path and next(attempts) == n_th:
                raise InterruptedError("stopped by the test")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "touch", failing_touch)
            yield

    return inject_write_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the skew threshold and disable partition coalescing to simulate skew on small data."""
    configure(
        {
            MAX_GROUP_ROWS_SETTING: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def traffic(spark, configure, tmp_path_factory):
    """Return a context manager that sums shuffle and output metrics, with auto-broadcast off."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    @contextmanager
    def collect_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        totals = Counter()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.addSparkListener(listener)
        try:
            yield totals
        finally:
            spark_context.listenerBus().waitUntilEmpty(60_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                totals.update(
                    shuffled_bytes=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ],
                    shuffled_rows=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ],
                    written_bytes=task_metrics["Output Metrics"]["Bytes Written"],
                    written_rows=task_metrics["Output Metrics"]["Records Written"],
                )
        assert totals, "The event log holds no task."

    return collect_metrics


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_build(spark, sample_dir, tmp_path_factory):
    """The folder of a finished build of the sample data."""
    out_dir = str(tmp_path_factory.mktemp("sample_build"))
    build_study_database(spark, sample_dir, out_dir)
    return out_dir


@pytest.fixture(scope="session")
def empty_build(spark, empty_dir, tmp_path_factory):
    """The folder of a finished build of no data."""
    out_dir = str(tmp_path_factory.mktemp("empty_build"))
    build_study_database(spark, empty_dir, out_dir)
    return out_dir
