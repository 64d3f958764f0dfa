"""Shared fixtures for the Spark session and test input directories."""

import os
from itertools import count

import pytest

from panelkit.session import build_session
from panelkit.storage.folders import Folder
from tests.awkward_tables import REGISTRY, make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tests run thousands of tiny jobs, so query planning and code generation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("panelkit-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def work(spark, tmp_path):
    """Return an empty output folder for a single test."""
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), indicator_registry=REGISTRY)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_while_publishing(monkeypatch):
    """Inject a failure into one write to a location once its files are written, just before or after the commit."""
    original_create_once = Folder.create_once

    def inject_failure(location, skip=0, when="before"):
        commit_counter = count()

        def failing_create_once(folder, name, content=b""):
            if not (
                folder.path == location.path
                and name.startswith("_state.")
                and next(commit_counter) == skip
            ):
                return original_create_once(folder, name, content)
            if when == "after":
                original_create_once(folder, name, content)
            raise OSError("stopped")

        monkeypatch.setattr(Folder, "create_once", failing_create_once)

    return inject_failure
