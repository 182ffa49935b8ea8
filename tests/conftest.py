"""Shared fixtures: one local session for the whole run and the test tables."""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _with_repo_on_worker_path() -> None:
    # Python workers are started with this environment, so they can import
    # the library the same way the tests do.
    current = os.environ.get("PYTHONPATH", "")
    if REPO not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, current) if p)
    if REPO not in sys.path:
        sys.path.insert(0, REPO)


_with_repo_on_worker_path()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from keyspace.session import build_session

    session = build_session("local[4]", "keyspace-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)
