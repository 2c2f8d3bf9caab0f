"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from keyflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", "keyflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def data_dir(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(data_root, "sf0.001")
    return path


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
