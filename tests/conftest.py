"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from rxchain.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="rxchain-tests", shuffle_partitions=4,
                            driver_memory="4g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxchain-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root
