"""Shared fixtures: one local session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from courtline.operators import model
    from courtline.session import build_session

    model.GBT_PARAMS.update(maxIter=20, maxBins=64)  # enough to test with

    session = build_session("local[4]", "courtline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # A private work folder per test session, so stored tables never leak between runs;
    # the cluster's spark.checkpoint.dir is kept and only set when it is missing.
    work = tempfile.mkdtemp(prefix="courtline-tests-")
    session.conf.set("courtline.work.dir", work)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoint"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="courtline-case-")
