"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from souqlens.session import build_session, ensure_checkpoint_dir

    session = build_session(master="local[4]", app_name="souqlens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="souqlens-tests-")
    ensure_checkpoint_dir(session, scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    folder = data_root() + "/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return folder
