"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from placeflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app_name="placeflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placeflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return data_dir("")


def data_dir(name: str) -> str:
    """A test-data folder; tests that need one are skipped if none is named."""
    root = os.environ.get("TEST_DATA_DIR")
    if root is None:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return os.path.join(root, name)
