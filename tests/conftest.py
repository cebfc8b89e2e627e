"""Shared fixtures: one local Spark session and the folder holding the sample tables.

The sample folder comes from the TEST_DATA_DIR environment variable (it holds sf0.001,
sf0.01 and sf0.1); tests that need it fail clearly when it is not set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tabldot.session import local_session, ship_package


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="4", shuffle_partitions=8, app="tabldot-tests")
    ship_package(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabldot-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="tabldot-test-")
