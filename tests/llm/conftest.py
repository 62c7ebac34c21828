"""The largest of the test table folders, for models that need many rows."""

import os

import pytest


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
