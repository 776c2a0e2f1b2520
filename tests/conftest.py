"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os

import pytest

from matchform.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("*", shuffle_partitions=8, app="matchform-tests")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
