"""Shared fixtures: a local Spark session and the folder of the landed tables."""

from __future__ import annotations

import pytest

from netlens.session import local_session
from table_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    s = local_session("netlens-tests", cores=4, shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")
