"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from workforce.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("local[*]", 8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = data_dir / "odd"
    if not path.exists():
        pytest.skip("no odd-rows folder next to the scale folders")
    return str(path)
