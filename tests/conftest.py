"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fraylake.session import local_session

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session("fraylake-tests", "*", spark__checkpoint__dir=ckpt)
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def tmp(spark):
    """Intermediate tables of one test."""
    from fraylake.session import Intermediates

    with Intermediates(spark) as t:
        yield t
