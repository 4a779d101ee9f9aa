"""Shared fixtures: a local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def tables(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd`` ...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from wortlaut.session import build_session

    session = build_session("wortlaut-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="wortlaut-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wortlaut-test-")
