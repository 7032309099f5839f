"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest


from equiscan.session import build_session
from frames import tables_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "equiscan-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": str(scratch / "checkpoint"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture()
def store_root(tmp_path) -> str:
    return str(tmp_path / "store")
