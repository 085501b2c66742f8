"""Shared fixtures: one local Spark session and the folders of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cutwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="cutwise-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cutwise-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    """The smallest folder of input tables."""
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = f"{data_dir}/odd"
    if not os.path.exists(f"{path}/cut_rows.parquet"):
        pytest.skip("no odd tables next to the scale folders")
    return path
