"""Shared test fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from kerbside.session import build_session
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import FEEDS
from kerbside.targets import FolderTarget
from tests.awkward import generate_edge_case_tables
from tests.awkward_extracts import write_extract
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST, to expose time-zone-dependent behavior."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extracts(tmp_path_factory) -> dict[str, Extract]:
    output_dir = tmp_path_factory.mktemp("extracts")
    return {feed: write_extract(output_dir, feed) for feed in FEEDS}


@pytest.fixture
def target(spark, tmp_path) -> FolderTarget:
    return FolderTarget(spark, str(tmp_path / "stored tables"))
