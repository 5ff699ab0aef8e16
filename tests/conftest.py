from __future__ import annotations

import os
from pathlib import Path

import pytest

from tempolake.plans.lake import Lake
from tempolake.session import build_session
from tests import made_up
from tests.awkward import generate_edge_case_tables
from tests.comparing import connect_duckdb


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="made_up,sf0.01",
        help="What the queries are checked on: made_up, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset",
            metafunc.config.getoption("--datasets").split(","),
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path))


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("made_up"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def data_dir(dataset, request, tmp_path_factory) -> str:
    if dataset == "made_up":
        return request.getfixturevalue("made_up_dir")
    if dataset == "empty":
        return made_up.write_tables(tmp_path_factory.mktemp("empty"))
    return str(request.getfixturevalue("samples") / dataset)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)
