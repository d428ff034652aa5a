"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lapsewise.ml.design import DesignMatrix
from lapsewise.plans.study import Study
from lapsewise.session import build_session
from tests.awkward import make_edge_case_tables, write_csv_tables, write_parquet_tables
from tests.settings import (
    LARGE_SCALE_SETTINGS,
    SMALL_SESSION_SETTINGS,
    session_settings,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SMALL_SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["plain", "at_scale"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default query plans and once with the plans for hot keys."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_parquet_tables(
        make_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def awkward_csv_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_csv_tables(
        make_edge_case_tables(), tmp_path_factory.mktemp("awkward_csv")
    )


@pytest.fixture(scope="session")
def design(spark: SparkSession, medium_dir: str) -> DesignMatrix:
    """Build the design matrix for the train and test cohorts (about 800 members each, enough to fit a model)."""
    study = Study(spark, medium_dir)
    return study.design(study.train, study.test)
