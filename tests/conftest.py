"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from curbline.sources.codes import CodeLists
from curbline.sources.tables import Tables
from tests.awkward_data import write_edge_case_tables
from tests.support import start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a sample dataset large enough for meaningful statistics."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a copy of the smallest sample dataset with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def codes(spark):
    return CodeLists.standard(spark)
