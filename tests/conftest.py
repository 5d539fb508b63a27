from __future__ import annotations

import pytest
from hypothesis import settings
from tests import awkward_tables
from tests.support import get_sample_data_dir, write_tables

settings.register_profile(
    "spark", deadline=None, max_examples=10, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables in which rents vary by location."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, malformed text and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
