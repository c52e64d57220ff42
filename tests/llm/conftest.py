"""Fixtures for the corpus operators."""

import pytest

from fleetlens.llm.linking import MAX_CELL_NODES_SETTING
from fleetlens.session import session_settings


@pytest.fixture
def tiny_cells(spark):
    """Lower the cell size limit so a few dozen near-duplicates no longer fit in one task."""
    with session_settings(spark, {MAX_CELL_NODES_SETTING: "16"}):
        yield
