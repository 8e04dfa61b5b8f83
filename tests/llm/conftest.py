"""Fixtures for the corpus operators."""

import pytest

from linkloom.llm import blocks
from linkloom.runtime import workspace


@pytest.fixture
def many_blocks(monkeypatch):
    """Split even a small corpus into several blocks to exercise cross-block logic."""
    monkeypatch.setattr(blocks, "block_count", lambda n_bytes, cores: 5)


@pytest.fixture
def small_partitions(monkeypatch):
    """Use one partition per 1,000 rows in iterative algorithms, so small inputs span several."""
    monkeypatch.setattr(workspace, "FULL_PARTITION_ROWS", 1000)
