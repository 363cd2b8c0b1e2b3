"""Fixtures for the corpus operators."""

import pytest

from marketgraph.llm import steps
from marketgraph.llm.kernels import words
from marketgraph.session import scoped_conf


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins so that small tables use the large-table join strategies."""
    monkeypatch.setattr(steps, "BROADCAST_ROWS", -1)
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def short_sections(monkeypatch):
    """Lower the section size limits so that a line of a few thousand characters is oversized."""
    monkeypatch.setattr(words, "SECTION_CHARS", 2_000)
    monkeypatch.setattr(words, "LONGEST_SECTION", 5_000)
