"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tripmart.llm import skew
from tripmart.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture
def large_tables(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
