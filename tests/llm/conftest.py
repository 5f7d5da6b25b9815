"""Corpus fixture for model evaluation."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def large_folder(sample_folder: str) -> str:
    """Return the path to a corpus with enough labels to measure model accuracy."""
    return os.path.join(os.path.dirname(sample_folder), "sf0.1")
