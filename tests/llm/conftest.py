"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgemart.operators import joins


@pytest.fixture(scope="session")
def corpus(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the tokenizer files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def at_scale(monkeypatch):
    """Force large-corpus code paths: disable lookup broadcasts and lower the hot key threshold."""
    monkeypatch.setattr(joins, "LOOKUP_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 7)
