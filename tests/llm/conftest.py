"""Fixtures that make small corpora behave like large ones."""

import pytest

from roadledger.llm import batches, blocks


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def small_batches(monkeypatch) -> None:
    """Lower `BATCH_BYTES` so a small corpus spans many batches, blocks and shards."""
    for module in (batches, blocks):
        monkeypatch.setattr(module, "BATCH_BYTES", 3_000)
