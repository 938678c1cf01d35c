"""Test the stable sort used to order and exchange block keys."""

from unittest.mock import Mock

import numpy as np
import pytest

from roadledger.llm.blocks import stable_order

RNG = np.random.default_rng(1)
HASHES = RNG.integers(0, 2**64, 20_000, np.uint64)
KEYS = {
    "one key": HASHES[:1],
    "all equal": np.full(100, HASHES[0]),
    "repeated hashes": RNG.choice(HASHES, 50_000),
    "a hot key": np.where(RNG.random(len(HASHES)) < 0.2, HASHES[0], HASHES),
    "one shard of many": (HASHES >> 20) + np.uint64(2**63 - 2**40),
    "small numbers": HASHES % 100,
    "equal leading digits": np.append(HASHES % 1_000, np.uint64(2**64 - 1)),
    "the greatest keys": ~(HASHES % 50_000),
    "a power of two of close keys": HASHES[0] + HASHES[:1_024] % 5_000,
}


@pytest.mark.parametrize("case", KEYS)
def test_stable_order_matches_stable_argsort(case):
    assert np.array_equal(
        stable_order(KEYS[case]), np.argsort(KEYS[case], kind="stable")
    )


def test_hashes_are_presorted_before_merge_sort(monkeypatch):
    keys = np.random.default_rng(2).integers(0, 2**64, 600_000, np.uint64)
    monkeypatch.setattr(np, "argsort", argsort_spy := Mock(wraps=np.argsort))
    stable_order(keys)
    assert np.array_equal(argsort_spy.call_args.args[0], np.sort(keys))
