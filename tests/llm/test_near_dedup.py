"""Tests for MinHash signatures and near-duplicate groups that star-graph comparisons alone would miss."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from lapwright.llm.arrays import TextArray
from lapwright.llm.minhash import (
    compute_lsh_buckets,
    build_probe_orders,
    build_shingle_sets,
    compute_signatures,
)


def numbered(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_signatures_estimate_jaccard_similarity_even_for_sparse_sets(union):
    pairs = [
        (numbered(0, union * 9 // 10, f"{n}-"), numbered(union // 10, union, f"{n}-"))
        for n in range(200)
    ]
    signatures = compute_signatures(
        *build_shingle_sets(TextArray.of(pa.array(sum(pairs, ()))), 1),
        build_probe_orders(288),
    )
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    buckets = compute_lsh_buckets(signatures, 48)
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert len(np.unique(buckets[::2])) == buckets[::2].size
