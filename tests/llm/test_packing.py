"""Tests for sequence packing and its genetic operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from lapwright.llm.genetic import Island
from lapwright.llm.packing import Evolution, pack_pieces
from tests.compare import sorted_tuples


def assert_gapless(packed_df, capacity) -> int:
    """Assert that every sequence is filled from offset 0 without gaps or overflow, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate lengths that exactly fill `num_bins` bins of 1000, three per bin: a hard case for greedy packing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def group_by_bin(packing) -> set[tuple]:
    return {tuple(np.flatnonzero(packing == bin_id)) for bin_id in set(packing)}


@pytest.mark.parametrize("seed", range(5))
def test_crossover_and_mutation_produce_valid_packings(seed):
    island = Island(
        np.random.default_rng(seed).integers(1, 101, 1 + 40 * seed), 100, [seed]
    )
    parent, donor = island.founders()
    for _ in range(30):
        child = island.crossover(parent, donor)
        assert group_by_bin(child) & group_by_bin(donor)
        parent = island.mutation(child)
        for bin_loads in map(island.fills, (child, parent)):
            assert (
                bin_loads.sum() == island.lengths.sum()
                and bin_loads.min() > 0
                and bin_loads.max() <= 100
            )
            assert len(bin_loads) >= island.lower_bound()


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    assert Island(np.array([6, 6, 6, 1]), 10, [0]).lower_bound() == 3
    assert Island(np.array([5, 5, 5, 5]), 10, [0]).lower_bound() == 2
    assert Island(np.array([7, 7, 4, 4, 4]), 10, [0]).lower_bound() == 4


def test_evolution_improves_on_initial_population():
    island = Island(make_triplet_lengths(100), 1000, [0])
    initial_population = island.founders()
    best = island.evolve(initial_population, population=6, generations=300)[0]
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert island.cost(best)[0] <= 102 < 110 < island.cost(initial_population[0])[0]


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, make_triplet_lengths(1000).tolist() + [1000] * 50)
    config = Evolution(shard_pieces=1000)
    packed_df = pack_pieces(pieces_df, 1000, config)
    assert 1050 <= assert_gapless(packed_df, 1000) <= 1065
    assert sorted_tuples(
        pack_pieces(pieces_df.repartition(5), 1000, config)
    ) == sorted_tuples(packed_df)


def test_packing_handles_skewed_length_distribution(spark):
    assert (
        assert_gapless(
            pack_pieces(make_pieces_df(spark, [3] * 900 + [1] * 300), 10), 10
        )
        == 300
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(make_pieces_df(spark, [5, length]), 10)
