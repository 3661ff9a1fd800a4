"""Tests for suffix arrays, Lempel-Ziv factorization and the repeat detection operators built on them."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwright.llm import corpus, repetition, suffix_dedup
from lapwright.llm.arrays import expand_ranges, lengths_to_offsets
from lapwright.llm.passages import Block
from lapwright.llm.repetition import evaluate_quality
from lapwright.llm.substring_dedup import long_factors
from lapwright.llm.suffix_dedup import repeated_strings
from tests.compare import sorted_tuples
from tests.llm import brute_force

SMALL_ALPHABET = st.sampled_from([0, 1, 255])
thorough_settings = settings(max_examples=300, deadline=None, database=None)


def sorted_suffixes(symbols):
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    return suffix_array, [
        0,
        *(
            len(commonprefix([symbols[a:], symbols[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]


@thorough_settings
@given(st.lists(SMALL_ALPHABET, min_size=1, max_size=80), st.integers(1, 6))
def test_two_stage_sort_orders_suffixes_at_full_and_limited_depth(symbols, depth):
    data = np.array(symbols, np.uint8)
    suffix_array = suffix_dedup.suffix_array(data, len(data))
    assert (
        suffix_array.tolist(),
        suffix_dedup.build_lcp_array(data, suffix_array, len(data)).tolist(),
    ) == sorted_suffixes(symbols)
    padded = symbols + [0] * depth
    prefixes = [
        padded[start : start + depth]
        for start in suffix_dedup.suffix_array(data, depth)
    ]
    assert prefixes == sorted(
        padded[start : start + depth] for start in range(len(symbols))
    )


@thorough_settings
@given(st.lists(SMALL_ALPHABET, max_size=80))
def test_prefix_doubling_orders_suffixes(symbols):
    suffix_array, lcp = repetition.build_suffix_array(np.array([*symbols, 7]))
    assert (suffix_array.tolist(), lcp.tolist()) == sorted_suffixes([*symbols, 7])


def test_returns_only_maximal_repeats():
    starts, lengths = repetition.find_maximal_repeats(np.array(list(b"abcXabcYbc$")))
    assert list(zip(starts, lengths)) == [(0, 3), (4, 3), (8, 2)]


def make_block(segments, window_size) -> Block:
    offsets = lengths_to_offsets(np.array([len(segment) for segment in segments]))
    starts = expand_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    return Block(
        np.concatenate(segments).astype(np.uint8),
        offsets,
        np.arange(offsets[-1]),
        starts,
    )


@thorough_settings
@given(
    st.lists(st.lists(SMALL_ALPHABET, min_size=4, max_size=90), min_size=1, max_size=5)
)
def test_suffix_array_and_lz_duplicate_detection_match_brute_force(segments):
    for find_repeats in repeated_strings, long_factors:
        starts, ends = find_repeats(make_block(segments, 4), 4)
        expected = np.flatnonzero(
            sum(brute_force.removal_flags(map(bytes, segments), 4), [])
        )
        assert set(expand_ranges(starts, ends - starts)) == set(expected)


def test_factorization_is_greedy_and_finds_repeats_across_factor_boundaries():
    starts, ends = long_factors(
        make_block([list(b"abcdef"), list(b"efgh"), list(b"abcdefgh")], 4), 4
    )
    assert list(zip(starts, ends)) == [(10, 16), (14, 18)]


def test_quality_filter_keeps_documents_labelled_good_unless_short(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = (
        evaluate_quality(corpus.read_documents(spark, sample_dir))
        .join(labels, "doc_id")
        .filter("n_words >= 50")
    )
    assert sorted_tuples(
        quality_df.filter("NOT kept").select("quality").distinct()
    ) == [(0,)]
