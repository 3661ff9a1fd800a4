"""Shingle sets and MinHash signatures, using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017). Each set is a sorted slice of a flat array of 64-bit shingle hashes, delimited by
offsets.
"""

from __future__ import annotations

import numpy as np

from lapwright.llm.arrays import (
    TextArray,
    combine_hashes,
    mark_run_starts,
    expand_ranges,
    mixed,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sum_segments,
    hash_windows,
)


def build_shingle_sets(texts: TextArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle of all its words. A text without words yields none.
    """
    lowercased = TextArray(
        texts.data + np.uint8(32) * (texts.data - np.uint8(ord("A")) < 26),
        texts.offsets,
    )
    words = lowercased.words()
    word_counts = np.diff(words.offsets)
    padding = width - 1
    padded_hashes = np.insert(
        lowercased.hashes(words.starts, words.ends),
        np.repeat(words.offsets[1:], padding),
        0,
    )
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    shingles = hash_windows(padded_hashes, width)[
        expand_ranges(
            words.offsets[:-1] + padding * np.arange(len(texts)), shingle_counts
        )
    ]

    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = mark_run_starts(shingles, offsets_to_parent_indices(offsets))
    return shingles[is_distinct], lengths_to_offsets(sum_segments(is_distinct, offsets))


def build_probe_orders(num_bins: int) -> np.ndarray:
    """Return a fixed pseudo-random probe order over all bins for each bin, used to densify empty bins."""
    return np.argsort(
        mixed(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
            num_bins, num_bins
        ),
        axis=1,
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, probe_orders: np.ndarray
) -> np.ndarray:
    """Return one signature per set, holding the minimum hash in each equal-width bin. An empty set yields all zeros.

    An empty bin copies the first non-empty bin in its probe order. The probability that two signatures match in a
    given bin then equals the Jaccard similarity of their sets, however small the sets are.
    """
    num_sets = len(offsets) - 1
    num_bins = len(probe_orders)
    cells = offsets_to_parent_indices(offsets) * num_bins + (
        (shingles >> np.uint64(32)).astype(np.int64) * num_bins >> 32
    )
    is_min = mark_run_starts(cells)
    signatures = np.zeros(num_sets * num_bins, np.uint64)
    is_filled = np.zeros(num_sets * num_bins, bool)
    signatures[cells[is_min]], is_filled[cells] = shingles[is_min], True

    empty_cells = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, num_bins))
    num_probed = 0
    while len(empty_cells):
        bin_indices = empty_cells % num_bins
        probe_slice = slice(num_probed, 2 * num_probed + 1)
        candidates = (empty_cells - bin_indices)[:, None] + probe_orders[
            bin_indices, probe_slice
        ]
        source_cells = candidates[
            np.arange(len(empty_cells)), is_filled[candidates].argmax(axis=1)
        ]
        has_source = is_filled[source_cells]
        signatures[empty_cells[has_source]] = signatures[source_cells[has_source]]
        empty_cells = empty_cells[~has_source]
        num_probed = probe_slice.stop
    return signatures.reshape(num_sets, num_bins)


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row of LSH bucket keys per signature, hashing each band's index together with its values."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = combine_hashes(buckets, values)
    return buckets
