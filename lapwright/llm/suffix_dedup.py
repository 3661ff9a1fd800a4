"""Byte-level substring deduplication using suffix arrays built by two-stage sorting.

The construction follows Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays"
(1999), with the suffix types of Ko and Aluru (2003). `passages` partitions the corpus into blocks so that equal
substrings always share a block, and each block gets its own suffix array.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lapwright.llm.arrays import expand_ranges, lengths_to_offsets, get_run_offsets
from lapwright.llm.passages import (
    HOT_KEY_THRESHOLD,
    Block,
    ByteSymbols,
    RepeatSearchConfig,
    merge_consecutive_windows,
    remove_repeats,
)

_INVALID_UTF8_BYTE = 0xFF
_ROWS_PER_COMPARISON = 4096


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Substrings never cross documents, may overlap, and
    are matched against the original input. Adds `n_bytes`, `n_removed`, `removed_spans` (maximal contiguous ranges)
    and `kept_bytes`, which may begin or end inside a multi-byte character. Existing columns with these names are
    replaced, and all others are preserved.

    A null text is treated as empty. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Rows with a null id are excluded from matching and keep their full text.
    A substring with more than `hot_key_threshold` occurrences is spread across tasks, which does not affect the result.
    """
    return remove_repeats(
        docs,
        RepeatSearchConfig(
            ByteSymbols, min_length, repeated_strings, hot_key_threshold
        ),
        "kept_bytes",
    )


def repeated_strings(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of a block's substrings of `length` bytes that have an earlier occurrence."""
    window_at = np.full(len(block.symbols), -1)
    window_at[block.windows] = block.windows
    # Induced sorting takes one step per byte in a run of equal bytes, so keep runs in adjacent segments separate.
    delimited = np.insert(block.symbols, block.offsets[1:], _INVALID_UTF8_BYTE)
    sorted_windows = np.insert(window_at, block.offsets[1:], -1)[
        suffix_array(delimited, length)
    ]
    sorted_windows = sorted_windows[sorted_windows >= 0]

    group_offsets = get_run_offsets(
        build_lcp_array(block.symbols, sorted_windows, length) < length
    )
    positions = block.places[sorted_windows]
    earliest = np.repeat(
        np.minimum.reduceat(positions, group_offsets[:-1]), np.diff(group_offsets)
    )
    return merge_consecutive_windows(
        np.sort(sorted_windows[positions > earliest]), length
    )


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all non-empty suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted directly, and placed at the end of their
    first byte's bucket. A left-to-right scan of the buckets then induces the L-type suffixes from their successors.
    """
    deltas = np.diff(data.astype(np.int16), append=np.int16(-1))
    run_ends = np.flatnonzero(deltas)
    is_s_type = np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))

    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        np.argsort(
            _get_prefix_windows(data, depth)[s_suffixes].view(f"S{depth}").ravel(),
            kind="stable",
        )
    ]
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[expand_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    next_free = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce_from(successors: np.ndarray) -> None:
        l_suffixes = successors[follows_l_type[successors]] - 1
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[expand_ranges(next_free, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < (filled_end := next_free[byte]):
            induce_from(suffixes[cursor:filled_end])
            cursor = filled_end
        induce_from(suffixes[cursor : bucket_offsets[byte + 1]])
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with the previous one, capped at `depth` bytes."""
    prefixes = _get_prefix_windows(data, depth + 1)
    lcp = np.zeros(len(suffixes), np.int64)
    for batch_start in range(1, len(suffixes), _ROWS_PER_COMPARISON):
        batch = prefixes[suffixes[batch_start - 1 : batch_start + _ROWS_PER_COMPARISON]]
        is_mismatch = batch[1:] != batch[:-1]
        is_mismatch[:, depth] = True
        lcp[batch_start : batch_start + _ROWS_PER_COMPARISON] = is_mismatch.argmax(
            axis=1
        )
    return np.minimum(lcp, len(data) - np.maximum(suffixes, np.roll(suffixes, 1)))


def _get_prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)
