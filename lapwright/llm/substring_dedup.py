"""Word-level substring deduplication using relative Lempel-Ziv parsing.

Follows Kuruppu, Puglisi and Zobel (2010), with the earlier part of the corpus as the reference.
`passages` partitions that reference into blocks and routes each document segment to every block in which it can
match. Blocks that share no anchor with a segment could yield only short factors, so they are safe to skip.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapwright.llm.arrays import mark_run_starts, mixed, get_run_offsets, hash_windows
from lapwright.llm.passages import (
    HOT_KEY_THRESHOLD,
    Block,
    RepeatSearchConfig,
    WordSymbols,
    remove_repeats,
)


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every word covered by an n-gram of `min_words` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document id, then by start
    position. N-grams never cross documents, may overlap, and are matched against the original input. Adds `n_words`,
    `n_removed`, `removed_spans` (in words) and `kept_text`, in which the remaining words keep their whitespace.
    Existing columns with these names are replaced, and all others are preserved.

    A null text is treated as empty. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Rows with a null id are excluded from matching and keep their full text.
    A phrase with more than `hot_key_threshold` occurrences is spread across tasks, which does not affect the result.
    """
    deduplicated_df = remove_repeats(
        docs,
        RepeatSearchConfig(WordSymbols, min_words, long_factors, hot_key_threshold),
        "kept_text",
    )
    return deduplicated_df.withColumn("kept_text", col("kept_text").cast("string"))


def long_factors(block: Block, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of factors of at least `min_words` words, vectorising the parse across a block's segments.

    The parser skips literals up to the next n-gram with an earlier occurrence in the index, and greedily extends that
    match. A repeat may cross the end of the factor, so parsing resumes at the first n-gram that crosses it.
    """
    candidates, sources = _build_reference_index(block, min_words)
    next_match = np.append(candidates, len(block.symbols))
    cursors = block.offsets[:-1]
    segment_ends = block.offsets[1:]
    factors = []
    while len(cursors):
        match_indices = np.searchsorted(candidates, cursors)
        is_active = next_match[match_indices] < segment_ends
        match_indices = match_indices[is_active]
        segment_ends = segment_ends[is_active]
        starts = candidates[match_indices]
        source_starts = sources[match_indices]
        source_segment_ends = block.offsets[
            np.searchsorted(block.offsets, source_starts, "right")
        ]
        lengths = _compute_match_lengths(
            block.symbols,
            starts,
            source_starts,
            np.minimum(segment_ends - starts, source_segment_ends - source_starts),
        )
        factors.append(np.stack([starts, starts + lengths])[:, lengths >= min_words])
        cursors = starts + np.maximum(lengths - min_words + 1, 1)
    starts, ends = np.concatenate(factors, axis=1)
    sort_order = np.argsort(starts)
    return starts[sort_order], ends[sort_order]


def _build_reference_index(
    block: Block, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose n-gram hash also occurs earlier, and the earliest such position for each."""
    hashes = hash_windows(mixed(block.symbols.astype(np.uint64)), min_words)[
        block.windows
    ]
    sort_order = np.argsort(hashes)
    group_offsets = get_run_offsets(mark_run_starts(hashes[sort_order]))
    earliest = np.empty_like(block.windows)
    earliest[sort_order] = np.repeat(
        np.minimum.reduceat(block.windows[sort_order], group_offsets[:-1]),
        np.diff(group_offsets),
    )
    has_source = block.places[earliest] < block.places[block.windows]
    return block.windows[has_source], earliest[has_source]


def _compute_match_lengths(
    symbols: np.ndarray,
    target_starts: np.ndarray,
    source_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the match length for each pair of starts, up to `max_lengths`. The comparison window doubles each pass."""
    lengths, active, window_size = (
        np.zeros_like(max_lengths),
        np.arange(len(max_lengths)),
        32,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(window_size)
        left, right = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (target_starts, source_starts)
        )
        n_matched = np.logical_and.accumulate(
            (left == right) & (offsets < max_lengths[active, None]), axis=1
        ).sum(axis=1)
        lengths[active] += n_matched
        active, window_size = active[n_matched == window_size], 2 * window_size
    return lengths
