"""Quality filters for repetitive text, based on a word-level suffix array of each document.

Adjacent suffixes that share a prefix form longest-common-prefix (LCP) intervals, one for each repeated phrase.
Occurrences of maximal repeats are merged into spans, and a document is rejected if the spans cover too much of it
or if any repeat is too long. Documents are evaluated within their partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapwright.llm.arrays import (
    TextArray,
    WordSpans,
    mark_run_starts,
    list_array,
    offsets_to_parent_indices,
    struct_array,
    sum_segments,
    chunk_by_text_bytes,
    merge_spans,
)
from lapwright.llm.corpus import make_arrow_udf, text_or_empty, with_struct_fields

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_covered_words long, "
    "longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document. Lengths are in words, and percentages are relative to its word count.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in repeats of
    `short_repeat` words or more. In addition, repeats of `long_repeat` words or more, which rarely occur by chance in
    prose, may cover at most `max_covered_percent`, and no repeat may be longer than `max_longest_repeat`.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_repeat_percent: int = 50
    long_repeat: int = 10
    max_covered_percent: int = 35
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full text, replacing any columns of the same names.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`, `n_covered_words`: words in short and in long repeats, including first occurrences;
    - `repeat_spans`: the word ranges covered by long repeats; `longest_repeat`, whose occurrences may overlap;
    - `base_failed`, and `kept`, which is true if every rule passes.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null or empty text has all-zero
    metrics and fails.
    """

    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_text_bytes(texts):
                yield _compute_metrics(TextArray.of(texts[chunk]), rules)

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_coverage = (
        100 * col("n_covered_words") > rules.max_covered_percent * n_words
    )
    exceeds_repeat_length = col("longest_repeat") > rules.max_longest_repeat
    metrics_df = with_struct_fields(
        docs, make_arrow_udf(compute_batch_metrics, _METRICS_SCHEMA)(text_or_empty())
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_coverage | exceeds_repeat_length),
        }
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a sequence whose last symbol is unique.

    Each prefix-doubling pass sorts only the suffixes that are still tied. The ranks from those passes then give each
    suffix's LCP with its predecessor by binary lifting.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int32)
    ranks_by_pass = []
    tied, keys = np.arange(size), symbols
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        depth = 1 << len(ranks_by_pass)
        ranks_by_pass.append(rank.copy())
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * size
            + rank[suffix_array[tied] + depth]
        )

    lcp = np.zeros(size, np.int64)
    shared_prefix_indices = np.flatnonzero(~mark_run_starts(symbols[suffix_array]))
    left = suffix_array[shared_prefix_indices - 1]
    right = suffix_array[shared_prefix_indices]
    for power, ranks in reversed(list(enumerate(ranks_by_pass))):
        step = (ranks[left] == ranks[right]).astype(np.int64) << power
        left, right = left + step, right + step
    lcp[shared_prefix_indices] = right - suffix_array[shared_prefix_indices]
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer repeat, sorted by start.

    The deepest LCP interval around a suffix has the larger of its LCPs with its two neighbours, and cannot be
    extended to the right. It can be extended to the left if the previous text position starts a longer repeat.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, repeat_lengths[starts]


def _compute_metrics(texts: TextArray, rules: QualityRules) -> pa.StructArray:
    words = texts.words()
    # Give each document its own alphabet and sentinel, so they can share a suffix array without cross-document repeats.
    alphabet_size = len(words.starts) + 1
    doc_offsets = words.offsets + np.arange(len(texts) + 1)
    word_ids = np.insert(
        texts.numbered(words.starts, words.ends) + 1, words.offsets[1:], 0
    )
    doc_indices = offsets_to_parent_indices(doc_offsets)
    starts, lengths = find_maximal_repeats(doc_indices * alphabet_size + word_ids)

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.Array]:
        span_starts, span_ends = merge_spans(
            starts[lengths >= min_length], (starts + lengths)[lengths >= min_length]
        )
        offsets = np.searchsorted(span_starts, doc_offsets)
        doc_starts = doc_offsets[doc_indices[span_starts]]
        return sum_segments(span_ends - span_starts, offsets), list_array(
            offsets,
            struct_array(start=span_starts - doc_starts, end=span_ends - doc_starts),
        )

    def count_per_doc(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), texts.offsets))

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths)
    covered_words, spans = compute_coverage(rules.long_repeat)
    return struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_segments(words.ends - words.starts, words.offsets)
        - count_per_doc(texts.data >> 6 == 0b10),
        n_symbols=count_per_doc(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=compute_coverage(rules.short_repeat)[0],
        n_covered_words=covered_words,
        longest_repeat=longest_repeat,
        repeat_spans=spans,
    )


def _count_duplicate_lines(texts: TextArray, words: WordSpans) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, texts.offsets)
    line_keys = np.sort(
        offsets_to_parent_indices(offsets) * len(starts) + texts.numbered(starts, ends)
    )
    return sum_segments(~mark_run_starts(line_keys), offsets)
