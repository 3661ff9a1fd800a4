"""Column expressions for text spans. They use only Spark built-ins and run in near-linear time per text.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise re-evaluate it at each use in a lambda."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def apply_if_nonempty(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the array `items`. If it is empty, return an empty array without evaluating `func`."""
    return let(
        items, lambda array: when(size(array) > 0, func(array)).otherwise(F.array())
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def split_characters(text: Column) -> Column:
    """Split a short string into an array of code points."""
    return split(text, "")


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) so it can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Return the substring from `start` to `end` of `encode_fixed_width` output. Either may be out of bounds."""
    clamped_start = greatest(start, lit(0))
    slice_bytes = substr(
        encoded, 4 * clamped_start + 1, 4 * greatest(end - clamped_start, lit(0))
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(concat(lit(BOM_UTF32_BE), slice_bytes), "UTF-32")


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with a `value`. `pattern` must not match the empty string.

    Spark does not report match offsets, so they are computed as cumulative sums of the match and gap lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)), add
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return apply_if_nonempty(regexp_extract_all(text, lit(pattern), 0), build_spans)


def sort_array_by(items: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort an array in ascending order by the keys that `key_func` returns for each element."""

    def with_sort_keys(item: Column) -> Column:
        return struct(
            *(key.alias(f"key{i}") for i, key in enumerate(key_func(item))),
            item.alias("item"),
        )

    return sort_array(transform(items, with_sort_keys))["item"]


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start and drop those fully contained in another. Spans whose `base` is true are always kept."""

    def prune(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["base"]
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            ),
        )

    return apply_if_nonempty(
        sort_array_by(spans, lambda span: [span["start"], -span["end"], ~span["base"]]),
        prune,
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `kind` placeholder such as `[EMAIL]`. Overlapping spans share the first placeholder."""

    def redact(sorted_spans: Column, max_ends: Column, encoded: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_fixed_width(encoded, prev_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= prev_end, segment)

        suffix = slice_fixed_width(encoded, array_max(max_ends), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_if_needed(sorted_spans: Column) -> Column:
        max_ends_expr = prefix_scan(sorted_spans["end"], greatest)
        redacted = let(
            max_ends_expr,
            lambda max_ends: let(
                encode_fixed_width(text),
                lambda encoded: redact(sorted_spans, max_ends, encoded),
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return let(
        sort_array_by(spans, lambda span: [span["start"], -span["end"]]),
        redact_if_needed,
    )
