"""Executor-side NumPy and Arrow helpers for text buffers, word splitting, hashing and ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so tasks process it in chunks of this size.
CHUNK_BYTES = 1 << 19

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mixed(left * _GOLDEN_RATIO_64 + right)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, using prefix doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size = current_size + step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each position to the index of the segment that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate them in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0, and uint64 hashes wrap modulo 2 ** 64."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    return np.diff(
        np.concatenate([np.zeros(1, dtype), np.cumsum(values, dtype=dtype)])[offsets]
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[get_run_offsets(is_new_span)[1:] - 1]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def chunk_by_size(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices of roughly `target_size` in total. Rows are never split."""
    boundaries = get_run_offsets(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def chunk_by_text_bytes(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Apply `chunk_by_size` to text byte lengths. A fixed per-row overhead also caps the rows per chunk."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 256, target_bytes)


@dataclass(frozen=True)
class TextArray:
    """Byte strings stored in one contiguous buffer. String `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextArray:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextArray:
        """Copy the given byte ranges of `data` into a new `TextArray`."""
        return TextArray(
            self.data[expand_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def numbered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Dictionary-encode sorted, disjoint ranges of `data`. Ranges share an id if and only if their bytes match."""
        with_gaps = TextArray(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        ).to_arrow()
        return (
            with_gaps.take(np.arange(0, len(with_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    def octets(self) -> np.ndarray:
        """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each given range of `data`. Hashes are deterministic across tasks."""
        block_counts = (ends - starts + 7) >> 3
        relative_offsets = 8 * expand_ranges(np.zeros_like(starts), block_counts)
        block_starts = np.repeat(starts, block_counts) + relative_offsets
        remaining = np.repeat(ends, block_counts) - block_starts
        blocks = self.octets()[block_starts] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        return sum_segments(
            mixed(blocks + remaining.astype(np.uint64) * _GOLDEN_RATIO_64),
            lengths_to_offsets(block_counts),
        )

    def words(self) -> WordSpans:
        """Split each string on ASCII whitespace and return the word spans."""
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a `TextArray`. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextArray]]:
    """Yield size-bounded chunks of the record batches, each paired with its `text` column as a `TextArray`."""
    for batch in batches:
        for chunk in chunk_by_text_bytes(batch["text"], target_bytes):
            yield batch[chunk], TextArray.of(batch["text"][chunk])
