"""Distributed exact substring deduplication: co-locate candidate passages, then remove the repeated spans.

Exact substring search needs identical windows in the same task, but the corpus does not fit in one task. Each window
is therefore keyed by an anchor: a content-defined substring of about half its length. Identical windows have identical
anchors, and adjacent windows usually share one (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).

1. Count anchors across the corpus. A window with a unique anchor cannot repeat, so its text is not shuffled for search.
2. Group the remaining windows by the location of their anchor's first occurrence. Adjacent windows usually map to the
   same group, so they are shuffled as long segments. A task searches a few complete groups at a time, as one `Block`.
3. Salt hot anchors across several groups to handle skew. The first occurrences in each group are compared in another
   pass, with the whole window as the anchor, until no hot anchors remain. No window is dropped, and group sizes stay
   bounded.

Hashes are only used to select candidates. The search itself compares symbols.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from lapwright.llm.arrays import (
    TextArray,
    mark_run_starts,
    expand_ranges,
    flatten_lists,
    list_array,
    mixed,
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_by_size,
    get_run_offsets,
    struct_array,
    sum_segments,
    iter_text_chunks,
    merge_spans,
    hash_windows,
)
from lapwright.llm.corpus import (
    make_arrow_udf,
    document_id,
    get_unused_column_name,
    select_id_and_text,
    store,
    text_or_empty,
    with_struct_fields,
)
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import union_all
from lapwright.session import work_scope

HOT_KEY_THRESHOLD = 256

# Log2 of the number of document symbols that map to one group, and of the approximate maximum windows per segment.
_PLACE_BITS, _SEGMENT_BITS = 10, 12
_CHUNK_SYMBOLS = 1 << 19
_PASSAGE_SCHEMA = "doc_id long, variant long, origin long, text binary"


class ByteSymbols:
    """A view of texts as byte sequences."""

    name = "bytes"
    lookahead = 8

    def __init__(self, texts: TextArray):
        self.texts, self.offsets = texts, texts.offsets

    def numbers(self) -> np.ndarray:
        """Return an integer id per symbol. Ids are equal if and only if the symbols are equal."""
        return self.texts.data

    def priorities(self) -> np.ndarray:
        """Return a hash of the `lookahead` symbols starting at each position."""
        return mixed(self.texts.octets())

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a hash of the `length` symbols at each start position."""
        return self.texts.hashes(starts, starts + length)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges."""
        return starts, ends


class WordSymbols:
    """A view of texts as word sequences, with the `ByteSymbols` interface. Byte ranges include trailing whitespace."""

    name = "words"
    lookahead = 1

    def __init__(self, texts: TextArray):
        self.texts, self.words = texts, texts.words()
        self.offsets = self.words.offsets

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self.texts.hashes(self.words.starts, self.words.ends)

    def numbers(self) -> np.ndarray:
        return self.texts.numbered(self.words.starts, self.words.ends)

    def priorities(self) -> np.ndarray:
        return self._word_hashes

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return hash_windows(self._word_hashes, length)[starts]

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_starts = np.append(self.words.starts, len(self.texts.data))
        text_ends = self.texts.offsets[np.searchsorted(self.offsets, starts, "right")]
        return word_starts[starts], np.minimum(word_starts[ends], text_ends)


Symbols = ByteSymbols | WordSymbols


@dataclass(frozen=True)
class Block:
    """Document segments concatenated in corpus order and delimited by `offsets`.

    `places` is the corpus-order sort key of each position; copies of a symbol from overlapping segments share a key.
    `windows` holds the start positions of the windows that fit entirely within one segment.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for the repeated substring search.

    `find` takes a block and the window size. It returns sorted spans of the block that contain exactly the windows
    that also occur earlier in the corpus. `crowd` is the count above which an anchor is salted as a hot key.
    """

    unit: type[Symbols]
    window: int
    find: Callable[[Block, int], tuple[np.ndarray, np.ndarray]]
    crowd: int = HOT_KEY_THRESHOLD

    def __post_init__(self):
        if self.window < 2 or self.crowd < 2:
            raise ValueError("window and crowd must be at least 2")


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig, output_col: str
) -> DataFrame:
    """Add each text's symbol count, `n_removed`, `removed_spans`, and the deduplicated bytes as `output_col`."""
    with work_scope() as keep:
        spans = _find_repeated_spans(docs, config).groupBy("doc_id", "variant")
        spans_by_doc = spans.agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
        stored_spans = keep(store(spans_by_doc)[0])

    def deduplicate_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows, texts in iter_text_chunks(
            map(pa.RecordBatch.from_struct_array, columns)
        ):
            yield _remove_spans(config.unit(texts), rows["spans"], output_col)

    temp_col = get_unused_column_name(docs)
    repeats, text = col(temp_col), text_or_empty()
    join_condition = (document_id() == repeats["doc_id"]) & (
        xxhash64(text) == repeats["variant"]
    )
    joined = docs.join(
        _hint_shuffle_hash(stored_spans.select(struct("*").alias(temp_col))),
        join_condition,
        "left",
    )
    fields = f"n_{config.unit.name} long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    udf_input = struct(text.alias("text"), repeats["spans"].alias("spans"))
    return with_struct_fields(
        joined,
        make_arrow_udf(deduplicate_batches, f"{fields}, {output_col} binary")(
            udf_input
        ),
    ).drop(temp_col)


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on per-document lists, which avoids sorting the texts.

    The lists are unsafe to broadcast: they grow with the corpus and are far larger than their size on disk.
    """
    return df.hint("shuffle_hash")


def _find_repeated_spans(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return possibly overlapping spans covering all windows that also occur earlier in the corpus.

    `variant` is a text hash that distinguishes texts sharing a `doc_id`.
    """
    passages = select_id_and_text(docs).filter(isnotnull("doc_id"))
    passages = passages.select(
        "doc_id", xxhash64("text").alias("variant"), expr("0L AS origin"), "text"
    )
    stride = max((config.window - config.unit.lookahead + 1) // 2, 1)
    spans = []
    while True:
        routes = _route_candidate_ranges(
            _extract_anchors(passages, config, stride), config.crowd
        )
        results, metrics = store(
            _search_segments(_extract_segments(passages, routes, config), config),
            undecided=count("text"),
        )
        spans.append(
            results.filter(isnull("text")).select(
                "doc_id", "variant", col("origin").alias("start"), "end"
            )
        )
        if not metrics["undecided"]:
            return union_all(spans)
        passages = results.filter(isnotnull("text")).drop("end")
        stride = 1


def _extract_anchors(
    passages: DataFrame, config: RepeatSearchConfig, stride: int
) -> DataFrame:
    """Return one row per run of windows sharing an anchor: its `start`, length (`windows`) and anchor hash (`key`)."""

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            for chunk_offsets, symbols in _iter_symbol_chunks(
                config.unit(texts), config.window
            ):
                row_indices, starts, window_counts, keys = _find_anchor_runs(
                    symbols, config.window, stride
                )
                passage_cols = {
                    name: rows[name].take(row_indices) for name in ("doc_id", "origin")
                }
                yield pa.record_batch(
                    {
                        "key": keys,
                        **passage_cols,
                        "start": starts + chunk_offsets[row_indices],
                        "windows": window_counts,
                    }
                )

    return passages.drop("variant").mapInArrow(
        sample_anchors, "key long, doc_id long, origin long, start long, windows long"
    )


def _iter_symbol_chunks(
    symbols: Symbols, window_size: int
) -> Iterator[tuple[np.ndarray, Symbols]]:
    """Yield pairs of the chunk's symbol offset within each text and the chunk itself.

    Each window appears in exactly one chunk, and chunk size is bounded even for a very large text.
    """
    texts, size = symbols.texts, symbols.offsets[-1]
    for start in range(0, size - window_size + 1, _CHUNK_SYMBOLS):
        end = min(start + _CHUNK_SYMBOLS + window_size - 1, size)
        chunk = symbols
        if end - start < size:
            (byte_start, _), (_, byte_end) = symbols.byte_ranges(
                np.array([start, end - 1]), np.array([start + 1, end])
            )
            chunk = type(symbols)(
                TextArray(
                    texts.data[byte_start:byte_end],
                    np.clip(texts.offsets, byte_start, byte_end) - byte_start,
                )
            )
        yield np.maximum(start - symbols.offsets, 0), chunk


def _find_anchor_runs(
    symbols: Symbols, window_size: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start within the text, length and anchor hash of each run of windows sharing an anchor."""
    offsets = symbols.offsets
    anchor_positions = _find_anchor_positions(symbols, stride)[
        : offsets[-1] - window_size + 1
    ]
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_run_start = mark_run_starts(anchor_positions)
    boundaries = np.concatenate([offsets, start_limits])
    is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    run_offsets = get_run_offsets(is_run_start)
    row_indices = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
    in_bounds = run_offsets[:-1] < start_limits[row_indices]
    row_indices = row_indices[in_bounds]
    run_starts = run_offsets[:-1][in_bounds]
    keys = symbols.hashes(anchor_positions[run_starts], window_size - stride + 1).view(
        np.int64
    )
    return (
        row_indices,
        run_starts - offsets[row_indices],
        np.diff(run_offsets)[in_bounds],
        keys,
    )


def _find_anchor_positions(symbols: Symbols, stride: int) -> np.ndarray:
    """Return each window's anchor position, offset by the argmin of its first `2 * stride` priorities mod `stride`."""
    positions = np.arange(symbols.offsets[-1])
    if stride == 1:
        return positions
    rolling_min = symbols.priorities().view(np.int64) << 32 | positions
    width = 1
    while width < 2 * stride:
        step = min(width, 2 * stride - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    rolling_min &= 0xFFFFFFFF
    return rolling_min - stride * (
        rolling_min >= positions[stride : stride + len(rolling_min)]
    )


def _route_candidate_ranges(anchors: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Return each passage's ranges of candidate duplicate windows, with the shuffle group of each range."""
    position_bucket = shiftleft("doc_id", 16).bitwiseXOR(
        shiftright(col("origin") + col("start"), _PLACE_BITS)
    )
    repeated_anchors = (
        anchors.groupBy("key")
        .agg(count("*").alias("copies"), F.min(position_bucket).alias("home"))
        .filter("copies > 1")
    )
    # Round up to a power of two so that adjacent anchors with similar counts get the same salt.
    num_salts = F.pow(
        2, ceil(log2(greatest(col("copies") / hot_key_threshold, lit(1))))
    ).cast("long")
    routed = lookup_join(anchors, repeated_anchors, ["key"], "inner").select(
        "doc_id",
        "origin",
        "start",
        "windows",
        shiftright("start", _SEGMENT_BITS).alias("stretch"),
        xxhash64("home", pmod(xxhash64(position_bucket), num_salts)).alias("group"),
        (num_salts > 1).alias("salted"),
    )
    partition_cols = ["doc_id", "origin", "stretch", "group", "salted"]
    end = col("start") + col("windows")
    island_id = end - F.sum("windows").over(
        Window.partitionBy(*partition_cols).orderBy("start")
    )
    islands = routed.withColumn("skipped", island_id).groupBy(
        *partition_cols, "skipped"
    )
    ranges = islands.agg(
        F.min("start").alias("start"), F.max(end).alias("end")
    ).groupBy("doc_id", "origin")
    return ranges.agg(
        collect_list(struct("start", "end", "group", "salted")).alias("routes")
    )


def _extract_segments(
    passages: DataFrame, routes: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Extract the text of each routed range as a passage tagged with its `group`."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            symbols = config.unit(texts)
            ranges, offsets = flatten_lists(rows["routes"])
            row_indices = offsets_to_parent_indices(offsets)
            starts = symbols.offsets[row_indices] + ranges.field("start").to_numpy()
            ends = (
                symbols.offsets[row_indices]
                + ranges.field("end").to_numpy()
                + config.window
                - 1
            )
            # Texts that share an id also share their routes, so a range may extend past the end of a text.
            ends = np.minimum(ends, symbols.offsets[row_indices + 1])
            has_full_window = ends - starts >= config.window
            routing_cols = {
                name: ranges.field(name).filter(has_full_window)
                for name in ("group", "salted")
            }
            yield pa.record_batch(
                _slice_passages(
                    rows, symbols, starts[has_full_window], ends[has_full_window]
                )
                | routing_cols
            )

    # Materialize the routes to free the anchors' shuffle files before the texts are shuffled.
    candidates = passages.join(
        _hint_shuffle_hash(store(routes)[0]), ["doc_id", "origin"]
    )
    return candidates.mapInArrow(
        slice_segments, f"{_PASSAGE_SCHEMA}, group long, salted boolean"
    )


def _search_segments(segments: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return repeated spans (`origin` to `end`, with null text) and the salted passages that need another pass."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_group(batches):
            rows = rows.sort_by(
                [(name, "ascending") for name in ("doc_id", "variant", "origin")]
            )
            symbols = config.unit(TextArray.of(rows["text"]))
            block = _block(rows, symbols, config.window)
            starts, ends = config.find(block, config.window)

            is_undecided = np.repeat(
                rows["salted"].to_numpy(zero_copy_only=False), np.diff(block.offsets)
            )
            is_undecided[expand_ranges(starts, ends - starts - config.window + 1)] = (
                False
            )
            undecided_starts = block.windows[is_undecided[block.windows]]
            for (span_starts, span_ends), with_text in ((starts, ends), False), (
                merge_consecutive_windows(undecided_starts, config.window),
                True,
            ):
                passage_cols = _slice_passages(
                    rows, symbols, span_starts, span_ends, with_text
                )
                yield pa.record_batch(
                    passage_cols
                    | {"end": passage_cols["origin"] + span_ends - span_starts}
                )

    grouped = segments.repartition("group").distinct().sortWithinPartitions("group")
    return grouped.mapInArrow(search_batches, f"{_PASSAGE_SCHEMA}, end long")


def merge_consecutive_windows(
    starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run of consecutive windows into a single span."""
    run_starts, run_ends = merge_spans(starts, starts + 1)
    return run_starts, run_ends + window_size - 1


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group is split across batches. The input must be sorted by group."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        group_offsets = get_run_offsets(mark_run_starts(rows["group"].to_numpy()))
        *complete_chunks, last_chunk = chunk_by_size(
            sum_segments(pc.binary_length(rows["text"]).to_numpy(), group_offsets)
        )
        yield from (
            rows[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in complete_chunks
        )
        pending = rows[group_offsets[last_chunk.start] :]
    if pending is not None:
        yield pending


def _block(rows: pa.RecordBatch, symbols: Symbols, window_size: int) -> Block:
    lengths = np.diff(symbols.offsets)
    doc_ranks = np.cumsum(
        mark_run_starts(rows["doc_id"].to_numpy(), rows["variant"].to_numpy())
    )
    corpus_positions = expand_ranges(
        (doc_ranks << 32) + rows["origin"].to_numpy(), lengths
    )
    return Block(
        symbols.numbers(),
        symbols.offsets,
        corpus_positions,
        expand_ranges(symbols.offsets[:-1], lengths - window_size + 1),
    )


def _slice_passages(
    rows: pa.RecordBatch,
    symbols: Symbols,
    starts: np.ndarray,
    ends: np.ndarray,
    with_text: bool = True,
) -> dict:
    """Build the passage columns for the given symbol ranges of `rows`."""
    row_indices = np.searchsorted(symbols.offsets, starts, "right") - 1
    text = pa.nulls(len(row_indices), pa.binary())
    if with_text:
        text = symbols.texts.excerpts(*symbols.byte_ranges(starts, ends)).to_arrow()
    origin = (
        rows["origin"].to_numpy()[row_indices] + starts - symbols.offsets[row_indices]
    )
    return {
        "doc_id": rows["doc_id"].take(row_indices),
        "variant": rows["variant"].take(row_indices),
        "origin": origin,
        "text": text,
    }


def _remove_spans(symbols: Symbols, spans: pa.Array, output_col: str) -> pa.StructArray:
    spans, offsets = flatten_lists(spans)
    # Leave a gap between texts so that spans from adjacent texts are not merged.
    padded_offsets = symbols.offsets + np.arange(len(offsets))
    shift = padded_offsets[offsets_to_parent_indices(offsets)]
    starts, ends = merge_spans(
        spans.field("start").to_numpy() + shift, spans.field("end").to_numpy() + shift
    )
    offsets = np.searchsorted(starts, padded_offsets)
    row_indices = offsets_to_parent_indices(offsets)

    texts, (byte_starts, byte_ends) = symbols.texts, symbols.byte_ranges(
        starts - row_indices, ends - row_indices
    )
    run_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(texts.data)]]
        )
    )
    remaining_bytes = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return struct_array(
        **{f"n_{symbols.name}": np.diff(symbols.offsets)},
        n_removed=sum_segments(ends - starts, offsets),
        removed_spans=list_array(
            offsets,
            struct_array(
                start=starts - padded_offsets[row_indices],
                end=ends - padded_offsets[row_indices],
            ),
        ),
        **{
            output_col: TextArray(
                remaining_bytes,
                lengths_to_offsets(
                    np.diff(texts.offsets)
                    - sum_segments(byte_ends - byte_starts, offsets)
                ),
            ).to_arrow()
        },
    )
