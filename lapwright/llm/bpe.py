"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each prefix therefore has exactly one valid last token: the one that forms a valid pair with the last token of the
bytes before it. Storing these lets any prefix be encoded by backtracking. Appends process only the new bytes, and
edits reuse the unchanged prefix (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache, partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from lapwright.llm.arrays import (
    TextArray,
    flatten_lists,
    list_array,
    chunk_by_size,
    struct_array,
    chunk_by_text_bytes,
)
from lapwright.llm.corpus import make_arrow_udf, text_or_empty, with_struct_fields
from lapwright.llm.pretokens import ENCODE_CHUNK_BYTES, BatchEncoder

Ranks = Mapping[bytes, int]

# A space followed by a visible ASCII character always starts a pre-token, regardless of context.
_FIRST_SAFE_CUT = re.compile(r"(?= [!-~])|\Z")
_LAST_SAFE_CUT = re.compile(r"(?s).*(?= [!-~])|")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` vocabulary. Each line holds a base64 token and its rank, which is also its token id."""
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    return ranks


class PrefixTable:
    """Incremental BPE encoder that stores the last token of every prefix. Supports append and truncate."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._longest = max(map(len, ranks))
        self._beginnings = {
            token[:length] for token in ranks for length in range(1, len(token) + 1)
        }
        self._endings = cache(partial(_find_suffix_tokens, ranks))
        self._valid = lru_cache(1 << 18)(partial(_is_valid_token_pair, ranks))
        self._data, self._last = b"", [b""]

    def append(self, new_bytes: bytes) -> None:
        """Append bytes and select the last token of each new prefix from its suffix tokens."""
        self._data += new_bytes
        data = self._data
        last_tokens = self._last
        token_prefixes = self._beginnings
        find_suffix_tokens = self._endings
        is_valid_pair = self._valid
        start = max(len(last_tokens) - self._longest, 0)
        for end in range(len(last_tokens), len(data) + 1):
            while (suffix := data[start:end]) not in token_prefixes:
                start += 1
            for token in find_suffix_tokens(suffix):
                if is_valid_pair(last_tokens[-len(token)], token):
                    last_tokens.append(token)
                    break

    def truncate(self, length: int) -> None:
        """Keep only the first `length` bytes."""
        self._data = self._data[:length]
        del self._last[length + 1 :]

    def ids(self) -> list[int]:
        """Return the token ids of the buffered bytes."""
        ids, end = [], len(self._data)
        while end:
            ids.append(self._ranks[self._last[end]])
            end -= len(self._last[end])
        return ids[::-1]

    def encode(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token, reusing the table entries for the prefix it shares with the previous one.

        As in tiktoken, a pre-token found in the vocabulary is a single token even if no merge sequence produces it.
        """
        if pretoken in self._ranks:
            return [self._ranks[pretoken]]
        prefix_length = 0
        for new_byte, old_byte in zip(pretoken, self._data):
            if new_byte != old_byte:
                break
            prefix_length += 1
        self.truncate(prefix_length)
        self.append(pretoken[prefix_length:])
        return self.ids()


def _find_suffix_tokens(ranks: Ranks, tail: bytes) -> tuple[bytes, ...]:
    return tuple(tail[start:] for start in range(len(tail)) if tail[start:] in ranks)


def _is_valid_token_pair(ranks: Ranks, left: bytes, right: bytes) -> bool:
    """Check whether BPE encodes `left + right` as exactly these tokens. `left` is empty at the start of the input."""
    combined = left + right
    boundaries = list(range(len(combined) + 1))
    while len(boundaries) > 2 and len(left) in boundaries:
        merge_ranks = [
            ranks.get(combined[start:end], inf)
            for start, end in zip(boundaries, boundaries[2:])
        ]
        if (min_rank := min(merge_ranks)) == inf:
            break
        del boundaries[merge_ranks.index(min_rank) + 1]
    return set(boundaries) == {0, len(left), len(combined)}


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add or replace `token_ids` with the encoding of each full text, without special tokens.

    Rows are encoded independently, so duplicates and null document ids are preserved. Null or empty text has no tokens.
    """
    return docs.withColumn(
        "token_ids",
        make_arrow_udf(partial(_encode_batches, ranks), "array<int>")(text_or_empty()),
    )


def decode_ids(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null decodes to empty bytes; an unknown id fails the job."""
    return encoded_df.withColumn(
        "decoded",
        make_arrow_udf(partial(_decode_batches, ranks), "binary")("token_ids"),
    )


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Fuse `encode_texts` and `decode_ids` into one UDF, so each task uses one Python worker instead of two."""

    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_lookup = _build_token_lookup(ranks)
        for ids in _encode_batches(ranks, columns):
            yield struct_array(
                token_ids=ids, decoded=_concat_token_bytes(token_lookup, ids)
            )

    return with_struct_fields(
        docs,
        make_arrow_udf(round_trip, "token_ids array<int>, decoded binary")(
            text_or_empty()
        ),
    )


def _encode_batches(ranks: Ranks, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    encoder = BatchEncoder(PrefixTable(ranks).encode)
    for texts in columns:
        for chunk in chunk_by_text_bytes(texts, ENCODE_CHUNK_BYTES):
            ids, offsets = encoder(TextArray.of(texts[chunk]))
            yield list_array(offsets, ids)


def _decode_batches(ranks: Ranks, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    token_lookup = _build_token_lookup(ranks)
    for id_lists in columns:
        for chunk in chunk_by_size(np.diff(flatten_lists(id_lists)[1]) + 1):
            yield _concat_token_bytes(token_lookup, id_lists[chunk])


def _concat_token_bytes(
    token_lookup: pa.BinaryArray, id_lists: pa.Array
) -> pa.BinaryArray:
    ids, offsets = flatten_lists(id_lists)
    if (tokens := token_lookup.take(ids)).null_count:
        raise ValueError("Some ids are not in the vocabulary")
    token_bytes = TextArray.of(tokens)
    return TextArray(token_bytes.data, token_bytes.offsets[offsets]).to_arrow()


def apply_edits(
    encoded_df: DataFrame, ranks: Ranks, start: Column, end: Column, replacement: Column
) -> DataFrame:
    """Replace the code points from `start` to `end` in each `text` and incrementally update its `token_ids`.

    Only the words around the edit are re-encoded. A null position defaults to the end of the text, so the edit is an
    append when both are null. A null text or replacement is treated as empty.
    """

    def edit_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(PrefixTable(ranks).encode)
        token_lengths = np.diff(TextArray.of(_build_token_lookup(ranks)).offsets)

        def edit_row(head: str, new: str, tail: str, ids: list[int]) -> dict:
            left = _LAST_SAFE_CUT.match(head).end()
            right = _FIRST_SAFE_CUT.search(tail).start()
            offsets = np.append(0, np.cumsum(token_lengths[ids]))
            bytes_before = len(head[:left].encode())
            bytes_after = len(tail[right:].encode())
            token_start, token_end = np.searchsorted(
                offsets, [bytes_before, offsets[-1] - bytes_after]
            )
            new_ids, _ = encoder(
                TextArray.of(pa.array([head[left:] + new + tail[:right]]))
            )
            return {
                "text": head + new + tail,
                "token_ids": ids[:token_start] + new_ids.tolist() + ids[token_end:],
            }

        result_type = pa.struct(
            {"text": pa.string(), "token_ids": pa.list_(pa.int32())}
        )
        for edits in columns:
            for row in edits:
                yield pa.array([edit_row(**row.as_py())], result_type)

    text = text_or_empty()
    start, end = (coalesce(position, F.length(text)) for position in (start, end))
    edit_args = struct(
        F.left(text, start).alias("head"),
        coalesce(replacement, lit("")).alias("new"),
        F.right(text, F.length(text) - greatest(start, end)).alias("tail"),
        col("token_ids").alias("ids"),
    )
    return with_struct_fields(
        encoded_df,
        make_arrow_udf(edit_batches, "text string, token_ids array<int>")(edit_args),
    )


def _build_token_lookup(ranks: Ranks) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
