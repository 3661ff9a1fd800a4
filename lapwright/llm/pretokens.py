"""Pre-tokenization: split text into the substrings that a byte-level tokenizer encodes independently.

A corpus has far fewer distinct pre-tokens than words, so the operators split whole batches with vectorized operations
and encode each distinct pre-token only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, normalizers

from lapwright.llm.arrays import (
    TextArray,
    mark_run_starts,
    expand_ranges,
    lengths_to_offsets,
)

# The split regex that `pre_tokenize` implements, as published with byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger than other chunk sizes, because bigger chunks have a lower share of distinct pre-tokens.
ENCODE_CHUNK_BYTES = 2 << 20

EncodeFn = Callable[[bytes], list[int]]

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PLACEHOLDERS = {
    r"\s": " ",
    r"\p{L}": "a",
    r"\p{N}": "0",
    r"[^\s\p{L}\p{N}]": "!",
}
_MAX_CACHE_ENTRIES = 400_000


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: `numbers` indexes into `distinct`, and `offsets` delimits each text's indices."""

    distinct: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray


def pre_tokenize(texts: TextArray, special_tokens: Sequence[bytes] = ()) -> PreTokens:
    """Split each text according to `SPLIT_PATTERN`. Special tokens are matched first and never split."""
    special_spans = _find_occurrences(texts, special_tokens)
    is_char_start = texts.data >> 6 != 0b10
    is_char_start[texts.offsets[texts.offsets < len(texts.data)]] = True
    char_offsets = np.flatnonzero(np.append(is_char_start, True))
    boundaries = np.searchsorted(char_offsets, np.union1d(texts.offsets, special_spans))
    first_bytes = texts.data[char_offsets[:-1]]
    char_classes = _classify_characters(texts, char_offsets)

    # Each run of one character class is a pre-token. The last whitespace character before a run is prepended
    # to it if it is a space, and otherwise becomes its own pre-token.
    is_token_start = np.append(mark_run_starts(char_classes), True)
    last_whitespace = np.append(
        (char_classes[:-1] == ord(" ")) & (char_classes[1:] != ord(" ")), False
    )
    last_whitespace[boundaries - 1] = False
    last_whitespace = np.flatnonzero(last_whitespace)
    is_token_start[last_whitespace] = is_token_start[boundaries] = True
    is_token_start[last_whitespace + 1] = first_bytes[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(is_token_start[:-1] & (first_bytes == ord("'")))
    remaining_chars = (
        boundaries[np.searchsorted(boundaries, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[first_bytes[matches + offset] == letter]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    starts, ends = np.searchsorted(char_offsets, special_spans).T
    is_token_start[expand_ranges(starts + 1, ends - starts - 1)] = False
    token_offsets = char_offsets[is_token_start]
    encoded = TextArray(texts.data, token_offsets).to_arrow().dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, texts.offsets),
    )


def _find_occurrences(texts: TextArray, strings: Sequence[bytes]) -> np.ndarray:
    data, spans = texts.data.tobytes(), []
    if any(string in data for string in strings):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        )
        for start, end in zip(texts.offsets, texts.offsets[1:]):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_characters(texts: TextArray, char_offsets: np.ndarray) -> np.ndarray:
    """Map each character, given by its byte offset, to its placeholder in `_CHAR_CLASS_PLACEHOLDERS`.

    Uses the `tokenizers` library's own regex engine, since engines differ on recent additions to Unicode.
    """
    normalizer = normalizers.Sequence(
        [
            normalizers.Replace(Regex(pattern), placeholder)
            for pattern, placeholder in _CHAR_CLASS_PLACEHOLDERS.items()
        ]
    )

    def classify(characters: Sequence[bytes]) -> np.ndarray:
        text = "".join(
            character.decode(errors="replace")[0] for character in characters
        )
        return np.frombuffer(normalizer.normalize_str(text).encode(), np.uint8)

    first_bytes = texts.data[char_offsets[:-1]]
    char_classes = classify([bytes([byte]) for byte in range(256)])[first_bytes]
    non_ascii = np.flatnonzero(first_bytes > 127)
    encoded = (
        texts.excerpts(char_offsets[non_ascii], char_offsets[non_ascii + 1])
        .to_arrow()
        .dictionary_encode()
    )
    char_classes[non_ascii] = classify(encoded.dictionary.to_pylist())[
        encoded.indices.to_numpy()
    ]
    return char_classes


class BatchEncoder:
    """Encodes batches of texts with a per-pre-token function, keeping its results in a bounded cache.

    Uncached pre-tokens are encoded in sorted order, so that the function can reuse its work on common prefixes.
    """

    def __init__(self, encode_fn: EncodeFn, special_tokens: Sequence[bytes] = ()):
        self._encode = encode_fn
        self._special = special_tokens
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts as little-endian int32, and each text's offset."""
        pre_tokens = pre_tokenize(texts, self._special)
        cache = self._known
        distinct = pre_tokens.distinct.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > _MAX_CACHE_ENTRIES:
            cache.clear()
        for pre_token in sorted(
            pre_token for pre_token in distinct if pre_token not in cache
        ):
            ids = self._encode(pre_token)
            cache[pre_token] = pack(f"<{len(ids)}i", *ids)
        lookup_table = TextArray.of(
            pa.array([cache[pre_token] for pre_token in distinct], pa.binary())
        )
        starts = (lookup_table.offsets // 4)[pre_tokens.numbers]
        counts = (np.diff(lookup_table.offsets) // 4)[pre_tokens.numbers]
        return (
            lookup_table.data.view("<i4")[expand_ranges(starts, counts)],
            lengths_to_offsets(counts)[pre_tokens.offsets],
        )


def read_vocabulary_file(filename: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a vocabulary file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.

    The file is read once on the driver, and its content is serialized with the tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()


class ByteLevelTokenizer:
    """A byte-level tokenizer loaded from the JSON format of the `tokenizers` library, which also applies the merges."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        uses_split_pattern = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        has_unsupported_options = any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if not uses_split_pattern or alters_text or has_unsupported_options:
            raise ValueError(
                "The tokenizer must split by SPLIT_PATTERN and leave the text as it is"
            )
        self._definition = definition
        self.special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

    def encoder(self) -> EncodeFn:
        """Load the model and return a function that encodes one pre-token or special token to token ids."""
        model = Tokenizer.from_buffer(self._definition).model
        special_tokens = self.special
        # The vocabulary maps printable bytes to themselves, and all other bytes to code points from 256 up.
        non_printable = [
            byte
            for byte in range(256)
            if byte <= 32 or 127 <= byte <= 160 or byte == 173
        ]
        byte_to_unicode = {
            byte: 256 + index for index, byte in enumerate(non_printable)
        }

        def encode(pre_token: bytes) -> list[int]:
            if pre_token in special_tokens:
                return [special_tokens[pre_token]]
            return [
                token.id
                for token in model.tokenize(
                    pre_token.decode("latin-1").translate(byte_to_unicode)
                )
            ]

        return encode
