"""Brute-force reference implementations of the corpus operators, for rows of `(doc_id, text)`."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby

import tiktoken
from tokenizers import Tokenizer

from lapwright.llm.bpe import parse_ranks
from lapwright.llm.pretokens import SPLIT_PATTERN, read_vocabulary_file
from lapwright.llm.queries import RANKS_FILE, TOKENIZER_FILE


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def windows(symbols, width):
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def flags_to_spans(flags) -> list[tuple[int, int]]:
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def removal_flags(sequences, width) -> list[list[bool]]:
    """Flag each symbol covered by a duplicate of an earlier window. Sequences must be in corpus order."""
    seen, result = set(), []
    for symbols in sequences:
        flags = [False] * len(symbols)
        for start, window in enumerate(windows(symbols, width)):
            if window in seen:
                flags[start : start + width] = [True] * width
            seen.add(window)
        result.append(flags)
    return result


def repeat_flags(symbols, width) -> list[bool]:
    counts = Counter(windows(symbols, width))
    flags = [False] * len(symbols)
    for start, window in enumerate(windows(symbols, width)):
        if counts[window] > 1:
            flags[start : start + width] = [True] * width
    return flags


def shingles(text, width) -> set:
    lowercase_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        set(windows(lowercase_words, min(width, len(lowercase_words))))
        if lowercase_words
        else set()
    )


def near_duplicate_groups(rows, width) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            set_a
            and group_ids[id_a] != group_ids[id_b]
            and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b))
        ):
            intersection_size = len(set_a & set_b)
            if 100 * intersection_size >= 80 * (
                len(set_a) + len(set_b) - intersection_size
            ):
                min_id, max_id = sorted([group_ids[id_a], group_ids[id_b]])
                group_ids = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            doc_id == group_ids[doc_id],
        )
        for doc_id in shingle_sets
    )


def is_luhn_valid(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def find_baseline_pii(text) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_baseline_secrets(text) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def _library_tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary_file(TOKENIZER_FILE))


def library_token_ids(text) -> list[int]:
    return _library_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def rank_encoding() -> tiktoken.Encoding:
    ranks = parse_ranks(read_vocabulary_file(RANKS_FILE))
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
