"""Tests for pre-tokenization, prefix tables and token counts against the reference libraries."""

from __future__ import annotations

import random
from base64 import b64encode

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Regex, pre_tokenizers

from lapwright.llm.arrays import TextArray
from lapwright.llm.bpe import PrefixTable, decode_ids, parse_ranks
from lapwright.llm.pretokens import (
    SPLIT_PATTERN,
    BatchEncoder,
    ByteLevelTokenizer,
    pre_tokenize,
    read_vocabulary_file,
)
from lapwright.llm.queries import RANKS_FILE, TOKENIZER_FILE
from tests.llm.brute_force import library_token_ids, rank_encoding

FRAGMENTS = [*"  ''\n\tstrevmld1.é  日😀\x00\x1c½́", "re", "ll", "<|endoftext|>", "<|"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(read_vocabulary_file(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BatchEncoder(tokenizer.encoder(), list(tokenizer.special))


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_vocabulary_file(RANKS_FILE))


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_pre_tokenize_matches_regex_split(texts):
    pre_tokens = pre_tokenize(TextArray.of(pa.array(texts)))
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    actual = [
        pre_tokens.distinct.take(indices).to_pylist()
        for indices in np.split(pre_tokens.numbers, pre_tokens.offsets[1:-1])
    ]
    assert actual == [
        [piece.encode() for piece, _ in splitter.pre_tokenize_str(text)]
        for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_batch_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder(TextArray.of(pa.array(texts)))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library_token_ids(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=40)),
)
def test_prefix_table_matches_tiktoken_with_unreachable_or_out_of_order_ranks(
    tokens, pieces
):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    reference = tiktoken.Encoding(
        "random", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    table = PrefixTable(ranks)
    assert [table.encode(piece.encode()) for piece in pieces] == [
        reference.encode_ordinary(piece) for piece in pieces
    ]


def test_append_and_truncate_match_full_encoding(ranks):
    table = PrefixTable(ranks)
    text = ""
    rng = random.Random(0)
    for _ in range(300):
        if rng.random() < 0.2:
            text = text[: rng.randrange(len(text) + 1)]
            table.truncate(len(text))
        suffix = rng.choice(["in", "ter", "nation", "al", "e", "eee", "s", "tion"])
        table.append(suffix.encode())
        text += suffix
        assert table.ids() == rank_encoding().encode_ordinary(text)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(spark, ranks):
    assert (
        decode_ids(spark.sql("SELECT cast(NULL AS array<int>) AS token_ids"), ranks)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        decode_ids(spark.sql("SELECT array(1, 99999) AS token_ids"), ranks).collect()


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        parse_ranks(b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="SPLIT_PATTERN"):
        ByteLevelTokenizer(read_vocabulary_file("word_bpe_49k.json"))
