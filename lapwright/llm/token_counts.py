"""Exact token counts without materialising token ids.

Each distinct pre-token in the corpus is tokenized once. A document's token count is then the sum, over its pre-tokens,
of frequency times number of pieces. The most frequent pre-tokens, which would be hot keys in the join, are broadcast
and summed map-side. Only the rare ones go through a shuffle join with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    xxhash64,
)

from lapwright.llm.arrays import (
    offsets_to_parent_indices,
    sum_segments,
    iter_text_chunks,
)
from lapwright.llm.corpus import select_id_and_text, store
from lapwright.llm.pretokens import ENCODE_CHUNK_BYTES, ByteLevelTokenizer, pre_tokenize
from lapwright.operators.joins import lookup_join

_MAX_COMMON_PRE_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, max_broadcast_entries: int = 1 << 19
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row's full text, without adding BOS or EOS tokens.

    A special token in the text counts as one token. A null text is treated as empty, duplicate rows and null ids are
    preserved, and other columns are ignored. `max_broadcast_entries` caps the broadcast and does not affect the result.
    """
    vocabulary, _ = store(build_pre_token_vocabulary(docs, tokenizer))
    frequencies = _count_pre_token_frequencies(
        docs, tokenizer, _collect_most_frequent(vocabulary, max_broadcast_entries)
    )
    # Give subtotal rows a salted join key that no text can contain; null keys would all land in one partition.
    salted_key = concat(
        lit(b"\xff"), xxhash64("doc_id", "variant").cast("string").cast("binary")
    )
    salted_df = frequencies.withColumn("pre_token", coalesce("pre_token", salted_key))
    joined_df = lookup_join(
        salted_df, vocabulary.select("pre_token", "pieces"), ["pre_token"]
    )
    totals = joined_df.groupBy("doc_id", "variant").agg(
        F.max("n_bytes").alias("n_bytes"),
        count("n_bytes").cast("int").alias("copies"),
        F.sum(col("frequency") * coalesce("pieces", lit(1))).alias("tokens"),
    )
    tokens_per_row = explode(array_repeat(expr("tokens DIV copies"), col("copies")))
    return totals.select("doc_id", "n_bytes", tokens_per_row.alias("n_tokens"))


def build_pre_token_vocabulary(
    docs: DataFrame, tokenizer: ByteLevelTokenizer
) -> DataFrame:
    """Return each distinct `pre_token` in the corpus as bytes, with its `occurrences` and its number of `pieces`."""
    special_tokens = list(tokenizer.special)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
            pre_tokens = pre_tokenize(texts, special_tokens)
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "occurrences": np.bincount(pre_tokens.numbers),
                }
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in batches:
            piece_counts = [
                len(encode(pre_token))
                for pre_token in batch["pre_token"].to_numpy(zero_copy_only=False)
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    schema = "pre_token binary, occurrences long"
    partial_counts = (
        select_id_and_text(docs).select("text").mapInArrow(count_occurrences, schema)
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.mapInArrow(count_pieces, f"{schema}, pieces long")


def _collect_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` short pre-tokens with their piece counts, taking whole frequency buckets, highest first."""
    short_pre_tokens = vocabulary.filter(
        length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    bucketed_df = short_pre_tokens.withColumn("level", floor(4 * log2("occurrences")))
    buckets = sorted(bucketed_df.groupBy("level").count().collect(), reverse=True)
    selected_levels = [
        row.level
        for row, running_total in zip(
            buckets, accumulate(row["count"] for row in buckets)
        )
        if running_total <= limit
    ]
    return (
        bucketed_df.filter(col("level").isin(selected_levels))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_token_frequencies(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, frequent_vocab: pa.Table
) -> DataFrame:
    """Return each text's rare pre-token frequencies, plus a subtotal row with its `n_bytes` and remaining token count."""
    special_tokens = list(tokenizer.special)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        frequent_vocab.combine_chunks()
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
            pre_tokens = pre_tokenize(texts, special_tokens)
            keys = chunk.select(["doc_id", "variant"])
            vocab_indices = pc.index_in(
                pre_tokens.distinct, broadcast_vocab.value["pre_token"]
            )
            piece_counts = (
                broadcast_vocab.value["pieces"]
                .take(vocab_indices)
                .fill_null(0)
                .to_numpy()[pre_tokens.numbers]
            )
            subtotal_columns = [
                pa.nulls(len(chunk), pa.binary()),
                sum_segments(piece_counts, pre_tokens.offsets),
                np.diff(texts.offsets),
            ]
            yield pa.record_batch([*keys.columns, *subtotal_columns], column_names)

            packed_pairs, counts = np.unique(
                (
                    offsets_to_parent_indices(pre_tokens.offsets) << 32
                    | pre_tokens.numbers
                )[piece_counts == 0],
                return_counts=True,
            )
            rare_columns = [
                pre_tokens.distinct.take(packed_pairs & 0xFFFFFFFF),
                counts,
                pa.nulls(len(packed_pairs), pa.int64()),
            ]
            yield pa.record_batch(
                [*keys.take(packed_pairs >> 32).columns, *rare_columns], column_names
            )

    column_names = ["doc_id", "variant", "pre_token", "frequency", "n_bytes"]
    # Hash the text to distinguish rows that share an id.
    keyed_df = select_id_and_text(docs).withColumn("variant", xxhash64("text"))
    return keyed_df.mapInArrow(
        count_frequencies,
        "doc_id long, variant long, pre_token binary, frequency long, n_bytes long",
    )
