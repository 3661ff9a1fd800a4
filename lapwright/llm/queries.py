"""Predefined reports: each applies one operator to all `documents` in a data directory and summarizes the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    col,
    concat_ws,
    crc32,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    size,
    to_json,
    transform,
    trim,
)

from lapwright.llm.bpe import parse_ranks, encode_and_decode
from lapwright.llm.corpus import read_documents
from lapwright.llm.expressions import sort_array_by
from lapwright.llm.fingerprints import (
    fingerprint_to_hex,
    pair_adjacent_fingerprints,
    tanimoto_similarity,
    replace_suffixes,
)
from lapwright.llm.near_dedup import Similarity, find_near_duplicate_groups
from lapwright.llm.packing import pack_pieces, tokenize_into_pieces
from lapwright.llm.pii import RECOGNIZERS, find_pii
from lapwright.llm.pretokens import ByteLevelTokenizer, read_vocabulary_file
from lapwright.llm.repetition import evaluate_quality
from lapwright.llm.secret_scan import BASE_KINDS, find_secrets
from lapwright.llm.substring_dedup import remove_repeated_words
from lapwright.llm.suffix_dedup import remove_repeated_bytes
from lapwright.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_LENGTH, END_ID = 1024, 2


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% word-bigram similarity and flag the first document in each group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(shingle_words=2)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics, and whether it passes the training quality filters."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after keeping only the first occurrence of each 100-byte substring."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in a training sequence, replacing its token ids with a checksum."""
    tokenizer = ByteLevelTokenizer(read_vocabulary_file(TOKENIZER_FILE, tokenizer_dir))
    pieces = tokenize_into_pieces(docs, tokenizer, END_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    tokenizer = ByteLevelTokenizer(read_vocabulary_file(TOKENIZER_FILE, tokenizer_dir))
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to an edited copy and to the next document.

    The edit replaces the last quarter of the text with a prefix of the next document.
    """
    suffix_length = shiftright(length("text"), 2)
    paired = pair_adjacent_fingerprints(read_documents(spark, data_dir))
    fingerprint, edited_fingerprint, next_fingerprint = map(
        col, ("fingerprint", "edited_fingerprint", "next_fingerprint")
    )
    similarities = replace_suffixes(
        paired, suffix_length, left("next_text", suffix_length)
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint,
        edited_fingerprint,
        tanimoto_similarity(fingerprint, edited_fingerprint).alias("near_edited"),
        tanimoto_similarity(fingerprint, next_fingerprint).alias("near_next"),
    )
    return similarities.withColumns(
        {
            "fingerprint": fingerprint_to_hex(fingerprint),
            "edited_fingerprint": fingerprint_to_hex(edited_fingerprint),
        }
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of credentials and random-looking keys in each document."""
    kinds = [*BASE_KINDS, "random"]
    spans = sort_array_by(
        col("secrets"),
        lambda span: [span["start"], array_position(lit(kinds), span["kind"])],
    )
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), spans, list(BASE_KINDS)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded bytes."""
    ranks = parse_ranks(read_vocabulary_file(RANKS_FILE, tokenizer_dir))
    return encode_and_decode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after keeping only the first occurrence of each 20-word sequence."""
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}+|[\t-\r]", " "))
    deduplicated = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of PII (addresses and card, phone and account numbers) in each document."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    spans = sort_array_by(
        col("pii"),
        lambda span: [array_position(lit(kinds), span["kind"]), span["start"]],
    )
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]
    return _build_span_report(
        find_pii(read_documents(spark, data_dir)), spans, base_kinds
    )


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def format_spans(span_array: Column) -> Column:
        labels = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(format_spans(F.filter("found", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )
