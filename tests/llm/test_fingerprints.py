"""Tests for fingerprint arithmetic and similarity."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_join, avg, col, lit, sequence

from lapwright.llm.fingerprints import (
    subtract_fingerprint,
    fingerprint,
    inserted,
    tanimoto_similarity,
)


def of(text: str):
    return fingerprint(lit(text), lanes=8)


def test_incremental_insert_and_delete_match_recomputation_even_past_modulus(spark):
    repeated_text = "a\n" * 150_000
    invariants = [
        inserted(of("a\nb"), of("c\na")) == of("a\na\nc\nb"),
        subtract_fingerprint(of("a\nb\na"), of("a")) == of("b\na"),
        subtract_fingerprint(of("a"), of("a")) == of(""),
        inserted(of(repeated_text), of("a\nb")) == of(repeated_text + "b\na"),
        subtract_fingerprint(of(repeated_text + "b"), of(repeated_text)) == of("b"),
    ]
    assert all(
        spark.range(1)
        .select(*(invariant.alias(f"law{i}") for i, invariant in enumerate(invariants)))
        .first()
    )


def test_tanimoto_similarity_estimates_paragraph_jaccard_similarity(spark):
    def fingerprint_range(start):
        return fingerprint(
            array_join(sequence(start, start + 19).cast("array<string>"), "\n")
        )

    pairs = spark.range(500).select(
        (col("id") * 100).alias("first"), (col("id") % 5 * 5).alias("shift")
    )
    similarity = tanimoto_similarity(
        fingerprint_range(col("first")), fingerprint_range(col("first") + col("shift"))
    )
    for shift, mean in pairs.groupBy("shift").agg(avg(similarity)).collect():
        assert mean == pytest.approx((20 - shift) / (20 + shift), abs=0.03)
