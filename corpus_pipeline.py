"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the input columns. Every stage accepts null and empty texts, null ids, duplicate rows, empty input and extra
columns; see the operators in `lapwright.llm` for how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when
from pyspark.sql.types import IntegerType

from lapwright.llm.corpus import read_documents, store
from lapwright.llm.near_dedup import drop_near_duplicates
from lapwright.llm.pii import redact_pii
from lapwright.llm.queries import build_packing_plan
from lapwright.llm.repetition import evaluate_quality
from lapwright.llm.substring_dedup import remove_repeated_words
from lapwright.session import release, work_scope


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are too short or too repetitive, including those with null or empty text."""
    return evaluate_quality(_wrap_original_row(docs)).filter("kept").select("whole.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates, linked by 80% overlap in five-word shingles."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence. Drop documents that have all their words removed."""
    deduped = remove_repeated_words(_wrap_original_row(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    text = when(col("n_removed") > 0, col("kept_text")).otherwise(col("whole.text"))
    return _update_char_count(
        deduped.select(col("whole").withField("text", text).alias("whole")).select(
            "whole.*"
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (addresses and card, phone and account numbers) with placeholders such as `[EMAIL]`."""
    return _update_char_count(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`.

    Each stage's output is written to the shared folder as Parquet and read back, so losing an executor never
    recomputes an earlier stage. Intermediate output is deleted once the next stage has been written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with work_scope() as keep:
            stage_output = keep(store(stage(spark, docs, sf_dir))[0])
        release(docs)
        docs = stage_output
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the original row in a `whole` struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("whole"))


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, from the edited text. An int column stays int; any other becomes bigint."""
    if "n_chars" not in docs.columns:
        return docs
    is_int = docs.schema["n_chars"].dataType == IntegerType()
    return docs.withColumn("n_chars", length("text").cast("int" if is_int else "long"))
