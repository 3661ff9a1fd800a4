"""Detection of name variants that split one driver's statistics across multiple rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from lapwright.functions.text import folded_name
from lapwright.operators.joins import lookup_join
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder


def name_variants(drivers: DataFrame) -> DataFrame:
    """For names with multiple spellings, map each variant to the most frequent spelling."""
    name_counts = (
        drivers.filter(col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(count("*").alias("roster_rows"))
    )
    # Normalization runs outside the JVM, so apply it only once per distinct spelling.
    normalized_names = materialize(
        name_counts.withColumn("folded", folded_name(col("full_name")))
    )
    canonical_names = (
        normalized_names.filter(col("folded") != "")
        .groupBy("folded")
        .agg(
            min_by("full_name", struct(-col("roster_rows"), "full_name")).alias(
                "usual_name"
            ),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return lookup_join(normalized_names, canonical_names, ["folded"], "inner").select(
        "full_name", "usual_name", "roster_rows"
    )


def driver_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names that differ only in case, whitespace or Unicode form, with their most frequent spelling."""
    return name_variants(DataFolder(spark, data_dir).drivers)
