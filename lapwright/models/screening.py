"""Univariate screening of how well each feature separates podium finishers from the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from lapwright.functions.numbers import round_half_up
from lapwright.models.form import build_pre_race_form
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null
from lapwright.operators.running import sum_before, with_running_columns
from lapwright.schemas import SESSION_KEY
from lapwright.sources.folder import DataFolder
from lapwright.timing import build_calendar

FEATURES = [
    "driver_starts",
    "driver_podiums",
    "team_starts",
    "team_podiums",
    "driver_pace",
]


def screen_features(examples: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Compute each feature's means by `podium` label and its exact ROC AUC, per `year`.

    Pairs are never enumerated: positives at each distinct value outrank negatives below it and tie with those at it.
    """
    is_podium = col("podium") == 1
    value = col("value")
    positives = col("podiums")
    negatives = col("others")
    counts_by_value = (
        examples.unpivot(["year", "podium"], features, "feature", "value")
        .groupBy("year", "feature", value)
        .agg(
            count("*").alias("examples"),
            count_if(value.isNotNull() & is_podium).alias("podiums"),
            count_if(value.isNotNull() & ~is_podium).alias("others"),
        )
    )
    cumulative_counts = with_running_columns(
        counts_by_value, ["year", "feature"], [value], lower=sum_before(negatives)
    )
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_counts.groupBy("year", "feature").agg(
        F.sum("examples").alias("examples"),
        F.sum(col("examples") - positives - negatives).alias("missing"),
        F.sum(positives).alias("podiums"),
        try_divide(F.sum(value * positives), F.sum(positives)).alias("mean_podium"),
        try_divide(F.sum(value * negatives), F.sum(negatives)).alias("mean_other"),
        try_divide(F.sum(positives * (col("lower") + negatives / 2)), pair_count).alias(
            "auc"
        ),
    )


def podium_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per season, how well each feature alone separates podium finishers from the rest."""
    data = DataFolder(spark, data_dir)
    form = build_pre_race_form(data.sessions, data.drivers, data.laps, data.podiums)
    labelled = form.filter(all_not_null(["start", "podium"])).select(
        *SESSION_KEY, "podium", *FEATURES
    )
    examples = lookup_join(
        labelled,
        build_calendar(data.sessions).select(*SESSION_KEY, "year"),
        SESSION_KEY,
    )
    return screen_features(
        examples.withColumn("driver_pace", round_half_up(col("driver_pace"), 9))
    )
