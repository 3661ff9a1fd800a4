"""K-means clustering of circuits by lap time, speed and climate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    percentile,
    stddev_pop,
    try_divide,
)

from lapwright.functions.numbers import exact_sum, mean_from_sum, to_thousandths
from lapwright.operators.rows import all_not_null
from lapwright.schemas import SESSION_KEY
from lapwright.session import materialize_with_metrics, run_concurrently
from lapwright.sources.folder import DataFolder
from lapwright.timing import filter_to_races, timed

FEATURES = ["median_lap_sec", "avg_trap_speed", "avg_air_temp"]

_SEEDS = (1, 2, 3)
# K-means initialisation samples each partition, so reproducible clusters require fixed partitioning.
_NUM_PARTITIONS = 4


def build_circuit_features(
    laps: DataFrame, sessions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the median lap time, mean trap speed and mean air temperature of each circuit that has all three."""
    # Pre-aggregate by distinct lap time so a single task does not process every lap of a busy circuit for its median.
    lap_time_counts = (
        filter_to_races(timed(laps), sessions, "circuit")
        .groupBy("circuit", to_thousandths(col("lap_time_seconds")).alias("millis"))
        .agg(
            count("*").alias("laps"),
            F.sum("trap_speed").alias("speed"),
            count("trap_speed").alias("trapped"),
        )
    )
    pace = lap_time_counts.groupBy("circuit").agg(
        (percentile("millis", 0.5, col("laps")) / 1e3).alias("median_lap_sec"),
        try_divide(F.sum("speed"), F.sum("trapped")).alias("avg_trap_speed"),
    )
    air_temp = col("air_temperature")
    session_temps = weather.groupBy(*SESSION_KEY).agg(
        exact_sum(air_temp).alias("total"), count(air_temp).alias("readings")
    )
    climate = (
        filter_to_races(session_temps, sessions, "circuit")
        .groupBy("circuit")
        .agg(mean_from_sum(F.sum("total"), F.sum("readings")).alias("avg_air_temp"))
    )
    return pace.join(climate, "circuit").filter(all_not_null(FEATURES))


def with_clusters(
    df: DataFrame, key: str, feature_cols: Sequence[str], n_clusters: int
) -> DataFrame:
    """Add a `cluster_id` from the lowest-cost of several k-means runs on the standardised features.

    Each run iterates until the assignments stop changing. Cluster ids are ordered by the centroid's first feature.
    """
    moments = {
        feature: array(avg(feature), stddev_pop(feature)) for feature in feature_cols
    }
    features_df, stats = materialize_with_metrics(df, rows=count("*"), **moments)
    if not stats["rows"]:
        return features_df.withColumn("cluster_id", lit(0))

    def standardise(feature: str) -> Column:
        mean, stddev = stats[feature]
        return F.round((col(feature) - mean) / stddev, 9) if stddev else lit(0.0)

    partitioned_df = features_df.repartition(_NUM_PARTITIONS, key).sortWithinPartitions(
        key
    )
    vectors = partitioned_df.withColumn(
        "features", array_to_vector(array(*map(standardise, feature_cols)))
    )
    fit_tasks = [
        partial(
            KMeans(k=n_clusters, seed=seed, initSteps=5, tol=0.0, maxIter=500).fit,
            vectors,
        )
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(df.sparkSession, fit_tasks),
        key=lambda model: round(model.summary.trainingCost, 6),
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(vectors).select(
        *df.columns, cluster_ids[col("prediction")].alias("cluster_id")
    )


def circuit_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster circuits by lap time, speed and climate. Cluster 0 has the shortest lap times."""
    data = DataFolder(spark, data_dir)
    return with_clusters(
        build_circuit_features(data.laps, data.sessions, data.weather),
        "circuit",
        FEATURES,
        n_clusters,
    )
