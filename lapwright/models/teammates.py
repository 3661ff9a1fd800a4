"""Connected components of the teammate graph, within which driver ratings are comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lapwright.operators.components import connected_components
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null
from lapwright.schemas import CAR_KEY, SESSION_TEAM_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.timing import deduplicate_roster


def find_comparable_groups(drivers: DataFrame) -> DataFrame:
    """Return each driver's component in the teammate graph, labelled with its minimum driver name."""
    roster = materialize(
        deduplicate_roster(drivers)
        .filter(all_not_null([*CAR_KEY, "driver_name"]))
        .select(*SESSION_TEAM_KEY, "driver_name")
    )
    # Linking every member to one representative connects the team without enumerating all pairs.
    representatives = roster.groupBy(*SESSION_TEAM_KEY).agg(
        F.min("driver_name").alias("captain")
    )
    labels = connected_components(
        lookup_join(roster, representatives, SESSION_TEAM_KEY, "inner").select(
            "driver_name", "captain"
        )
    )
    component_sizes = labels.groupBy("component").agg(count("*").alias("size"))
    driver_components = lookup_join(
        labels, component_sizes, ["component"], "inner"
    ).withColumnRenamed("node", "driver_name")
    return (
        roster.select("driver_name")
        .distinct()
        .join(driver_components, "driver_name", "left")
        .select(
            "driver_name",
            coalesce("component", "driver_name").alias("component"),
            coalesce("size", lit(1)).alias("component_size"),
        )
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of drivers who can be compared with each other through chains of teammates."""
    return find_comparable_groups(DataFolder(spark, data_dir).drivers)
