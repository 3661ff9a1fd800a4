"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and long chains collapse in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from lapwright.operators.joins import lookup_join
from lapwright.session import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node in its component.

    Nodes that have only self-loops are omitted.
    """
    endpoints = edges.columns
    high = col("node")
    low = col("low")
    component = col("component")
    current_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("low")
    )
    previous_dfs: list[DataFrame] = []
    while True:
        current_edges = materialize(current_edges.filter(high != low).distinct())
        release(*previous_dfs)
        nodes, metrics = materialize_with_metrics(
            _summarize_neighbourhoods(current_edges), unsettled=count_if("unsettled")
        )
        if not metrics["unsettled"]:
            release(current_edges)
            return nodes.drop("unsettled")
        previous_dfs = [current_edges, nodes]
        # Large star: replace each edge's lower endpoint with the minimum node in that endpoint's neighbourhood.
        low_labels = nodes.select(high.alias("low"), component)
        large_star_edges = lookup_join(
            current_edges, low_labels, ["low"], "inner"
        ).select(high, component.alias("low"))
        # Small star: connect each node and its lower neighbours to the minimum among them.
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min(low).alias("component")
        )
        neighbour_edges = lookup_join(
            large_star_edges, min_neighbours, ["node"], "inner"
        ).select(low.alias("node"), component)
        current_edges = min_neighbours.unionByName(neighbour_edges).withColumnRenamed(
            "component", "low"
        )


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and flag nodes that are neither star centres nor leaves."""
    incident_edges = edges.select(explode(array("node", "low")).alias("node"), "low")
    min_node = F.min("low")
    return incident_edges.groupBy("node").agg(
        min_node.alias("component"),
        ((min_node < col("node")) & (count("*") > 1)).alias("unsettled"),
    )
