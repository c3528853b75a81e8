"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.llm.storage import write_scratch_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and `component_id` (the component's smallest node id), omitting the smallest node itself.

    `edge_list` has two columns of node ids. The iteration count grows logarithmically with the size of the largest
    component, and the edge count never increases. Each step is materialized, which truncates the lineage and lets
    adaptive query execution split a high-degree node's edges across tasks in the next join.
    """
    node, neighbour = F.col("node"), F.col("other")
    edges = edge_list.toDF("node", "other").select(
        F.greatest(node, neighbour), F.least(node, neighbour)
    )
    while True:
        edges = write_scratch_table(
            edges.toDF("node", "other").filter(node != neighbour).distinct(), "edges"
        )
        symmetric_edges = edges.union(edges.select(neighbour, node))
        node_stats = symmetric_edges.groupBy(node).agg(
            F.least(F.min(neighbour), node).alias("lowest"),
            F.count("*").alias("degree"),
        )
        node_stats = write_scratch_table(node_stats, "neighbours")
        if (
            node_stats.filter((F.col("lowest") < node) & (F.col("degree") > 1)).count()
            == 0
        ):
            return edges.toDF("node", "component_id")
        large_star_edges = (
            symmetric_edges.filter(neighbour > node)
            .join(node_stats, "node")
            .select(neighbour, "lowest")
            .toDF("node", "other")
        )
        parents = write_scratch_table(
            large_star_edges.groupBy(node).agg(F.min(neighbour).alias("lowest")),
            "parents",
        )
        edges = (
            large_star_edges.join(parents, "node")
            .select(neighbour, "lowest")
            .union(parents)
        )
