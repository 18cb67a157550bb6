"""Connected components by alternating star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from clickloom.operators.joins import join_lookup
from clickloom.plans.scratch import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has the same columns, of any orderable type, with ``root < node``. The number of iterations is roughly
    logarithmic in the size of the largest component. Each iteration is materialized to shared storage and never
    increases the edge count.
    """
    edges = edges.select("node", "root").distinct()
    node, root, node_lowest, root_lowest = map(
        col, ("node", "root", "node_lowest", "root_lowest")
    )
    while True:
        edges = store(_with_lowest_neighbours(edges), "components")
        # Converged when each node has at most one smaller neighbour, which has no smaller neighbour itself.
        if edges.filter((node_lowest != root) | root_lowest.isNotNull()).isEmpty():
            return edges.select(node, root)
        # Keep each node's edge to its lowest neighbour and reconnect its other smaller neighbours to that one.
        # Every edge also skips one level (pointer jumping).
        target = coalesce(root_lowest, root)
        source = when(node_lowest == root, node).otherwise(node_lowest)
        new_edges = edges.select(
            greatest(source, target).alias("node"), least(source, target).alias("root")
        )
        edges = new_edges.filter(node != root).distinct()


def _with_lowest_neighbours(edges: DataFrame) -> DataFrame:
    lowest_neighbours = edges.groupBy("node").agg(F.min("root"))
    for endpoint in ("node", "root"):
        edges = join_lookup(
            edges,
            lowest_neighbours.toDF(endpoint, f"{endpoint}_lowest"),
            [endpoint],
            "left",
        )
    return edges
