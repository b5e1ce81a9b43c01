"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, a path of length n converges in about log(n) iterations, and a node's neighbours are only
aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from slotcast.operators.joins import BROADCAST_BYTES, join_summary
from slotcast.scratch import checkpoint_and_measure, stage_to_parquet


def find_connected_components(
    edge_list: DataFrame, max_broadcast: int = BROADCAST_BYTES
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``smallest`` node in its component.

    The smallest node itself gets no row. To avoid skew from high-degree nodes, node statistics are
    broadcast up to ``max_broadcast`` bytes, and a salted join is used above that size.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = stage_to_parquet(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    # At convergence every component is a star, so any node with a smaller neighbour has degree 1.
    is_internal = (col("lowest") < col("node")) & (col("count") > 1)
    while True:
        node_stats, num_internal = checkpoint_and_measure(
            _compute_node_stats(edges), is_internal.cast("int")
        )
        if not num_internal:
            return edges.toDF("node", "smallest")
        edges = stage_to_parquet(
            _small_star(_large_star(edges, node_stats, max_broadcast), max_broadcast)
        )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``count``) and the ``lowest`` endpoint of its edges."""
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("count")
    )


def _large_star(
    edges: DataFrame, node_stats: DataFrame, max_broadcast: int
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(
        edges, node_stats.withColumnRenamed("node", "low"), ["low"], max_broadcast
    )
    return joined.select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame, max_broadcast: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node_stats = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("count")
    )
    joined = join_summary(edges, node_stats, ["high"], max_broadcast)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
