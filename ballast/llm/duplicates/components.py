"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from ballast.operators.joins import skew_join_groups
from ballast.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum id of its `component`, omitting that root node.

    The number of steps is logarithmic in the component size. No step collects a node's neighbours into a single task.
    """
    edges_df = _deduplicate_edges(edges_df)
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.union(edges_df.select("neighbour", "node"))
        large_star_df = _with_min_neighbour(symmetric_df).filter(
            col("neighbour") > col("node")
        )
        small_star_df = _with_min_neighbour(
            _deduplicate_edges(large_star_df.select("neighbour", "least"))
        )
        edges_df = _deduplicate_edges(
            small_star_df.select(explode(array("node", "neighbour")), "least")
        )
    return edges_df.withColumnRenamed("neighbour", "component")


def _deduplicate_edges(pairs_df: DataFrame) -> DataFrame:
    """Materialise the distinct edges, directed from the larger `node` to the smaller `neighbour`, without self-loops."""
    directed_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("neighbour"),
    )
    return materialize(directed_df.filter(col("node") > col("neighbour")).distinct())


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add a `least` column with the minimum id among each edge's node and all of that node's neighbours."""
    nodes_df = edges_df.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("least"), count("*").alias("degree")
    )
    return skew_join_groups(edges_df, nodes_df, ["node"], "degree", col("neighbour"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "neighbour")).alias("end", "id")
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        ((F.min("end") == 0) & (count("*") > 1)).alias("unsettled")
    )
    return not nodes_df.filter("unsettled").count()
