"""Connected components using the alternating large-star/small-star algorithm.

Each step is an aggregation and a join, so a high-degree node's neighbours are never collected in
one task. The number of iterations grows logarithmically with the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tabflow.llm.steps import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the minimum node in its component.

    Nodes that are their own root are omitted.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    root = coalesce("least", "root").alias("root")
    return edges.join(min_neighbour_df, "root", "left").select("node", root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbour_df, "node")
        .select(source_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 AND edges > 1").count() == 0
