"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity and move each component's edges towards its minimum node, until
the component is a star. The number of iterations grows with the logarithm of the component size,
not with its diameter (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode, when

from tillwise.scaling.joins import salted_join
from tillwise.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``root``, the minimum node in its component.

    ``input_edges`` has the columns ``high`` and ``low``, with ``high > low``. Each step is
    materialised in the shared scratch directory. Adjacency lists are never collected: minima are
    aggregated before the shuffle, and the joins salt high-degree nodes to handle skew.
    """
    edges = materialize(input_edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, of="low")
        .select("high", coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, of="high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(of, "smallest")
    return salted_join(edges, min_neighbours, [of], "left", spread_by=["high", "low"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
