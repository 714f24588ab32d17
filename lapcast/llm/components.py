"""Connected components by alternating large-star and small-star steps (Kiveris and others, 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.operators.skew import join_lookup
from lapcast.runtime import scratch_folder


def find_connected_components(links: DataFrame) -> DataFrame:
    """For undirected ``links`` between ``left`` and ``right``: each ``node`` with the smallest ``root`` it reaches.

    Roots have no row of their own. Each step is a minimum per node and a join that adaptive execution can split, so
    no component is ever gathered in one place. A chain takes a number of steps that is logarithmic in its length.
    """
    edges = links.selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    ).filter("high > low")
    edges = _checkpoint_edges(edges.distinct())
    while not _is_star_forest(edges):
        edges = _checkpoint_edges(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    # A checkpoint would inherit its plan's size estimate, which each self-join squares until it is too long to compute.
    folder = scratch_folder(edges.sparkSession, "edges")
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def _min_neighbour(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hand each node's larger neighbours on to its least one."""
    onward = join_lookup(edges, _min_neighbour(edges, "low"), ["low"])
    return onward.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    onward = join_lookup(edges, _min_neighbour(edges, "high"), ["high"])
    return onward.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has no other edge."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    unsettled = (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    return ends.groupBy("node").agg(unsettled).filter("unsettled").isEmpty()
