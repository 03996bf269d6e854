"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it
converges in a logarithmic number of iterations, even for long chains. Each step is an aggregation and
a join, so a node's adjacency list is never collected in a single task.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from ticklake.operators.balancing import lookup
from ticklake.sources.scratch import materialize, temporary_folder


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``group_id`` column to ``nodes`` containing the minimum node ID in each node's component.

    The first column of ``nodes`` is the node ID. ``links`` is an undirected edge list with two node ID columns.
    """
    id_col = nodes.columns[0]
    with temporary_folder(nodes.sparkSession, "components") as temp_dir:
        edges = materialize(
            _to_canonical_edges(links, *map(col, links.columns)), f"{temp_dir}/0"
        )
        for iteration in count(1):
            if _is_star_forest(edges):
                break
            large_star_edges = materialize(
                _large_star(edges), f"{temp_dir}/{iteration}-large"
            )
            edges = materialize(
                _small_star(large_star_edges), f"{temp_dir}/{iteration}-small"
            )
        roots = edges.select(col("high").alias(id_col), col("low").alias("group_id"))
        return materialize(
            nodes.join(roots, id_col, "left").withColumn(
                "group_id", coalesce("group_id", id_col)
            )
        )


def _to_canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the larger ID (``high``) to the smaller (``low``), dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    with_parent = lookup(edges, parents, "low", "left", spread_by=["high"])
    return _to_canonical_edges(with_parent, col("high"), coalesce("parent", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    with_parent = lookup(edges, parents, "high", "inner", spread_by=["low"])
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return _to_canonical_edges(with_parent, child, col("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "hangs")
    )
    degrees = endpoints.groupBy("node").agg(
        count_if("hangs").alias("parents"), F.count(lit(1)).alias("degree")
    )
    return degrees.filter((col("parents") > 0) & (col("degree") > 1)).isEmpty()
