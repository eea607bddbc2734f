"""Connected components for grouping directly or transitively linked ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize


def build_edges_by_shared_values(
    df: DataFrame, node_col: str, *match_cols: str
) -> DataFrame:
    """Build edges from ``high`` to ``low`` between nodes with equal values in ``match_cols``.

    Nodes link only to their group's minimum, which yields the same components as linking all pairs.
    """
    group_bounds = (
        df.groupBy(*match_cols)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("_last"))
        .filter(F.col("low") < F.col("_last"))
    )
    joined = join_lookup(df, group_bounds, *match_cols, how="inner", match_nulls=True)
    edges = joined.select(F.col(node_col).alias("high"), "low")
    return edges.filter(F.col("high") > F.col("low")).distinct()


def label_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Label each of the distinct ``nodes`` with its component's minimum, or itself if isolated."""
    roots = find_component_roots(edges, node_col, label_col)
    return nodes.join(roots, node_col, "left").withColumn(
        label_col, F.coalesce(label_col, node_col)
    )


def find_component_roots(edges: DataFrame, node_col: str, label_col: str) -> DataFrame:
    """Map each non-root node to the smallest node in its component, returned in ``label_col``.

    Edges run from ``high`` to a smaller ``low`` and are rewritten until every component is a star
    rooted at its smallest node. Each iteration roughly halves a chain and never increases the edge
    count. This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond": a union-find that applies unions and path halving to all nodes in parallel.
    """
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_link_neighbours_to_min(_compress_paths(edges)), "edges")
    return edges.select(F.col("high").alias(node_col), F.col("low").alias(label_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, to its root."""
    endpoints = edges.select("high").union(edges.select("low").distinct())
    return endpoints.groupBy("high").count().filter(F.col("count") > 1).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with its parent (smallest neighbour), if it has one."""
    with_parents = join_lookup(edges, _find_parents(edges, "low"), "low")
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _link_neighbours_to_min(edges: DataFrame) -> DataFrame:
    """Relink each node and its other smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    with_parents = join_lookup(edges, _find_parents(edges, "high"), "high")
    return with_parents.select(
        high.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _find_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", node_col)
    )
