"""Connected components by alternating small-star and large-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step shortens
paths by a constant factor, and adjacency lists are never materialised.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.plans.lookups import Lookup, salt
from wattline.session import checkpoint


def component_roots(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Map each non-root ``member`` to its ``root``, the smallest member of its component.

    Each edge connects a ``smaller`` and a ``larger`` member with the same ``group_cols`` values.
    """
    edges = checkpoint(edges.select(*group_cols, "smaller", "larger").distinct())
    while not _is_star_forest(edges, group_cols):
        edges = _large_star(_small_star(edges, group_cols), group_cols)
    return edges.select(
        *group_cols, F.col("larger").alias("member"), F.col("smaller").alias("root")
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    new_larger = F.when(F.col("smaller") == F.col("least"), F.col("larger"))
    new_larger = new_larger.otherwise(F.col("smaller"))
    new_edges = _with_min_neighbour(edges, group_cols, "larger").select(
        *group_cols, F.col("least").alias("smaller"), new_larger.alias("larger")
    )
    return checkpoint(new_edges.distinct())


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    new_edges = _with_min_neighbour(edges, group_cols, "smaller").select(
        *group_cols, F.coalesce("least", "smaller").alias("smaller"), "larger"
    )
    return checkpoint(new_edges.distinct())


def _with_min_neighbour(
    edges: DataFrame, group_cols: Sequence[str], endpoint_col: str
) -> DataFrame:
    """Add ``least``: the minimum smaller neighbour of ``endpoint_col``, or null if it has none."""
    min_neighbours = edges.groupBy(*group_cols, "larger").agg(
        F.min("smaller").alias("least")
    )
    lookup = Lookup(
        min_neighbours.withColumnRenamed("larger", endpoint_col),
        [*group_cols, endpoint_col],
    )
    return lookup.attach(edges, salt("smaller", "larger"), "left")


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        *group_cols, F.posexplode(F.array("smaller", "larger")).alias("end", "node")
    )
    nodes = endpoints.groupBy(*group_cols, "node").agg(
        F.count("*").alias("edges"), F.max("end").alias("end")
    )
    return nodes.filter((F.col("end") == 1) & (F.col("edges") > 1)).isEmpty()
