"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, a path converges in a roughly logarithmic number of
steps, and neighbourhoods are aggregated rather than collected into lists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.operators.lookup import salted_join
from floorwise.session import materialize


def find_component_roots(
    edges: DataFrame, scope_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Node ids only need to be unique within `scope_cols`. Roots themselves have no output row.
    """
    edges_df = materialize(
        edges.where(f"{src_col} != {dst_col}")
        .selectExpr(
            *scope_cols,
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS root",
        )
        .distinct()
    )
    while not _is_star_forest(edges_df, scope_cols):
        edges_df = materialize(_large_star(edges_df, scope_cols))
        edges_df = materialize(_small_star(edges_df, scope_cols))
    return edges_df


def _is_star_forest(edges_df: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        *scope_cols, "stack(2, node, true, root, false) AS (node, points)"
    )
    has_extra_edges = F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    return (
        endpoints_df.groupBy(*scope_cols, "node")
        .agg(has_extra_edges)
        .where("tangled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges_df, scope_cols, "root", "left").selectExpr(
        *scope_cols, "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges_df, scope_cols, "node", "inner")
        .selectExpr(
            *scope_cols, "if(root = smallest, node, root) AS node", "smallest AS root"
        )
        .distinct()
    )


def _with_min_neighbour(
    edges_df: DataFrame, scope_cols: Sequence[str], endpoint_col: str, how: str
) -> DataFrame:
    """Add the `smallest` node that `endpoint_col` points to, salting the join to avoid hub skew."""
    min_neighbours_df = (
        edges_df.groupBy(*scope_cols, "node")
        .agg(F.min("root"))
        .toDF(*scope_cols, endpoint_col, "smallest")
    )
    return salted_join(
        edges_df,
        min_neighbours_df,
        [*scope_cols, endpoint_col],
        F.struct("node", "root"),
        how,
    )
