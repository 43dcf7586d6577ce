"""Cluster CRM and model lots that are linked through renumbering or duplicate entry."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.operators.components import find_component_roots
from floorwise.sales.lots import LOCATION_KEY
from floorwise.session import materialize

OBJECT_ID = "construction_object_id"

# A node id is a side prefix followed by the lot's identifier. Model nodes sort first, so the
# smallest node of a cluster is its first model lot.
MODEL, CRM = "0", "1"


def cluster_lots(crm_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return every lot from both systems with its cluster's first model lot and size.

    A CRM code and a model lot of the same object are linked if they share a number or a location
    key with no nulls. Clusters are the connected components of the resulting graph.
    """
    match_keys_df = materialize(
        _extract_match_keys(crm_df, CRM, "code", "crm_no").union(
            _extract_match_keys(model_df, MODEL, "model_no", "model_no")
        )
    )
    roots_df = find_component_roots(
        _build_edges(match_keys_df), [OBJECT_ID], "node", "hub"
    )
    members_df = (
        match_keys_df.select(OBJECT_ID, "node")
        .distinct()
        .join(roots_df, [OBJECT_ID, "node"], "left")
        .selectExpr(OBJECT_ID, "node", "coalesce(root, node) AS root")
    )
    cluster_sizes_df = members_df.groupBy(OBJECT_ID, "root").agg(
        *aliased_columns(
            crm_nodes=f"count_if(NOT {_is_model_node('node')})",
            model_nodes=f"count_if({_is_model_node('node')})",
        )
    )
    return members_df.join(cluster_sizes_df, [OBJECT_ID, "root"]).select(
        OBJECT_ID,
        *aliased_columns(
            side=f"if({_is_model_node('node')}, 'model', 'crm')",
            lot_ref="substring(node, 2)",
            first_model_no=f"if({_is_model_node('root')}, substring(root, 2), NULL)",
        ),
        "crm_nodes",
        "model_nodes",
    )


def _extract_match_keys(
    lots_df: DataFrame, side_prefix: str, id_column: str, number_column: str
) -> DataFrame:
    """Return each lot's node with its number and location match keys; a missing key is null."""
    has_full_location = " AND ".join(f"{column} IS NOT NULL" for column in LOCATION_KEY)
    location_sql = f"if({has_full_location}, concat_ws('|', 'place', {', '.join(LOCATION_KEY[1:])}), NULL)"
    return lots_df.selectExpr(
        OBJECT_ID,
        f"concat('{side_prefix}', {id_column}) AS node",
        f"explode(array(concat('number|', {number_column}), {location_sql})) AS claim",
    )


def _build_edges(match_keys_df: DataFrame) -> DataFrame:
    """For each match key present in both systems, link all its nodes to one `hub` among them.

    This gives the same components as linking every CRM node to every model node with that key,
    but needs only one edge per node.
    """
    non_null_keys_df = match_keys_df.where("claim IS NOT NULL")
    hubs_df = (
        non_null_keys_df.groupBy(OBJECT_ID, "claim")
        .agg(*aliased_columns(hub="min(node)", last_holder="max(node)"))
        .where(f"{_is_model_node('hub')} AND NOT {_is_model_node('last_holder')}")
    )
    return non_null_keys_df.join(hubs_df, [OBJECT_ID, "claim"])


def _is_model_node(node_column: str) -> str:
    return f"startswith({node_column}, '{MODEL}')"
