"""Build a trie of conversation prefixes to find shared ones and measure deduplication savings.

Turns are materialized once and referenced by id afterwards. Each prefix is identified by its
fingerprint (see `hash_monoid`). A forked conversation's fingerprint is the product of those of the
prefix inherited from its base and its own suffix, so reconstructed text is never written. Prefixes
with the same fingerprint form one node, after a collision check against the stored turns. The
number of passes is independent of the trie's depth.
"""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.llm.frames import RANGE_CHARS, staged, filter_duplicate_keys
from floorwise.llm.hash_monoid import HashMonoid
from floorwise.operators.lookup import salted_join

log = logging.getLogger(__name__)

# Long conversations are split into blocks of this many turns, which can run in separate tasks.
BLOCK_TURNS = 4096


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, each conversation's terminal `node` (`ends`), and the stored `turns`.

    Each row of `nodes` has the fingerprint `node`, the `turn_ref` of its last turn, and:

    - `conv_id`, `depth`: the smallest member id and the depth, which together identify the node
    - `parent_conv_id`: the `conv_id` of the parent node
    - `n_convs`: the number of conversations that start with this prefix
    - `n_children`: the number of child nodes
    - `n_leaves`: the number of leaves in the subtree
    - `saved_chars`: the code points saved by storing each turn in the subtree only once
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def build_prefix_trie(
    turns: DataFrame, forks: DataFrame | None = None, monoid: HashMonoid = HashMonoid()
) -> PrefixTrie:
    """Build the trie from `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Each row of `forks` replaces the first `head` turns of `conv_id` with the first `head` stored
    turns of `base_id` (all of them if the base has fewer, none if it is unknown). A null or
    negative `head` is treated as 0. If a conversation has several fork rows, the one with the
    smallest `head`, then `base_id`, is used.

    Turns are ordered by `turn` (nulls first), then by role and text. A null role or text is treated
    as an empty string, duplicate rows count as separate turns, and rows with a null `conv_id` are
    dropped. The root has depth 0 and contains all conversations. If there are no conversations,
    the trie has no nodes.
    """
    stored = _add_turn_refs(turns)
    while True:
        members = staged(
            _build_node_members(
                _compute_prefix_fingerprints(stored, monoid), forks, monoid
            )
        )
        if not _has_collision(members, stored):
            return PrefixTrie(
                *_aggregate_nodes_and_ends(members),
                stored.select("turn_ref", "role", "text"),
            )
        log.warning(
            "different prefixes share a fingerprint; starting again with longer ones"
        )
        monoid = replace(monoid, lanes=2 * monoid.lanes)


def _add_turn_refs(turns: DataFrame) -> DataFrame:
    """Add a `turn_ref` id that increases within each conversation, even across partitions."""
    df = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) conv_id",
        "turn",
        "coalesce(role, '') role",
        "coalesce(text, '') text",
    )
    partitioned = df.repartitionByRange(
        "conv_id", "turn", "role", F.substring("text", 1, RANGE_CHARS)
    )
    derived_cols = aliased_columns(
        turn_ref="monotonically_increasing_id()",
        digest="unhex(sha2(concat(octet_length(role), ':', role, text), 256))",
        chars="length(text)",
    )
    return staged(
        partitioned.sortWithinPartitions(*df.columns).select("*", *derived_cols)
    )


def _compute_prefix_fingerprints(stored: DataFrame, monoid: HashMonoid) -> DataFrame:
    """Compute the prefix fingerprints before (`parent`) and including (`node`) each stored turn."""
    block_key = ["conv_id", "block"]
    turn_cols = aliased_columns(
        block=f"turn_ref DIV {BLOCK_TURNS}", own=monoid.of_turn("digest", "chars")
    )
    turn_prefixes = monoid.with_products_before(
        stored.select("conv_id", "turn_ref", *turn_cols),
        "own",
        "PARTITION BY conv_id, block ORDER BY turn_ref",
        "in_block",
    )
    block_prefixes = monoid.with_products_before(
        turn_prefixes.groupBy(*block_key).agg(
            *aliased_columns(whole=f"max({monoid.product('in_block', 'own')})")
        ),
        "whole",
        "PARTITION BY conv_id ORDER BY block",
        "carried",
    )
    return (
        turn_prefixes.join(block_prefixes, block_key)
        .withColumn("parent", F.expr(monoid.product("carried", "in_block")))
        .select(
            "conv_id",
            "turn_ref",
            "parent",
            *aliased_columns(node=monoid.product("parent", "own")),
        )
    )


def _build_node_members(
    prefixes: DataFrame, forks: DataFrame | None, monoid: HashMonoid
) -> DataFrame:
    """Return one row per conversation and `node` on its path, with the `parent` and `turn_ref`."""
    prefixes = staged(prefixes)
    conversations = prefixes.where("node.turns = 1").select("conv_id")
    if forks is not None:
        forks = _deduplicate_forks(conversations, forks)
        conversations = forks.select("conv_id")
        prefixes = _build_forked_prefixes(prefixes, forks, monoid)
    roots = conversations.withColumn("node", F.expr(monoid.identity))
    return prefixes.unionByName(roots, allowMissingColumns=True)


def _deduplicate_forks(conversations: DataFrame, forks: DataFrame) -> DataFrame:
    fork_expr = "struct(greatest(bigint(head), 0) AS head, bigint(base_id) AS base_id)"
    valid_forks = forks.where("conv_id IS NOT NULL").select(
        *aliased_columns(conv_id="bigint(conv_id)", fork=fork_expr)
    )
    return (
        valid_forks.unionByName(conversations, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            *aliased_columns(
                head="coalesce(min(fork).head, 0)", base_id="min(fork).base_id"
            )
        )
    )


def _build_forked_prefixes(
    prefixes: DataFrame, forks: DataFrame, monoid: HashMonoid
) -> DataFrame:
    """Union the prefixes inherited from each base with the fork's own suffix rebased onto them."""
    by_depth = prefixes.withColumn("depth", F.col("node.turns"))
    max_depth = by_depth.agg(F.max("depth")).first()[0] or 1
    lookup_keys = forks.where("head > 0").selectExpr(
        "conv_id",
        "base_id",
        f"explode(sequence(1L, least(head, {max_depth:d}))) AS depth",
    )
    bases = by_depth.withColumnRenamed("conv_id", "base_id")
    inherited = staged(
        salted_join(lookup_keys, bases, ["base_id", "depth"], F.col("conv_id"), "inner")
    )
    heads = inherited.groupBy("conv_id").agg(F.max("node").alias("taken"))
    skipped = by_depth.selectExpr("conv_id", "depth AS head", "node AS skipped")
    fork_points = forks.join(skipped, ["conv_id", "head"], "left").join(
        heads, "conv_id", "left"
    )
    fork_points = fork_points.withColumns(
        {
            name: F.expr(f"coalesce({name}, {monoid.identity})")
            for name in ("taken", "skipped")
        }
    )
    fingerprint_cols = ("parent", "node")
    rebased = (
        _join_by_conversation(prefixes, fork_points)
        .where("node.turns > head")
        .withColumns(
            {name: F.expr(monoid.suffix(name, "skipped")) for name in fingerprint_cols}
        )
        .withColumns(
            {name: F.expr(monoid.product("taken", name)) for name in fingerprint_cols}
        )
    )
    return inherited.select(*prefixes.columns).union(rebased.select(*prefixes.columns))


def _join_by_conversation(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    salt = F.expr(f"node.turns DIV {BLOCK_TURNS}")
    return salted_join(rows, conversations, ["conv_id"], salt, "inner")


def _has_collision(members: DataFrame, stored: DataFrame) -> bool:
    """Return whether any two different prefixes have the same fingerprint.

    By induction, prefixes are equal if they have the same parent and equal last turns. References
    to the same turn are trivially equal, so turns are only read for nodes with multiple references.
    """
    edges = members.select(
        F.xxhash64("node").alias("key"), "node", "parent", "turn_ref"
    ).distinct()
    candidates = staged(filter_duplicate_keys(edges, "key", "parent", "turn_ref"))
    edge_content = F.struct("parent", "role", "text")
    differs = (F.min(edge_content) != F.max(edge_content)).alias("differs")
    compared = candidates.join(stored, "turn_ref").groupBy("node").agg(differs)
    return not compared.where("differs").isEmpty()


def _aggregate_nodes_and_ends(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute per-node statistics and each conversation's terminal node.

    Each node is owned by its smallest `conv_id`, so subtree metrics are sums over a node's members.
    A conversation owns at most one leaf. Its savings (`shares`) are the length of the prefix it has
    in common with a smaller `conv_id`, which ends where the nodes it owns begin.
    """
    nodes = members.groupBy("node", "parent").agg(
        *aliased_columns(
            conv_id="min(conv_id)", n_convs="count(*)", turn_ref="min(turn_ref)"
        )
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        *aliased_columns(n_children="count(*)")
    )
    nodes = staged(nodes.join(child_counts, "node", "left").fillna(0, "n_children"))

    owned_nodes = nodes.selectExpr(
        "conv_id", "coalesce(parent.chars, 0) above", "n_children = 0 is_leaf"
    )
    path_aggs = aliased_columns(
        end="max(node)",
        shares="coalesce(min(above), max(node).chars)",
        leaves="count_if(is_leaf)",
    )
    path_rows = members.unionByName(owned_nodes, allowMissingColumns=True)
    conversations = staged(path_rows.groupBy("conv_id").agg(*path_aggs))

    saved_expr = "(shares - coalesce(parent.chars, 0))"
    subtree_stats = (
        _join_by_conversation(members, conversations.drop("end"))
        .groupBy("node")
        .agg(
            *aliased_columns(
                n_leaves="sum(leaves)", saved_chars=f"sum(greatest({saved_expr}, 0))"
            )
        )
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    node_stats = salted_join(nodes, parents, ["parent"], F.col("conv_id")).join(
        subtree_stats, "node"
    )
    stat_cols = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    return (
        node_stats.selectExpr(
            "node", "turn_ref", "conv_id", "node.turns AS depth", *stat_cols
        ),
        conversations.select(F.col("end").alias("node"), "conv_id"),
    )
