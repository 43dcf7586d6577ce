"""One-to-one matching of two sets of rows with non-unique match keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns

NUM_CHUNKS = 1024


def match_one_to_one(
    df: DataFrame,
    match_columns: Sequence[str],
    size_expr: str,
    *,
    large_groups: bool,
    likeness: str = "true",
) -> DataFrame:
    """Match each old `item` to at most one new `item` with the same values in `match_columns`.

    `df` has the columns `is_new` and `item`, a struct that is unique within a side. Both sides of a
    group are sorted by the integer `size_expr` and matched by rank, so the work is linear where a
    join would produce all pairs. The result has `match_columns`, `old` and `new`, with null on the
    missing side of an unmatched item. Matches must also agree on the SQL expression `likeness`,
    which unlike a column need not be shuffled alongside the item it is derived from.

    `large_groups` distributes the ranking of each group over many tasks, at the cost of three more
    shuffles. The matches are the same either way.
    """
    # Spark normalizes keys containing doubles and would shuffle again on them. A hash is unaffected.
    hashed = df.withColumn("_hash", F.hash(*match_columns, F.expr(likeness)))
    group_key = ["_hash", *match_columns, "_likeness"]
    side_key = [*group_key, "is_new"]
    derived_columns = aliased_columns(
        _likeness=likeness,
        _chunk=f"struct({size_expr}, pmod(hash(item), {NUM_CHUNKS}))",
    )
    chunked = (hashed if large_groups else hashed.repartition("_hash")).select(
        "*", *derived_columns
    )
    if large_groups:
        ranked = _rank_by_chunk(chunked, side_key)
    else:
        side_window = Window.partitionBy(*side_key).orderBy("_chunk", "item")
        ranked = chunked.withColumn("_place", F.row_number().over(side_window))
    pair_aggregates = aliased_columns(
        old="max(if(is_new, NULL, item))", new="max(if(is_new, item, NULL))"
    )
    return (
        ranked.groupBy(*group_key, "_place")
        .agg(*pair_aggregates)
        .select(*match_columns, "old", "new")
    )


def _rank_by_chunk(chunked: DataFrame, side_key: Sequence[str]) -> DataFrame:
    """Rank each row as its row number within its chunk plus the row count of all preceding chunks."""
    keyed = chunked.withColumn("_side", F.struct(*side_key))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_side").orderBy("_chunk")
    )
    offsets = (
        keyed.groupBy("_side", "_chunk")
        .count()
        .select(
            "_side", "_chunk", (cumulative_count - F.col("count")).alias("_earlier")
        )
    )
    rank_in_chunk = F.row_number().over(
        Window.partitionBy("_side", "_chunk").orderBy("item")
    )
    with_offsets = keyed.join(offsets, ["_side", "_chunk"])
    return with_offsets.withColumn("_place", F.col("_earlier") + rank_in_chunk)
