"""A fragment-and-replicate join for keys that may be skewed on both sides.

Salting splits one side and replicates the other, which must therefore be small, and adaptive
execution cannot split a full outer join. Here a skewed key's rows are hashed into buckets (strips)
on each side, and each pair of left and right strips (a tile) is joined separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns, quoted
from floorwise.operators.lookup import Lookup
from floorwise.session import materialize

STRIP_ROWS = 128

SIDES = ("left", "right")
TILE_KEY = ["key", "left_strip", "right_strip"]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Run an 'inner', 'left', 'right' or 'outer' join, returning the structs `key`, `left` and `right`.

    The join is null-safe. `left` and `right` hold each side's non-key columns, and are null on the
    missing side of an unmatched row. A key is split once it has more than `strip_rows` rows on a
    side, which does not affect the result. Each input is computed once.
    """
    rows = _pack_into_structs(left, key, "left").unionByName(
        _pack_into_structs(right, key, "right"), True
    )
    # Materialized row ids spread even identical rows across strips, and are stable on task retries.
    rows = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strip_counts = {
        f"{side}_strips": f"least(ceil(count(`{side}`) / {strip_rows:d}), {4 * num_partitions})"
        for side in SIDES
    }
    skewed_keys = (
        rows.groupBy("key")
        .agg(*aliased_columns(**strip_counts))
        .where("left_strips > 1 OR right_strips > 1")
    )
    with_strip_counts = Lookup.measured(skewed_keys, ("key",)).attach(
        rows, how="left", spread_by="serial"
    )
    tiles = _replicate_to_tiles(with_strip_counts, *SIDES).join(
        _replicate_to_tiles(with_strip_counts, *reversed(SIDES)), TILE_KEY, how
    )
    # A strip may be empty by chance. Rows joined to it look unmatched but have matches in other tiles.
    is_matched = F.isnotnull("left") & F.isnotnull("right")
    is_unmatched = ~F.coalesce("left_has_partner", "right_has_partner", F.lit(False))
    return tiles.where(is_matched | is_unmatched).select("key", *SIDES)


def _pack_into_structs(df: DataFrame, key: Sequence[str], side: str) -> DataFrame:
    value_columns = (quoted(name) for name in df.columns if name not in key)
    return df.select(
        F.struct(*map(quoted, key)).alias("key"), F.struct(*value_columns).alias(side)
    )


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Assign each row of `side` to one strip and replicate it for every strip of `other_side`."""
    return df.where(F.isnotnull(side)).selectExpr(
        "key",
        quoted(side),
        f"pmod(xxhash64(serial), greatest({side}_strips, 1)) AS {side}_strip",
        f"explode(sequence(0L, greatest({other_side}_strips, 1) - 1)) AS {other_side}_strip",
        f"{other_side}_strips > 0 AS {side}_has_partner",
    )
