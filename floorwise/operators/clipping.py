"""Outlier-resistant means using iterative sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup, fits_broadcast
from floorwise.session import materialize

# Prevents rounding error from clipping values on a bound, e.g. in a group of identical values.
CLIP_TOLERANCE = 1e-6


def sigma_clipped_means(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    sigmas: float,
    max_passes: int,
) -> DataFrame:
    """Return each group's `value_count`, and its `kept_count` and `mean` after clipping `passes`.

    Each pass drops values more than `sigmas` population standard deviations from the mean of the
    remaining values. These always form an interval, so a pass is a single aggregation that narrows
    one row of bounds per group. The values are never rewritten, and converged groups are skipped.

    `df` is scanned once per pass and must have no nulls in `group_cols` or `value_col`.
    """
    max_deviation = f"({sigmas}D * stddev_pop({value_col}) + {CLIP_TOLERANCE}D)"
    lower_bound = f"avg({value_col}) - {max_deviation}"
    upper_bound = f"avg({value_col}) + {max_deviation}"
    agg_exprs = {
        "kept_count": "count(*)",
        "mean": f"avg({value_col})",
        "_low": f"greatest(min({value_col}), {lower_bound})",
        "_high": f"least(max({value_col}), {upper_bound})",
        "_has_outliers": f"min({value_col}) < {lower_bound} OR max({value_col}) > {upper_bound}",
    }
    stats_df = materialize(
        df.groupBy(*group_cols).agg(
            *aliased_columns(value_count="count(*)", passes="0", **agg_exprs)
        )
    )
    can_broadcast = fits_broadcast(stats_df)
    for pass_number in range(1, max_passes + 1):
        unconverged_df = stats_df.where("_has_outliers")
        if unconverged_df.isEmpty():
            break
        clipped_stats_df = (
            Lookup(unconverged_df, tuple(group_cols), can_broadcast)
            .attach(df.select(*group_cols, value_col), "value_count", "_low", "_high")
            .where(f"{value_col} BETWEEN _low AND _high")
            .groupBy(*group_cols, "value_count")
            .agg(*aliased_columns(passes=str(pass_number), **agg_exprs))
        )
        stats_df = materialize(
            clipped_stats_df.unionByName(stats_df.where("NOT _has_outliers"))
        )
    return stats_df.select(*group_cols, "value_count", "kept_count", "passes", "mean")
