"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute `value_count` and each of the linearly interpolated `quantiles` per group.

    Spark's `percentile` collects a group's values in one task. Here a sketch first bounds each
    quantile. Clamping values to those bounds preserves the ranks inside them and collapses the values
    outside into two counts, so only about 8 / `accuracy` of a group is ever sorted in one task.

    `df` is read twice and must have no nulls in `group_columns` or `value_column`.
    """
    margin = 3 / accuracy
    probabilities = list(quantiles.values())
    bound_probabilities = [
        min(1, max(0, p + offset))
        for p in probabilities
        for offset in (-margin, margin)
    ]
    sketch = f"percentile_approx({value_column}, {_double_array_sql(bound_probabilities)}, {accuracy})"
    # In a small group the margin is narrower than one rank, so the group is left unclamped.
    bounds = df.groupBy(*group_columns).agg(
        *aliased_columns(
            value_count="count(*)", _edges=f"if(count(*) > {accuracy}, {sketch}, NULL)"
        )
    )
    clamped = F.expr(
        f"least(greatest({value_column}, _edges[2 * _no]), _edges[2 * _no + 1])"
    )
    histogram = (
        Lookup.measured(bounds, tuple(group_columns))
        .attach(df.select(*group_columns, value_column))
        .selectExpr(
            "*", f"posexplode({_double_array_sql(probabilities)}) AS (_no, _share)"
        )
        .groupBy(*group_columns, "value_count", "_no", clamped.alias("_value"))
        .count()
    )
    value_window = Window.partitionBy(*group_columns, "_no").orderBy("_value")
    quantile_exprs = {
        name: _interpolation_sql(index, p)
        for index, (name, p) in enumerate(quantiles.items())
    }
    return (
        histogram.withColumn("_up_to", F.sum("count").over(value_window))
        .groupBy(*group_columns, "value_count")
        .agg(*aliased_columns(**quantile_exprs))
    )


def _interpolation_sql(index: int, probability: float) -> str:
    position = f"({probability}D * (value_count - 1))"
    lower, upper = (
        f"min(if(_no = {index} AND _up_to > {round_func}({position}), _value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _double_array_sql(numbers: Sequence[float]) -> str:
    return f"array({', '.join(f'{number}D' for number in numbers)})"
