"""Track structural quantities across a model's snapshots."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import difference, total
from floorwise.history.steps import STEP_KEY, expand_to_step_sides
from floorwise.operators.lookup import Lookup


def compute_quantity_trend(snapshots: Lookup, elements_df: DataFrame) -> DataFrame:
    """Return the element count, volume and volume change per snapshot and structure type.

    A removed type gets one final row, with a zero count and volume.
    """
    calc_totals_df = elements_df.groupBy("calc_id", "sk_name").agg(
        *aliased_columns(elements="count(*)", volume=total("volume"))
    )
    new_volume = total("volume", "is_new")
    old_volume = total("volume", "NOT is_new")
    metrics = aliased_columns(
        elements=total("elements", "is_new"),
        volume=new_volume,
        volume_change=f"if(seq > 1, {difference(new_volume, old_volume)}, NULL)",
    )
    return (
        expand_to_step_sides(snapshots, calc_totals_df)
        .groupBy(*STEP_KEY, "sk_name")
        .agg(*metrics)
    )
