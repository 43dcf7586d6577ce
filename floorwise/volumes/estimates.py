"""Structural quantities estimated from an object's floor directory, before it has a model."""

from pyspark.sql import DataFrame

from floorwise.catalog.directory import build_floor_directory
from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup
from floorwise.operators.picks import first_per_group
from floorwise.session import materialize
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import StructuralExtract
from floorwise.volumes.standards import (
    FLOOR_KEY,
    IS_PLACED,
    floor_sums,
    compute_standards,
)

OBJECT_ID = "construction_object_id"
FLOOR_KIND_KEY = ("morphotype", "floor_type")


def standard_estimates(extract: StructuralExtract, measure: str) -> DataFrame:
    """Compare estimated and modelled quantities per object and structure type.

    The estimate is the sum of the standards of the planned floors. Floors are summed per stage, so
    an object modelled in two stages is not double-counted; `modelled` is the mean of its stages.
    """
    sums_df = materialize(floor_sums(extract, measure, by=["stage"]).where(IS_PLACED))
    estimated_df = (
        Lookup.measured(compute_standards(sums_df), FLOOR_KIND_KEY)
        .attach(
            _count_planned_floors(extract.source),
            "sk_name",
            "standard",
            spread_by=OBJECT_ID,
        )
        .groupBy(OBJECT_ID, "sk_name", "planned_floors")
        .agg(
            *aliased_columns(
                covered_floors="sum(floors)", estimate="sum(floors * standard)"
            )
        )
    )
    mean_of_stages = aliased_columns(modelled="sum(total) / count(DISTINCT stage)")
    modelled_df = sums_df.groupBy(OBJECT_ID, "sk_name").agg(*mean_of_stages)
    comparison_df = estimated_df.join(modelled_df, [OBJECT_ID, "sk_name"], "left")
    return comparison_df.select(
        "*", *aliased_columns(ratio="try_divide(modelled, estimate)")
    )


def _count_planned_floors(source: Warehouse) -> DataFrame:
    """Count `floors` per object and floor kind, with the object's total as `planned_floors`."""
    return (
        first_per_group(
            build_floor_directory(source), FLOOR_KEY, "section_id, floor_id"
        )
        .dropna(subset=[*FLOOR_KEY, *FLOOR_KIND_KEY])
        .groupBy(OBJECT_ID, *FLOOR_KIND_KEY)
        .agg(*aliased_columns(floors="count(*)"))
        .select(
            "*",
            *aliased_columns(
                planned_floors=f"sum(floors) OVER (PARTITION BY {OBJECT_ID})"
            ),
        )
    )
