"""Join CRM lots to model lots on location and compare their areas."""

from pyspark.sql import DataFrame

from floorwise.errors import UsageError
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import difference, round_number, total
from floorwise.operators.tiled_join import tiled_join
from floorwise.sales.lots import LOCATION_KEY

# The CRM is the left side of the join.
JOIN_TYPES = ("inner", "left", "right", "outer")

DELTA_COLUMNS = {
    "total_area": "total_delta",
    "area_no_balcony": "no_balcony_delta",
    "balcony_area": "balcony_delta",
    "loggia_area": "loggia_delta",
    "terrace_area": "terrace_delta",
}


def reconcile(crm_df: DataFrame, model_df: DataFrame, how: str = "outer") -> DataFrame:
    """Return matched pairs and, depending on `how`, unmatched lots, with the area difference."""
    if how not in JOIN_TYPES:
        raise UsageError(
            f"unknown join kind {how!r}; choose from {', '.join(JOIN_TYPES)}"
        )
    comparison_columns = aliased_columns(
        status="if(model IS NULL, 'crm_only', if(crm IS NULL, 'model_only', 'matched'))",
        crm_no="crm.crm_no",
        model_no="model.model_no",
        crm_area="coalesce(crm.total_area, 0)",
        model_area="coalesce(model.total_area, 0)",
        area_delta=difference("crm.total_area", "model.total_area"),
    )
    crm_areas_df = crm_df.select(*LOCATION_KEY, "crm_no", "total_area")
    model_areas_df = model_df.select(*LOCATION_KEY, "model_no", "total_area")
    return _join_on_location(crm_areas_df, model_areas_df, how).select(
        "place.*", *comparison_columns
    )


def summarize_reconciliation(crm_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return match counts and the CRM area minus the model area per object and lot kind.

    Every lot is counted once. At a location with several lots, `matched` is the smaller of the two
    sides' counts. Of those, `renumbered` and `resized` count the lots with no equal number or area
    at that location.
    """
    area_sql = "coalesce(total_area, 0)"
    lots_df = crm_df.selectExpr(
        *LOCATION_KEY, "crm_no AS number", f"{area_sql} AS area", "true AS is_sold"
    ).union(model_df.selectExpr(*LOCATION_KEY, "model_no", area_sql, "false"))
    unpivot_sql = f"stack(3, 'place', '', 'number', number, 'area', string({round_number('area')}))"
    side_aggregates = aliased_columns(
        sold="count_if(is_sold)",
        modelled="count_if(NOT is_sold)",
        surplus="sum(if(is_sold, area, -area))",
    )

    def sum_sql(expression: str, attribute: str = "place") -> str:
        return total(expression, f"trait = '{attribute}'")

    match_count = "least(sold, modelled)"
    metrics = aliased_columns(
        matched=sum_sql(match_count),
        renumbered=f"{sum_sql(match_count)} - {sum_sql(match_count, 'number')}",
        resized=f"{sum_sql(match_count)} - {sum_sql(match_count, 'area')}",
        crm_only=sum_sql(f"sold - {match_count}"),
        model_only=sum_sql(f"modelled - {match_count}"),
        area_delta=round_number(sum_sql("surplus")),
    )
    return (
        lots_df.selectExpr("*", f"{unpivot_sql} AS (trait, value)")
        .groupBy(*LOCATION_KEY, "trait", "value")
        .agg(*side_aggregates)
        .groupBy("construction_object_id", "lot_kind")
        .agg(*metrics)
    )


def compute_area_deltas(crm_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the CRM value minus the model value for all five areas of each matched pair."""
    delta_exprs = {
        delta: difference(f"crm.{area}", f"model.{area}")
        for area, delta in DELTA_COLUMNS.items()
    }
    crm_areas_df = crm_df.select(*LOCATION_KEY, "code", "crm_no", *DELTA_COLUMNS)
    pairs_df = _join_on_location(
        crm_areas_df,
        model_df.select(*LOCATION_KEY, "model_no", *DELTA_COLUMNS),
        "inner",
    )
    lot_columns = ("crm.code", "crm.crm_no", "model.model_no", "place.lot_kind")
    return pairs_df.select(
        "place.construction_object_id", *lot_columns, *aliased_columns(**delta_exprs)
    )


def _join_on_location(crm_df: DataFrame, model_df: DataFrame, how: str) -> DataFrame:
    """Join null-safely on location, so all of a district's unnumbered lots can share one key."""
    return tiled_join(crm_df, model_df, LOCATION_KEY, how).toDF("place", "crm", "model")
