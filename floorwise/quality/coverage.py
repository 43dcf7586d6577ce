"""Coverage check that explains why an object is missing from the premise reports."""

from pyspark.sql import DataFrame

from floorwise.catalog.current import premise_choice
from floorwise.catalog.models import (
    IS_ACTIVE_PREMISE_MODEL,
    OBJECT_STAGE_KEY,
    get_models_with_stage,
)
from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.functions import aliased_columns
from floorwise.sources.warehouse import Warehouse

COVERAGE_STATUS = """CASE WHEN latest_version IS NULL THEN 'no_versions'
                 WHEN calc_id IS NULL THEN 'not_calculated'
                 WHEN has_values IS NULL THEN 'no_values'
                 ELSE 'ok' END"""


def premise_coverage(source: Warehouse) -> DataFrame:
    """Return the latest version's coverage status per object and stage with an active premise model.

    Reports never fall back to older versions automatically, so `last_stored_version` shows which
    one to request until the latest is available.
    """
    stored_versions_df = snapshot_lookup(source, ["premise"]).rows.selectExpr(
        "model_version_id", "true AS is_stored"
    )
    aggregations = aliased_columns(
        latest_version="max(version_index)",
        last_stored_version="max(version_index) FILTER (WHERE is_stored)",
    )
    selected_calcs_df = premise_choice(source).select(*OBJECT_STAGE_KEY, "calc_id")
    calcs_with_values_df = (
        source.table("premise_values")
        .selectExpr("calc_id", "true AS has_values")
        .distinct()
    )
    return (
        get_models_with_stage(source)
        .where(IS_ACTIVE_PREMISE_MODEL)
        .join(source.table("model_versions"), "model_id", "left")
        .join(stored_versions_df, "model_version_id", "left")
        .groupBy(*OBJECT_STAGE_KEY)
        .agg(*aggregations)
        .join(
            selected_calcs_df.join(calcs_with_values_df, "calc_id", "left"),
            list(OBJECT_STAGE_KEY),
            "left",
        )
        .select("*", *aliased_columns(status=COVERAGE_STATUS))
        .drop("has_values")
    )
