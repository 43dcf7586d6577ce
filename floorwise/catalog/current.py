"""Select the calculations that represent the current state of the portfolio.

Calculations are selected before any values are read, so values from other calculations never reach
a pivot. The selection is cached for later reports until the catalog changes. If the selected
version has no calculation, there is no fallback to an older version: a missing report is better
than a silently stale one.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.models import (
    IS_ACTIVE_PREMISE_MODEL,
    OBJECT_STAGE_KEY,
    active_models,
    get_models_with_stage,
)
from floorwise.functions import quoted
from floorwise.operators.lookup import Lookup
from floorwise.operators.picks import first_per_group
from floorwise.sources.warehouse import Warehouse

# Sentinel version number that selects the highest available version.
LATEST_VERSION = 999

SELECTED_CALC_COLUMNS = ("model_id", "model_version_id", "version_index", "calc_id")

# Tables that every calculation selection depends on.
CATALOG_TABLES = ("dict_entries", "bim_models", "model_versions", "calcs")


def premise_calc_lookup(
    source: Warehouse,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
) -> Lookup:
    """Return the result of `premise_choice` as a lookup keyed by `calc_id`."""
    selection_args = (None if objects is None else sorted(set(objects)), stage, version)
    select_calcs = partial(premise_choice, source, *selection_args)
    return source.stored_choice(
        ["premise", *selection_args], CATALOG_TABLES, select_calcs
    )


def volume_calc_lookup(source: Warehouse) -> Lookup:
    """Return the result of `volume_choice` as a lookup keyed by `calc_id`."""
    select_calcs = partial(volume_choice, source)
    return source.stored_choice(
        "volumes", (*CATALOG_TABLES, "object_sheet"), select_calcs
    )


def premise_choice(
    source: Warehouse,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
) -> DataFrame:
    """Select the earliest premise calculation of the requested version per object and stage.

    The version is resolved across all active premise models of the object and stage.
    `objects` and `stage` are optional filters.
    """
    models_df = get_models_with_stage(source).where(IS_ACTIVE_PREMISE_MODEL)
    if objects is not None:
        models_df = models_df.where(F.col("construction_object_id").isin(list(objects)))
    if stage is not None:
        models_df = models_df.where(F.col("stage") == stage)
    candidates_df = _join_versions_and_calcs(source, models_df, "premise")
    if version != LATEST_VERSION:
        candidates_df = candidates_df.where(F.col("version_index") == version)
    order_by = "version_index DESC, calculated_at NULLS LAST, calc_id NULLS LAST"
    selected_df = first_per_group(candidates_df, OBJECT_STAGE_KEY, order_by)
    return selected_df.select(*OBJECT_STAGE_KEY, *SELECTED_CALC_COLUMNS).where(
        "calc_id IS NOT NULL"
    )


def volume_choice(source: Warehouse) -> DataFrame:
    """Select the latest calculation of the highest version per configured volume model name."""
    models_df = active_models(source).where("model_type = 'volumes'")
    candidates_df = _join_versions_and_calcs(source, models_df, "volumes")
    order_by = (
        "version_index DESC, model_version_id, calculated_at DESC NULLS LAST, calc_id"
    )
    selected_df = first_per_group(candidates_df, ["model_name"], order_by)
    model_columns = ("model_name", "construction_object_id", "object_name", "stage")
    return selected_df.select(*model_columns, *SELECTED_CALC_COLUMNS).where(
        "calc_id IS NOT NULL"
    )


def get_latest_calc_ids(source: Warehouse) -> DataFrame:
    """Return the `calc_id`s of each unarchived model's highest version.

    This is a superset of any latest-version selection.
    """
    unarchived_df = source.table("bim_models").where("is_archived IS NOT TRUE")
    version_rank = F.expr(
        "rank() OVER (PARTITION BY model_id ORDER BY version_index DESC)"
    )
    versions_df = source.table("model_versions").join(
        unarchived_df, "model_id", "left_semi"
    )
    latest_versions_df = versions_df.withColumn("place", version_rank).where(
        "place = 1"
    )
    calcs_df = source.table("calcs").join(
        latest_versions_df, "model_version_id", "left_semi"
    )
    return calcs_df.select("calc_id").distinct()


def join_object_stage(calc_lookup: Lookup, report_df: DataFrame) -> DataFrame:
    """Filter a report to the selected calculations and prepend their object and stage columns."""
    return calc_lookup.attach(report_df, *OBJECT_STAGE_KEY).select(
        *OBJECT_STAGE_KEY, *map(quoted, report_df.columns)
    )


def _join_versions_and_calcs(
    source: Warehouse, models_df: DataFrame, calc_type: str
) -> DataFrame:
    versions_df = source.table("model_versions").drop("created_at")
    calcs_df = (
        source.table("calcs")
        .where(f"calc_type = '{calc_type}'")
        .selectExpr("model_version_id", "calc_id", "created_at AS calculated_at")
    )
    return models_df.join(versions_df, "model_id").join(
        calcs_df, "model_version_id", "left"
    )
