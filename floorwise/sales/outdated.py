"""Check whether mismatched CRM areas are stale values from an earlier model version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.current import premise_calc_lookup
from floorwise.catalog.dictionary import DESIGN_STAGE
from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import difference, round_number
from floorwise.operators.lookup import Lookup
from floorwise.premises.parts import PremiseValues
from floorwise.sales.lots import MATCH_COLUMNS, LOCATION_KEY, crm_lots, get_lots_by_calc
from floorwise.sales.nearest import AREA_OR_ZERO, NearestAreas
from floorwise.session import materialize
from floorwise.sources.warehouse import Warehouse

OBJECT_ID = "construction_object_id"


def find_outdated_areas(source: Warehouse) -> DataFrame:
    """Return CRM rows whose area differs from the model's, with the latest version that had it.

    Each row is matched to the lot at its location with the same number, or else the nearest area.
    If `matching_version` is set, the CRM area is merely outdated. If it is null, the area appears
    in no stored version of the model and needs manual review.
    """
    current_lookup = premise_calc_lookup(source, stage=DESIGN_STAGE)
    models_df = current_lookup.rows.selectExpr(
        OBJECT_ID, "model_id", "version_index AS current_index"
    )
    snapshots_df = snapshot_lookup(source, ["premise"]).rows.join(models_df, "model_id")
    history_lookup = source.choice(
        snapshots_df.select("calc_id", OBJECT_ID, "version_index", "current_index")
    )
    lots_df = get_lots_by_calc(PremiseValues.of(source, history_lookup), *MATCH_COLUMNS)
    lots_df = materialize(history_lookup.attach(lots_df, spread_by="model_no"))
    past_areas_df = (
        lots_df.where("version_index < current_index")
        .groupBy(
            OBJECT_ID, "model_no", *aliased_columns(area=round_number("total_area"))
        )
        .agg(*aliased_columns(matching_version="max(version_index)"))
    )
    mismatched_df = (
        _match_model_lots(
            crm_lots(source.table("crm_export")),
            current_lookup.restrict(lots_df, "model_no"),
        )
        .where(f"{difference('crm_area', 'model_area')} != 0")
        .withColumn("area", F.expr(round_number("crm_area")))
    )
    object_lookup = Lookup(current_lookup.rows, (OBJECT_ID,), current_lookup.is_small)
    return object_lookup.attach(
        mismatched_df.join(past_areas_df, [OBJECT_ID, "model_no", "area"], "left")
    ).select(
        OBJECT_ID,
        "crm_no",
        "model_no",
        "crm_area",
        "model_area",
        "version_index",
        "matching_version",
    )


def _match_model_lots(crm_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Join each CRM row to the best-matching model lot at its location, dropping unmatched rows."""
    lots_by_number_df = model_df.select(
        F.struct(*LOCATION_KEY).alias("place"),
        *aliased_columns(crm_no="model_no", numbered_area=AREA_OR_ZERO),
    )
    matched_df = NearestAreas.of(model_df).attach(crm_df).where("matches > 0")
    best_match_columns = aliased_columns(
        model_no="if(numbered_area IS NULL, model_no, crm_no)",
        crm_area=AREA_OR_ZERO,
        model_area="coalesce(numbered_area, model_area)",
    )
    return (
        Lookup.measured(lots_by_number_df, ("place", "crm_no"))
        .attach(
            matched_df.withColumn("place", F.struct(*LOCATION_KEY)),
            how="left",
            spread_by="row_no",
        )
        .select(OBJECT_ID, "crm_no", *best_match_columns)
    )
