"""Parse CRM lots and map model lots to the CRM's schema."""

from pyspark.sql import DataFrame

from floorwise.catalog.current import premise_calc_lookup
from floorwise.catalog.dictionary import DESIGN_STAGE
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import cast_text
from floorwise.operators.picks import first_per_group
from floorwise.premises.parts import Premises, PremiseValues
from floorwise.premises.rules import (
    FLATS,
    FLOOR_FROM_PREMISE_NO,
    IS_PARKING_SPACE,
    IS_SALEABLE,
    PARKING,
    RETAIL,
    SALE_PARAMETERS,
    STORAGE,
)
from floorwise.sources.schemas import NUMERIC_SHEET_COLUMNS
from floorwise.sources.warehouse import Warehouse

# Lots get renumbered, so the two systems are joined on location.
LOCATION_KEY = (
    "construction_object_id",
    "lot_kind",
    "section_int",
    "floor_no",
    "flat_index",
)

# Maps each model destination to the CRM's lot kind.
LOT_KINDS = {FLATS: "Квартира", STORAGE: "Кладовая", PARKING: "Паркинг", RETAIL: "Офис"}

_LOT_KIND_CASES = " ".join(
    f"WHEN '{destination}' THEN '{lot_kind}'"
    for destination, lot_kind in LOT_KINDS.items()
)

# Maps each model lot column to its SQL expression over a part and the parameters it requires.
MODEL_COLUMNS = {
    "lot_kind": (f"CASE destination {_LOT_KIND_CASES} ELSE room_kind END", ()),
    "section_int": ("section_int", ("section_int",)),
    "floor_no": (FLOOR_FROM_PREMISE_NO, ("premise_no",)),
    "flat_index": (
        f"if({IS_PARKING_SPACE}, position, flat_index)",
        ("position", "flat_index"),
    ),
    "rooms": ("rooms", ("rooms",)),
    "total_area": (f"if({IS_PARKING_SPACE}, part_area, full_area)", ("part_area",)),
    "area_no_balcony": ("non_summer_area", ("non_summer_area",)),
    "balcony_area": ("balcony_area", ("balcony_area",)),
    "loggia_area": (
        "warm_loggia_area + cold_loggia_area",
        ("warm_loggia_area", "cold_loggia_area"),
    ),
    "terrace_area": ("terrace_area", ("terrace_area",)),
    "sale_type": ("sale_type", ()),
    "flat_type": ("flat_type", ("flat_type",)),
}

MATCH_COLUMNS = (*LOCATION_KEY[1:], "total_area")


def crm_lots(export_df: DataFrame) -> DataFrame:
    """Parse a batch or streaming CRM export into typed lots, dropping header and footer rows."""
    return export_df.where("row_no != 0 AND code IS NOT NULL").selectExpr(
        "construction_object_id",
        "row_no",
        "code",
        "nullif(regexp_extract(lot_name, '(?s)-(.*)'), '') AS crm_no",
        "room_kind AS lot_kind",
        *(
            f"{cast_text(name, data_type)} AS {name}"
            for name, data_type in NUMERIC_SHEET_COLUMNS["crm_export"].items()
        ),
        "sale_type",
        "flat_type",
    )


def get_lots_by_calc(premises: Premises, *columns: str) -> DataFrame:
    """Return each calculation's lots with `model_no` and the given `MODEL_COLUMNS` (default: all).

    Parts are deduplicated to one row per lot, keeping the part with the largest `full_area`.
    """
    column_specs = {name: MODEL_COLUMNS[name] for name in columns or MODEL_COLUMNS}
    parameters = [
        parameter
        for _, dependencies in column_specs.values()
        for parameter in dependencies
    ]
    parts_df = premises.parts(*SALE_PARAMETERS, "room_no", "full_area", *parameters)
    lots_df = first_per_group(
        parts_df.where(f"{IS_SALEABLE} AND room_no IS NOT NULL"),
        ["calc_id", "room_no"],
        "full_area DESC NULLS LAST, element_id",
    )
    column_exprs = {name: sql for name, (sql, _) in column_specs.items()}
    return lots_df.select(
        "calc_id", *aliased_columns(model_no="room_no", **column_exprs)
    )


def model_lots(
    source: Warehouse, *columns: str, stage: str = DESIGN_STAGE
) -> DataFrame:
    """Return `get_lots_by_calc` for each object's current model, keyed by object instead."""
    calc_lookup = premise_calc_lookup(source, stage=stage)
    lots_df = get_lots_by_calc(PremiseValues.of(source, calc_lookup), *columns)
    object_lots_df = calc_lookup.attach(
        lots_df, "construction_object_id", spread_by="model_no"
    )
    return object_lots_df.select(
        "construction_object_id", *lots_df.drop("calc_id").columns
    )
