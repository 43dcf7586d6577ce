"""Validation rules that lots must pass for area sheets and sales reconciliation to be correct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup
from floorwise.premises.parameters import PARAMETER_TYPES
from floorwise.premises.parts import Premises
from floorwise.premises.rules import (
    FLATS,
    FLOOR_FROM_PREMISE_NO,
    HAS_PREMISE_NO,
    PARKING,
    SALE_PARAMETERS,
)
from floorwise.premises.saleable import LOT_KEY, saleable_parts

# Lot-level parameters that are repeated on each of the lot's parts.
SHARED_PARAMETERS = (
    *("section_no", "room_no", "flat_type", "sale_type", "rooms", "sale_rooms"),
    *("full_area", "living_area", "non_summer_area", "common_area"),
)
LOCATION_PARAMETERS = (
    "premise_no",
    "section_int",
    "flat_index",
    "position",
    "floor",
    "part_no",
)
ACCEPTANCE_PARAMETERS = (*SALE_PARAMETERS, *SHARED_PARAMETERS, *LOCATION_PARAMETERS)

LOCATION_KEY = ("calc_id", "sale_group", "section_int", "floor_no", "place_index")
IS_PARKING = f"sale_group = '{PARKING}'"


def get_lots_with_location(premises: Premises) -> DataFrame:
    """Return each lot with its `LOCATION_KEY`, `first_parts` count and `on_floor` flag.

    `on_floor` is true if any part is on the floor encoded in the premise number.
    """
    agg_exprs = aliased_columns(
        section_int="min(section_int)",
        floor_no=FLOOR_FROM_PREMISE_NO,
        place_index=f"min(if({IS_PARKING}, position, flat_index))",
        first_parts="count_if(endswith(part_no, '.1'))",
        on_floor=f"count_if(floor = {FLOOR_FROM_PREMISE_NO}) > 0",
    )
    return (
        saleable_parts(premises, *LOCATION_PARAMETERS)
        .where(HAS_PREMISE_NO)
        .groupBy(*LOT_KEY)
        .agg(*agg_exprs)
    )


def find_lot_violations(premises: Premises, lots_df: DataFrame) -> DataFrame:
    """Return one row per lot, violated `rule` and `field`, with the observed number in `found`.

    - `parts_disagree`: the parts have `found` distinct values; reports use the minimum.
    - `first_part`: `found` parts of a flat end in '.1', so its areas are counted that many times.
    - `no_place`: a join key used to match the lot to the sales system is null.
    - `wrong_floor`: no part is on the floor encoded in the premise number.
    - `shared_place`: `found` lots share a location, and each matches all of its sales rows.

    `lots_df` is the output of `get_lots_with_location` and is read several times.
    """
    return (
        _find_part_conflicts(premises)
        .union(_find_single_lot_violations(lots_df))
        .union(_find_duplicate_locations(lots_df))
    )


def _find_part_conflicts(premises: Premises) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    string_exprs = {
        name: name if PARAMETER_TYPES[name] == "string" else f"string({name} + 0)"
        for name in SHARED_PARAMETERS
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in string_exprs.items())
    return (
        saleable_parts(premises, "premise_no", *SHARED_PARAMETERS)
        .where(HAS_PREMISE_NO)
        .selectExpr(
            *LOT_KEY, f"stack({len(string_exprs)}, {stack_args}) AS (field, value)"
        )
        .where("value IS NOT NULL")
        .groupBy(*LOT_KEY, *aliased_columns(rule="'parts_disagree'"), "field")
        .agg(F.count_distinct("value").alias("found"))
        .where("found > 1")
    )


def _find_single_lot_violations(lots_df: DataFrame) -> DataFrame:
    checks = (
        (
            "first_part",
            "'part_no'",
            "first_parts",
            f"sale_group = '{FLATS}' AND first_parts != 1",
        ),
        ("no_place", "'section_int'", "NULL", "section_int IS NULL"),
        ("no_place", "'floor_no'", "NULL", "floor_no IS NULL"),
        (
            "no_place",
            f"if({IS_PARKING}, 'position', 'flat_index')",
            "NULL",
            "place_index IS NULL",
        ),
        (
            "wrong_floor",
            "'floor_no'",
            "floor_no",
            "floor_no IS NOT NULL AND NOT on_floor",
        ),
    )
    stack_args = (
        f"'{rule}', {field}, bigint({found}), {condition}"
        for rule, field, found, condition in checks
    )
    stack_sql = (
        f"stack({len(checks)}, {', '.join(stack_args)}) (rule, field, found, is_broken)"
    )
    return lots_df.selectExpr(*LOT_KEY, stack_sql).where("is_broken").drop("is_broken")


def _find_duplicate_locations(lots_df: DataFrame) -> DataFrame:
    duplicate_keys_df = (
        lots_df.dropna(subset=list(LOCATION_KEY))
        .groupBy(*LOCATION_KEY)
        .count()
        .where("count > 1")
    )
    conflicting_lots_df = Lookup.measured(duplicate_keys_df, LOCATION_KEY).attach(
        lots_df, spread_by="premise_no"
    )
    return conflicting_lots_df.selectExpr(
        *LOT_KEY, "'shared_place'", "'premise_no'", "count"
    )
