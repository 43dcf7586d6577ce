"""Reports on flats: types, levels, summer rooms, features and typical floors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.functions.text import concat_with_repeats
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.operators.runs import group_consecutive_runs
from floorwise.premises.parameters import LAYOUT_FLAGS, SUMMER_ROOM_FLAGS
from floorwise.premises.parts import Premises
from floorwise.premises.rules import (
    BALCONY,
    HAS_PREMISE_NO,
    IS_BALCONY_OR_LOGGIA,
    IS_FLAT,
    IS_TERRACE,
)
from floorwise.premises.windows import window_orientation

FLAT_KEY = ("calc_id", "premise_no")

# Features that qualify a flat to be marketed as special.
SPECIAL_FEATURES = ("has_roof_terrace", "has_ground_terrace", *LAYOUT_FLAGS)

# Parameters that `special_flats` reads in addition to the features.
SPECIAL_FLAT_PARAMETERS = ("destination", "sale_type", "premise_no", "sale_rooms")


def get_flat_parts(premises: Premises, *parameters: str) -> DataFrame:
    """Return the parts that belong to flats, with at least the requested `parameters`."""
    return premises.parts("destination", "sale_type", *parameters).where(IS_FLAT)


def aggregate_flats(premises: Premises, *attributes: str) -> DataFrame:
    """Return one row per flat with the minimum of each numeric attribute across its parts."""
    min_exprs = aliased_columns(**{name: f"min({name})" for name in attributes})
    return _get_numbered_parts(premises, *attributes).groupBy(*FLAT_KEY).agg(*min_exprs)


def flat_type_matrix(premises: Premises) -> DataFrame:
    """Count flats by type under both the building permit and the sales classification."""
    stack_sql = (
        "stack(2, 'expertise', flat_type, 'sales', sale_type) AS (basis, type_name)"
    )
    return (
        _get_numbered_parts(premises, "flat_type")
        .selectExpr(*FLAT_KEY, stack_sql)
        .where("type_name IS NOT NULL")
        .groupBy("calc_id", "basis", "type_name")
        .agg(*aliased_columns(flats="count(DISTINCT premise_no)"))
    )


def duplex_flats(premises: Premises) -> DataFrame:
    """Return the flats whose parts span more than one floor, regardless of their duplex flag."""
    return (
        _get_numbered_parts(premises, "floor")
        .groupBy(*FLAT_KEY)
        .agg(*aliased_columns(floors="count(DISTINCT floor)"))
        .where("floors > 1")
    )


def flats_with_summer_rooms(premises: Premises) -> DataFrame:
    """Return the flat parts with a positive summer area, along with their summer room flags."""
    output_columns = ("premise_no", *SUMMER_ROOM_FLAGS, "summer_area")
    return (
        get_flat_parts(premises, *output_columns)
        .where("summer_area > 0")
        .select(*ELEMENT_KEY, *output_columns)
    )


def summer_areas(premises: Premises) -> DataFrame:
    """Sum the area of the flats' balconies, loggias and terraces by room name."""
    return (
        get_flat_parts(premises, "name", "part_area")
        .where(f"{IS_BALCONY_OR_LOGGIA} OR {IS_TERRACE}")
        .groupBy("calc_id", "name")
        .agg(*aliased_columns(area=total("part_area")))
    )


def special_flats(
    premises: Premises, sale_rooms: int = 1, features: Sequence[str] = SPECIAL_FEATURES
) -> DataFrame:
    """Return the flats sold with `sale_rooms` rooms that have any of the flags in `features`."""
    feature_names_sql = ", ".join(
        f"if({flag} > 0, '{flag}', NULL)" for flag in features
    )
    feature_columns = aliased_columns(
        feature_sum=" + ".join(f"coalesce({flag}, 0L)" for flag in features),
        features=f"concat_ws(',', {feature_names_sql})",
    )
    return (
        aggregate_flats(premises, "sale_rooms", *features)
        .where(f"sale_rooms = {sale_rooms:d}")
        .select(*FLAT_KEY, *feature_columns)
        .where("feature_sum > 0")
    )


def flat_flag_audit(premises: Premises) -> DataFrame:
    """Return one row per flat and sales flag that is inconsistent with the flat's rooms or windows."""
    conditions_by_flag = {
        "has_duplex": "spans_floors",
        "has_balcony": "with_balcony",
        "has_three_sides": "side_count >= 3",
    }
    agg_exprs = aliased_columns(
        **{flag: f"min({flag})" for flag in conditions_by_flag},
        spans_floors="min(floor) < max(floor)",
        with_balcony=f"bool_or(contains(name, '{BALCONY}'))",
    )
    side_counts_df = window_orientation(premises).selectExpr(
        "calc_id", "room_no premise_no", "side_count"
    )
    stack_args = ", ".join(
        f"'{flag}', ({flag} > 0) IS TRUE, ({condition}) IS TRUE"
        for flag, condition in conditions_by_flag.items()
    )
    return (
        _get_numbered_parts(premises, "name", "floor", *conditions_by_flag)
        .groupBy(*FLAT_KEY)
        .agg(*agg_exprs)
        .join(side_counts_df, list(FLAT_KEY), "left")
        .selectExpr(
            *FLAT_KEY,
            f"stack({len(conditions_by_flag)}, {stack_args}) AS (flag, declared, observed)",
        )
        .where("declared != observed")
    )


def typical_floor_runs(premises: Premises) -> DataFrame:
    """Find runs of consecutive floors with the same flat mix; flag each section's longest as typical."""
    section_key = ("calc_id", "section_int")
    # After the count, a section has only a few rows per floor, so a single repartition by section
    # can be reused by all downstream steps.
    layouts_df = (
        aggregate_flats(premises, "section_int", "floor", "rooms")
        .dropna()
        .groupBy(*section_key, "floor", "rooms")
        .count()
        .repartition(*section_key)
        .groupBy(*section_key, "floor")
        .agg(*aliased_columns(layout=concat_with_repeats("rooms", "count")))
    )
    runs_df = group_consecutive_runs(layouts_df, (*section_key, "layout"), "floor").agg(
        *aliased_columns(
            first_floor="min(floor)", last_floor="max(floor)", floors="count(*)"
        )
    )
    longest_first_window = Window.partitionBy(*section_key).orderBy(
        F.desc("floors"), "first_floor"
    )
    is_typical = (F.row_number().over(longest_first_window) == 1).alias("is_typical")
    return runs_df.select(
        *section_key, "first_floor", "last_floor", "floors", "layout", is_typical
    )


def _get_numbered_parts(premises: Premises, *parameters: str) -> DataFrame:
    return get_flat_parts(premises, "premise_no", *parameters).where(HAS_PREMISE_NO)
