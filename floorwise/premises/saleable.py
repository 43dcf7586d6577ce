"""Saleable parts and lots, and their totals by sale group."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import (
    DECIMAL_TYPE,
    decimal_sum,
    round_to_hundredths,
    total,
)
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.premises.parts import Premises
from floorwise.premises.rules import (
    HAS_PREMISE_NO,
    SALE_GROUP_CONDITIONS,
    IS_STORAGE,
    SALE_GROUPS,
    SALE_PARAMETERS,
)

LOT_KEY = ("calc_id", "sale_group", "premise_no")

STATED_AREAS = (
    "full_area",
    "common_area",
    "non_summer_area",
    "summer_area",
    "living_area",
)

# Aggregate expression for the saleable area of parts. A part in two sale groups is counted twice.
SALEABLE_AREA = " + ".join(
    total("part_area", condition) for condition in SALE_GROUP_CONDITIONS.values()
)


def saleable_parts(premises: Premises, *parameters: str) -> DataFrame:
    """Return one row per part and matching `sale_group`, with the requested `parameters`."""
    group_exprs = ", ".join(
        f"if({condition}, '{group}', NULL)"
        for group, condition in SALE_GROUP_CONDITIONS.items()
    )
    return (
        premises.parts(*SALE_PARAMETERS, *parameters)
        .selectExpr(
            *ELEMENT_KEY,
            f"explode(array({group_exprs})) AS sale_group",
            *dict.fromkeys(parameters),
        )
        .where("sale_group IS NOT NULL")
    )


def saleable_lots(premises: Premises, *attributes: str) -> DataFrame:
    """Return one row per lot with `part_count`, `parts_area` and the given numeric `attributes`.

    Lot attributes are repeated on each part; if the values conflict, the minimum is used.
    """
    return _aggregate_by_premise_no(premises, *attributes).where(HAS_PREMISE_NO)


def saleable_totals(premises: Premises) -> DataFrame:
    """Return the lot count, total part area and total stated lot area per sale group."""
    aggregations = aliased_columns(
        lots="count(premise_no)",
        area_by_part=total("parts_area"),
        area_by_premise=total("full_area", HAS_PREMISE_NO),
    )
    return (
        _aggregate_with_empty_groups(premises, "full_area")
        .groupBy("calc_id", "sale_group")
        .agg(*aggregations)
    )


def area_summary(premises: Premises) -> DataFrame:
    """Sum the part area and the five stated areas per sale group."""
    stated_totals = {area: total(area, HAS_PREMISE_NO) for area in STATED_AREAS}
    aggregations = aliased_columns(parts_area=total("parts_area"), **stated_totals)
    return (
        _aggregate_with_empty_groups(premises, *STATED_AREAS)
        .groupBy("calc_id", "sale_group")
        .agg(*aggregations)
    )


def area_mismatch(premises: Premises) -> DataFrame:
    """Return lots whose stated area is null or differs from the sum of their parts at two decimals."""
    rounded_stated_area = round_to_hundredths(
        f"try_cast(stated_area AS {DECIMAL_TYPE})", "stated_area"
    )
    rounded_parts_area = round_to_hundredths("exact_area", "parts_area")
    aggregations = aliased_columns(
        stated_area="min(full_area)",
        parts_area=total("part_area"),
        exact_area=decimal_sum("part_area"),
    )
    return (
        saleable_parts(premises, "premise_no", "part_area", "full_area")
        .where(HAS_PREMISE_NO)
        .groupBy(*LOT_KEY)
        .agg(*aggregations)
        .where(f"{rounded_stated_area} IS DISTINCT FROM {rounded_parts_area}")
        .drop("exact_area")
    )


def section_storage_rooms(premises: Premises, section: int) -> DataFrame:
    """Return the saleable storage rooms for the given section number."""
    output_columns = ("premise_no", "section_no", "room_kind")
    return (
        premises.parts(*SALE_PARAMETERS, "section_int", *output_columns)
        .where(f"{IS_STORAGE} AND section_int = {section:d}")
        .select(*ELEMENT_KEY, *output_columns)
    )


def _aggregate_by_premise_no(premises: Premises, *attributes: str) -> DataFrame:
    """Aggregate parts by lot; each group's unassigned parts share a row with a null `premise_no`."""
    min_exprs = {name: f"min({name})" for name in attributes}
    return (
        saleable_parts(premises, "premise_no", "part_area", *attributes)
        .groupBy(*LOT_KEY)
        .agg(
            *aliased_columns(
                part_count="count(*)", parts_area=total("part_area"), **min_exprs
            )
        )
    )


def _aggregate_with_empty_groups(premises: Premises, *attributes: str) -> DataFrame:
    """Aggregate by lot and add a placeholder row per calculation and group, so empty groups total 0."""
    placeholders_df = premises.calc_ids().selectExpr(
        "calc_id", f"explode(array{SALE_GROUPS}) AS sale_group"
    )
    return _aggregate_by_premise_no(premises, *attributes).unionByName(
        placeholders_df, allowMissingColumns=True
    )
