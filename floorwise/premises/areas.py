"""Area reports per calculation and per floor."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import decimal_sum, round_to_hundredths, total
from floorwise.operators.lines import ReportLine, aggregate_report_lines
from floorwise.premises.parts import Premises, get_parts_with_placeholders
from floorwise.premises.rules import (
    BALCONY,
    GROUND_TERRACE,
    IN_CAR_PARK,
    IS_BALCONY_OR_LOGGIA,
    IS_COMMON_ROOM,
    IS_FLAT,
    IS_FLOOR_OUTLINE,
    IS_PARKING_SPACE,
    IS_RETAIL,
    IS_STORAGE,
    IS_TECHNICAL_KIND,
    IS_TERRACE,
    LOGGIA,
    PARKING,
    ROOF_TERRACE,
    SALE_PARAMETERS,
)
from floorwise.premises.saleable import SALEABLE_AREA

FLOOR_KEY = ("calc_id", "section_no", "floor")

# The budget treats the third floor as typical. Only rooms have a category, so outlines are excluded.
ON_TYPICAL_FLOOR = "floor = 3 AND category IS NOT NULL"
IS_CAR_PARK_HALL = f"category = '{PARKING}' AND contains(name, 'Автостоянк')"

ON_BASEMENT_FLOOR = "floor <= -1"
# A retail unit may span floors; it is below ground if its premise number contains a negative floor.
HAS_BASEMENT_NUMBER = "contains(substring(premise_no, 2), '-')"


def _area_sql(*conditions: str) -> str:
    return total("part_area", " AND ".join(conditions))


def _lot_count_sql(condition: str) -> str:
    return f"count(DISTINCT premise_no) FILTER (WHERE {condition})"


def _rounded_area_sql(condition: str) -> str:
    return round_to_hundredths(
        decimal_sum("part_area", condition), _area_sql(condition)
    )


def _rounded_area_per_lot_sql(condition: str) -> str:
    exact_sql, approximate_sql = (
        f"try_divide({area_sql}, {_lot_count_sql(condition)})"
        for area_sql in (decimal_sum("part_area", condition), _area_sql(condition))
    )
    return f"coalesce({round_to_hundredths(exact_sql, approximate_sql)}, 0)"


def _build_group_line(
    number: int, label: str, group_filter: str, below_ground_filter: str
) -> ReportLine:
    return ReportLine(
        number,
        label,
        _area_sql(group_filter),
        _area_sql(group_filter, below_ground_filter),
        _lot_count_sql(group_filter),
    )


SUMMARY_LINES = (
    ReportLine(
        1, "Flats with summer rooms", _area_sql(IS_FLAT), "0", _lot_count_sql(IS_FLAT)
    ),
    ReportLine(
        2,
        "of which balconies and loggias",
        _area_sql(IS_FLAT, IS_BALCONY_OR_LOGGIA),
        "0",
        "0",
    ),
    ReportLine(3, "of which terraces", _area_sql(IS_FLAT, IS_TERRACE), "0", "0"),
    _build_group_line(4, "Retail units", IS_RETAIL, HAS_BASEMENT_NUMBER),
    _build_group_line(5, "Parking spaces", IS_PARKING_SPACE, ON_BASEMENT_FLOOR),
    _build_group_line(6, "Storage rooms", IS_STORAGE, ON_BASEMENT_FLOOR),
)

BUDGET_LINES = (
    ReportLine(1, "Saleable area", SALEABLE_AREA),
    ReportLine(2, "Flats", _area_sql(IS_FLAT)),
    ReportLine(3, "Retail units", _area_sql(IS_RETAIL)),
    ReportLine(4, "Storage rooms", _area_sql(IS_STORAGE)),
    ReportLine(5, "Roof terraces", _area_sql(IS_FLAT, f"name = '{ROOF_TERRACE}'")),
    ReportLine(6, "Ground terraces", _area_sql(IS_FLAT, f"name = '{GROUND_TERRACE}'")),
    ReportLine(7, "Balconies", _area_sql(IS_FLAT, f"contains(name, '{BALCONY}')")),
    ReportLine(8, "Loggias", _area_sql(IS_FLAT, f"contains(name, '{LOGGIA}')")),
    ReportLine(9, "Common rooms", _rounded_area_sql(IS_COMMON_ROOM)),
    ReportLine(10, "Technical rooms", _rounded_area_sql(IS_TECHNICAL_KIND)),
    ReportLine(11, "Typical floor", _area_sql(ON_TYPICAL_FLOOR)),
    ReportLine(
        12,
        "Typical floor, saleable",
        _area_sql(ON_TYPICAL_FLOOR, f"{IS_COMMON_ROOM} IS NOT TRUE"),
    ),
    ReportLine(13, "Car park", _area_sql(IS_CAR_PARK_HALL)),
    ReportLine(14, "Car park, saleable", _area_sql(IS_PARKING_SPACE)),
    ReportLine(15, "Number of parking spaces", _lot_count_sql(IS_PARKING_SPACE)),
    ReportLine(
        16, "Area per parking space", _rounded_area_per_lot_sql(IS_PARKING_SPACE)
    ),
)

# The budget lines that make up an area programme: flats, retail, storage, common and technical
# rooms, and parking spaces.
PROGRAMME_LINE_NUMBERS = (2, 3, 4, 9, 10, 14)

LINE_PARAMETERS = (*SALE_PARAMETERS, "premise_no", "name", "floor", "part_area")


def object_summary(premises: Premises) -> DataFrame:
    """Return six report lines per calculation with saleable area, below-ground area and lot count."""
    parts_df = get_parts_with_placeholders(premises, *LINE_PARAMETERS)
    schema = (
        "line_no int, label string, area double, below_ground_area double, lots bigint"
    )
    return aggregate_report_lines(parts_df, ["calc_id"], SUMMARY_LINES, schema)


def cost_calculator(premises: Premises) -> DataFrame:
    """Return the sixteen construction budget inputs for each calculation."""
    parts_df = get_parts_with_placeholders(premises, *LINE_PARAMETERS, "category")
    schema = "line_no int, label string, amount double"
    return aggregate_report_lines(parts_df, ["calc_id"], BUDGET_LINES, schema)


def area_programmes(premises: Premises) -> DataFrame:
    """Return each calculation's `PROGRAMME_LINE_NUMBERS` amounts as the array column `programme`."""
    amount_exprs = [
        line.figures[0]
        for line in BUDGET_LINES
        if line.number in PROGRAMME_LINE_NUMBERS
    ]
    parts_df = get_parts_with_placeholders(premises, *SALE_PARAMETERS, "part_area")
    return parts_df.groupBy("calc_id").agg(
        *aliased_columns(programme=f"array({', '.join(amount_exprs)})")
    )


def sfa_gfa(premises: Premises) -> DataFrame:
    """Compute the saleable (SFA) and gross (GFA) floor area of the house and of the car park.

    The car park's gross area counts only its service rooms, because the parking hall is a common
    room whose area already includes the parking spaces.
    """
    in_house = f"NOT {IN_CAR_PARK}"
    is_service_room = f"({IS_COMMON_ROOM} OR {IS_TECHNICAL_KIND})"
    sfa_house_sql = f"{_area_sql(IS_FLAT)} + {_area_sql(IS_RETAIL)} + {_area_sql(IS_STORAGE, in_house)}"
    agg_exprs = aliased_columns(
        sfa_house=sfa_house_sql,
        gfa_house=f"{sfa_house_sql} + {_area_sql(is_service_room, in_house)}",
        sfa_parking=f"{_area_sql(IS_PARKING_SPACE)} + {_area_sql(IS_STORAGE, IN_CAR_PARK)}",
        gfa_parking=_area_sql(is_service_room, IN_CAR_PARK),
    )
    parts_df = get_parts_with_placeholders(
        premises, *SALE_PARAMETERS, "section_no", "part_area"
    )
    return parts_df.groupBy("calc_id").agg(*agg_exprs)


def gross_floor_area(premises: Premises) -> DataFrame:
    """Compute the area within the outer walls for each section and floor."""
    return (
        premises.parts("destination", "section_no", "floor", "part_area")
        .where(IS_FLOOR_OUTLINE)
        .dropna(subset=list(FLOOR_KEY))
        .groupBy(*FLOOR_KEY)
        .agg(*aliased_columns(gross_area=total("part_area")))
    )


def floor_efficiency(premises: Premises) -> DataFrame:
    """Compute the saleable-to-gross area ratio of each floor with an outline, and of its section."""
    agg_exprs = aliased_columns(
        gross_area=_area_sql(IS_FLOOR_OUTLINE),
        saleable_area=SALEABLE_AREA,
        is_outlined=f"bool_or({IS_FLOOR_OUTLINE})",
    )
    section_window = "OVER (PARTITION BY calc_id, section_no)"
    ratio_columns = aliased_columns(
        efficiency="try_divide(saleable_area, gross_area)",
        section_efficiency=f"try_divide(sum(saleable_area) {section_window}, sum(gross_area) {section_window})",
    )
    return (
        premises.parts(*SALE_PARAMETERS, "section_no", "floor", "part_area")
        .dropna(subset=list(FLOOR_KEY))
        .groupBy(*FLOOR_KEY)
        .agg(*agg_exprs)
        .where("is_outlined")
        .select(*FLOOR_KEY, "gross_area", "saleable_area", *ratio_columns)
    )


def building_areas(premises: Premises) -> DataFrame:
    """Return `saleable_area` and `gross_area` (null without floor outlines) per calculation."""
    is_outline_with_location = (
        f"{IS_FLOOR_OUTLINE} AND section_no IS NOT NULL AND floor IS NOT NULL"
    )
    agg_exprs = aliased_columns(
        saleable_area=SALEABLE_AREA,
        gross_area=f"sum(coalesce(part_area, 0)) FILTER (WHERE {is_outline_with_location})",
    )
    parts_df = get_parts_with_placeholders(
        premises, *SALE_PARAMETERS, "section_no", "floor", "part_area"
    )
    return parts_df.groupBy("calc_id").agg(*agg_exprs)
