"""The technical-economic sheet (TEP): 48 measures for each section of a building.

A measure is null rather than 0 when no part in the section matches its condition. This
distinguishes "there are no storage rooms" from "the storage rooms have no area".
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import round_number, total
from floorwise.functions.text import contains_ignore_case
from floorwise.operators.lines import ReportLine, aggregate_report_lines
from floorwise.premises.parts import Premises
from floorwise.premises.rules import (
    HAS_PREMISE_NO,
    IN_CAR_PARK,
    IS_COMMON_ROOM,
    IS_FLAT,
    IS_FLOOR_OUTLINE,
    IS_PARKING_SPACE,
    IS_RETAIL,
    IS_STORAGE,
    IS_TECHNICAL_ROOM,
    SALE_PARAMETERS,
    is_in_sql,
)

SECTION_KEY = ("calc_id", "section_no")

# Header of the sheet's total column.
OBJECT_TOTAL_LABEL = "Итого по объекту"

# Flat type codes (Cyrillic): a studio, two studio variants that can have any number of rooms,
# and the suffixes that follow the room count in all other types (e.g. '2К').
STUDIO = "С"
FREE_PLAN, TWO_LEVEL = "СП", "СД"
TYPE_LETTERS = ("С", "К", "Д")

IS_FLAT_PART = f"{IS_FLAT} AND {HAS_PREMISE_NO}"
# A flat's stated areas are repeated on each of its parts, so the sheet reads only the first part.
IS_FIRST_FLAT_PART = f"{IS_FLAT_PART} AND endswith(part_no, '.1')"
IS_RETAIL_PART = f"{IS_RETAIL} AND {HAS_PREMISE_NO}"
IS_MANAGEMENT_PART = f"{IS_RETAIL_PART} AND room_kind = 'Управляющая компания'"
IS_STORAGE_PART = f"{IS_STORAGE} AND {HAS_PREMISE_NO}"
IS_HOUSE_STORAGE_PART = f"{IS_STORAGE_PART} AND NOT {IN_CAR_PARK}"
IS_CAR_PARK_STORAGE_PART = f"{IS_STORAGE_PART} AND {IN_CAR_PARK}"
IS_BICYCLE_ROOM = f"{IS_COMMON_ROOM} AND {contains_ignore_case('name', 'велосипедная')}"
IS_HOUSE_COMMON_ROOM = f"{IS_COMMON_ROOM} AND NOT {IN_CAR_PARK}"
IS_CAR_PARK_COMMON_ROOM = f"{IS_COMMON_ROOM} AND {IN_CAR_PARK}"
IS_HALL_OR_RAMP = is_in_sql("name", "Автостоянка", "Рампа", "Въездная-выездная полоса")


@dataclass(frozen=True)
class Chapter:
    """A group of related measures and the parameters they require."""

    parameters: tuple[str, ...]
    measures: tuple[ReportLine, ...]

    def __add__(self, other: "Chapter") -> "Chapter":
        return Chapter(
            self.parameters + other.parameters, self.measures + other.measures
        )


def _area_sql(condition: str, area_column: str = "part_area") -> str:
    return f"sum(if({condition}, coalesce({area_column}, 0), NULL))"


def _room_count_sql(condition: str) -> str:
    return f"sum(if({condition}, 1, NULL))"


def _count_distinct_sql(column: str, condition: str) -> str:
    return f"nullif(count(DISTINCT {column}) FILTER (WHERE {condition}), 0)"


def _lot_count_sql(condition: str) -> str:
    return _count_distinct_sql("premise_no", condition)


def _flat_count_sql(*flat_types: str, rooms: str = "true") -> str:
    return _lot_count_sql(
        f"{IS_FLAT} AND {is_in_sql('flat_type', *flat_types)} AND {rooms}"
    )


def _area_excluding_parking_sql(condition: str) -> str:
    """Build SQL for room area minus the parking spaces inside; 0 if only one of the two exists."""
    room_area = _area_sql(condition)
    parking_area = _area_sql(IS_PARKING_SPACE)
    net_area = round_number(f"greatest({room_area} - {parking_area}, 0)")
    return f"if(coalesce({room_area}, {parking_area}) IS NULL, NULL, {net_area})"


def _standard_flat_types(rooms: int) -> list[str]:
    return [f"{rooms}{letter}" for letter in TYPE_LETTERS]


def _build_flat_count_lines(rooms: int, first_number: int) -> Iterator[ReportLine]:
    standard_types = _standard_flat_types(rooms)
    rooms_condition = f"rooms = {rooms}"
    count_exprs = {
        f"{rooms}-room flats": _flat_count_sql(
            *standard_types, FREE_PLAN, TWO_LEVEL, rooms=rooms_condition
        ),
        f"Flats of type {rooms}{STUDIO}": _flat_count_sql(*standard_types),
        f"Flats of type {rooms}{TWO_LEVEL}": _flat_count_sql(
            TWO_LEVEL, rooms=rooms_condition
        ),
        f"Flats of type {rooms}{FREE_PLAN}": _flat_count_sql(
            FREE_PLAN, rooms=rooms_condition
        ),
    }
    for number, (label, count_expr) in enumerate(count_exprs.items(), first_number):
        yield ReportLine(number, label, count_expr)


FLOORS_AND_AREAS = Chapter(
    ("destination", "sale_type", "premise_no", "part_no", "floor", "part_area")
    + ("living_area", "non_summer_area", "common_area"),
    (
        ReportLine(1, "Footprint", _area_sql(f"{IS_FLOOR_OUTLINE} AND floor = 1")),
        ReportLine(2, "Storeys", "max(floor)"),
        ReportLine(3, "Floors", _count_distinct_sql("floor", "true")),
        ReportLine(4, "Floors below ground", _count_distinct_sql("floor", "floor < 0")),
        ReportLine(
            23, "Living area of flats", _area_sql(IS_FIRST_FLAT_PART, "living_area")
        ),
        ReportLine(
            24,
            "Area of flats without summer rooms",
            _area_sql(IS_FIRST_FLAT_PART, "non_summer_area"),
        ),
        ReportLine(
            25,
            "Area of flats, summer rooms weighted",
            _area_sql(IS_FIRST_FLAT_PART, "common_area"),
        ),
        ReportLine(26, "Area of flats, summer rooms in full", _area_sql(IS_FLAT_PART)),
    ),
)

ONE_ROOM_TYPES = (STUDIO, *_standard_flat_types(1), FREE_PLAN, TWO_LEVEL)

FLAT_COUNTS = Chapter(
    ("destination", "sale_type", "premise_no", "flat_type", "rooms"),
    (
        ReportLine(5, "Flats", _lot_count_sql(IS_FLAT)),
        ReportLine(
            6,
            "1-room flats and studios",
            _flat_count_sql(*ONE_ROOM_TYPES, rooms="rooms IN (0, 1)"),
        ),
        ReportLine(
            7, f"Flats of type 1{STUDIO}", _flat_count_sql(*_standard_flat_types(1))
        ),
        ReportLine(8, f"Flats of type {STUDIO}", _flat_count_sql(STUDIO)),
        ReportLine(
            9,
            f"Flats of type 1{FREE_PLAN}",
            _flat_count_sql(FREE_PLAN, rooms="rooms = 1"),
        ),
        ReportLine(
            10,
            f"Flats of type 1{TWO_LEVEL}",
            _flat_count_sql(TWO_LEVEL, rooms="rooms = 1"),
        ),
        *_build_flat_count_lines(2, first_number=11),
        *_build_flat_count_lines(3, first_number=15),
        *_build_flat_count_lines(4, first_number=19),
    ),
)

BUILT_IN_ROOMS = Chapter(
    (*SALE_PARAMETERS, "premise_no", "name", "part_area"),
    (
        ReportLine(27, "Retail units", _lot_count_sql(IS_RETAIL_PART)),
        ReportLine(
            28, "Units of the management company", _lot_count_sql(IS_MANAGEMENT_PART)
        ),
        ReportLine(29, "Storage rooms", _lot_count_sql(IS_STORAGE_PART)),
        ReportLine(
            30, "Storage rooms in the house", _lot_count_sql(IS_HOUSE_STORAGE_PART)
        ),
        ReportLine(
            31,
            "Storage rooms in the car park",
            _lot_count_sql(IS_CAR_PARK_STORAGE_PART),
        ),
        ReportLine(32, "Bicycle rooms", _room_count_sql(IS_BICYCLE_ROOM)),
        ReportLine(33, "Parking spaces", _room_count_sql(IS_PARKING_SPACE)),
        ReportLine(34, "Area of retail units", _area_sql(IS_RETAIL_PART)),
        ReportLine(
            35, "Area of units of the management company", _area_sql(IS_MANAGEMENT_PART)
        ),
        ReportLine(36, "Area of storage rooms", _area_sql(IS_STORAGE_PART)),
        ReportLine(
            37, "Area of storage rooms in the house", _area_sql(IS_HOUSE_STORAGE_PART)
        ),
        ReportLine(
            38,
            "Area of storage rooms in the car park",
            _area_sql(IS_CAR_PARK_STORAGE_PART),
        ),
        ReportLine(39, "Area of bicycle rooms", _area_sql(IS_BICYCLE_ROOM)),
        ReportLine(40, "Area of parking spaces", _area_sql(IS_PARKING_SPACE)),
    ),
)

COMMON_ROOMS = Chapter(
    ("destination", "room_kind", "name", "part_area"),
    (
        ReportLine(
            41, "Common rooms in the house", _room_count_sql(IS_HOUSE_COMMON_ROOM)
        ),
        ReportLine(
            42, "Common rooms in the car park", _room_count_sql(IS_CAR_PARK_COMMON_ROOM)
        ),
        ReportLine(43, "Parking halls and ramps", _room_count_sql(IS_HALL_OR_RAMP)),
        ReportLine(
            44, "Area of common rooms in the house", _area_sql(IS_HOUSE_COMMON_ROOM)
        ),
        ReportLine(
            45,
            "Area of common rooms in the car park",
            _area_excluding_parking_sql(IS_CAR_PARK_COMMON_ROOM),
        ),
        ReportLine(
            46,
            "Area of parking halls and ramps",
            _area_excluding_parking_sql(IS_HALL_OR_RAMP),
        ),
        ReportLine(47, "Technical rooms", _room_count_sql(IS_TECHNICAL_ROOM)),
        ReportLine(48, "Area of technical rooms", _area_sql(IS_TECHNICAL_ROOM)),
    ),
)

ALL_MEASURES = FLOORS_AND_AREAS + FLAT_COUNTS + BUILT_IN_ROOMS + COMMON_ROOMS


def compute_section_measures(premises: Premises, chapter: Chapter) -> DataFrame:
    """Return one row per calculation, section and measure of `chapter`, computed in a single pass.

    All lot counts are distinct counts of the same column with different filters, so Spark
    computes them with one aggregation by lot instead of one per measure.
    """
    schema = "measure_no int, label string, amount double"
    return aggregate_report_lines(
        _get_section_parts(premises, chapter), SECTION_KEY, chapter.measures, schema
    )


def pivot_section_measures(premises: Premises) -> DataFrame:
    """Return one row per calculation and section with the columns `measure_1` to `measure_48`."""
    measures = sorted(ALL_MEASURES.measures, key=lambda measure: measure.number)
    columns = aliased_columns(
        **{f"measure_{line.number}": f"double({line.figures[0]})" for line in measures}
    )
    return (
        _get_section_parts(premises, ALL_MEASURES).groupBy(*SECTION_KEY).agg(*columns)
    )


def build_tep_sheet(premises: Premises) -> DataFrame:
    """Return all 48 measures by section, plus their sums across sections in `is_total` rows."""
    stack_expr = f"stack(2, false, section_no, true, '{OBJECT_TOTAL_LABEL}') AS (is_total, section_no)"
    return (
        compute_section_measures(premises, ALL_MEASURES)
        .selectExpr("calc_id", stack_expr, "measure_no", "label", "amount")
        .groupBy("calc_id", "is_total", "section_no", "measure_no", "label")
        .agg(*aliased_columns(amount=f"if(is_total, {total('amount')}, sum(amount))"))
    )


def object_sheet(
    sheets_df: DataFrame, construction_object_id: str, stage: str
) -> DataFrame:
    """Pivot one object's sheet for display: a row per measure, a column per section and a total.

    `sheets_df` is the output of the sheet job. Section names become column names, so Spark
    collects them eagerly and fails if there are more than `spark.sql.pivotMaxValues`.
    """
    object_filter = (F.col("construction_object_id") == construction_object_id) & (
        F.col("stage") == stage
    )
    # The digit prefix sorts the total last and avoids a collision with a section of the same name.
    pivoted_df = (
        sheets_df.where(object_filter)
        .withColumn("heading", F.expr("concat(if(is_total, '1', '0'), section_no)"))
        .groupBy("measure_no", "label")
        .pivot("heading")
        .sum("amount")
        .orderBy("measure_no")
    )
    return pivoted_df.toDF(
        "measure_no", "label", *(heading[1:] for heading in pivoted_df.columns[2:])
    )


def _get_section_parts(premises: Premises, chapter: Chapter) -> DataFrame:
    return premises.parts("section_no", *chapter.parameters).where(
        "section_no IS NOT NULL"
    )
