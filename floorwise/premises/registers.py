"""Registers of common and technical rooms for the public project declaration."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.text import contains_ignore_case
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.premises.parts import Premises
from floorwise.premises.rules import IS_COMMON_ROOM, IS_PRIVATE, IS_TECHNICAL_ROOM

# Labels used for lifts in the project declaration.
LIFT_PURPOSE = "Вертикальный транспорт"
LIFT = "Лифт"

# Maps a substring of a technical room's name to its declared equipment. The first match wins.
EQUIPMENT_BY_NAME = {
    "Вент": "Сети вентиляции",
    "ИТП": "Сети теплоснабжения",
    "усор": "Промежуточный пункт для вывоза мусора",
    "асос": "Система холодного хозяйственно-питьевого водоснабжения",
    "Помещение СС": "Сети связи",
    "Помещение ТП": "Сети теплоснабжения",
    "Помещение трансформаторов": "Сети электроснабжения",
    "Электрощитовая": "Сети электроснабжения",
    LIFT_PURPOSE: LIFT,
}

# A section has two lifts, or four if its stairwells reach this floor.
FOUR_LIFTS_MIN_FLOOR = 15

IS_STAIRWELL = f"(destination = 'МОП' AND {IS_PRIVATE} AND {contains_ignore_case('name', 'лестничная')})"
SECTION_LABEL = "concat('Секция ', string(section_int))"


def equipment_of(name: str) -> str:
    """Build a SQL expression mapping a room name to its equipment, or to '' if no rule matches."""
    when_clauses = (
        f"WHEN contains({name}, '{substring}') THEN '{equipment}'"
        for substring, equipment in EQUIPMENT_BY_NAME.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE '' END"


def common_room_register(premises: Premises) -> DataFrame:
    """Return common rooms with title, location, purpose and area, formatted for the declaration."""
    register_columns = aliased_columns(
        room_title="replace(name, 'Автостоянка', 'Автостоянка (с учетом мм)')",
        location=SECTION_LABEL,
        purpose="'Общественное'",
        area="part_area",
    )
    parts_df = premises.parts("room_kind", "name", "section_int", "part_area")
    return parts_df.where(IS_COMMON_ROOM).select(*ELEMENT_KEY, *register_columns)


def technical_equipment(premises: Premises) -> DataFrame:
    """Return technical rooms with the equipment inferred from their names."""
    output_columns = ("name", "section_int", "floor")
    return (
        premises.parts("destination", *output_columns)
        .where(IS_TECHNICAL_ROOM)
        .select(
            *ELEMENT_KEY,
            *output_columns,
            *aliased_columns(equipment=equipment_of("name")),
        )
    )


def technical_room_register(premises: Premises) -> DataFrame:
    """Return technical rooms, plus a lift row with a null `element_id` per section with stairs.

    Lifts are not modelled as rooms, so their count is derived from the highest stairwell floor.
    """
    # Stairwells get a null `element_id`, so a single groupBy collapses them into one lift row
    # per section while keeping a separate row for each technical room.
    grouping_columns = aliased_columns(
        element_id=f"if({IS_TECHNICAL_ROOM}, element_id, NULL)",
        purpose=f"if({IS_TECHNICAL_ROOM}, name, '{LIFT_PURPOSE}')",
    )
    building_part = """CASE WHEN contains(kind, 'электро') THEN 'Подземная часть, '
                            WHEN kind = '' THEN 'Подземная и надземная части, '
                            ELSE '' END"""
    equipment = f"""CASE WHEN kind != '{LIFT}' OR floor IS NULL THEN kind
                         WHEN floor < {FOUR_LIFTS_MIN_FLOOR} THEN '{LIFT}, 2 шт.'
                         ELSE '{LIFT}, 4 шт.' END"""
    register_columns = aliased_columns(
        location=f"concat({building_part}, {SECTION_LABEL})", equipment=equipment
    )
    return (
        premises.parts("destination", "sale_type", "name", "section_int", "floor")
        .where(f"{IS_TECHNICAL_ROOM} OR ({IS_STAIRWELL} AND section_int IS NOT NULL)")
        .groupBy("calc_id", "section_int", *grouping_columns)
        .agg(*aliased_columns(floor="max(floor)"))
        .select("*", *aliased_columns(kind=equipment_of("purpose")))
        .select(*ELEMENT_KEY, "section_int", *register_columns, "purpose")
    )
