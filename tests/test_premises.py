"""Tests for premise reports, using small datasets with hand-computed results."""

import pytest
from floorwise.premises import queries
from tests.tables import collect_sorted_rows, write_rows


def test_pivot_keeps_first_non_null_value_even_if_unparseable(spark, tables):
    tables.part("c1", "room", name=None, floor="3.0", part_area="1,5")
    tables.part("c1", "room", name="", floor="4", part_area="1.5")
    tables.part("c1", "stranger", unknown_parameter="x")
    tables.part("c2", "room", name="Кухня")
    tables.rows["premise_values"].reverse()
    parts_df = queries.premise_parts(spark, tables.write())
    assert collect_sorted_rows(
        parts_df, "calc_id", "element_id", "name", "floor", "part_area"
    ) == [
        ("c1", "room", "", 3, None),
        ("c1", "stranger", None, None, None),
        ("c2", "room", "Кухня", None, None),
    ]


def test_totals_include_all_groups_and_exclude_unnumbered_parts_from_lot_count(
    spark, tables
):
    tables.flat("Ж1", part_area=10, full_area=31)
    tables.flat("Ж1", part_area=20, full_area=30, sale_type="1К")
    tables.flat(None, part_area=5, full_area=5)
    tables.flat("Ж2", part_area=99, sale_type="МОП")
    tables.part(
        destination="Кладовки", room_kind="Машино-место", premise_no="П1", part_area=13
    )
    tables.part("empty", remark="nothing for sale")
    totals = collect_sorted_rows(queries.saleable_totals(spark, tables.write()))
    assert totals[:4] == [
        ("c1", "Жилье", 1, 35, 30),
        ("c1", "Кладовки", 1, 13, 0),
        ("c1", "Паркинг", 1, 13, 0),
        ("c1", "Ритейл", 0, 0, 0),
    ]
    assert [row[2:] for row in totals[4:]] == [(0, 0, 0)] * 4


def test_areas_are_compared_as_exact_decimals(spark, tables):
    lots = {
        "half down": (10.12, [10.1, 0.025]),
        "half up": (1.02, [1.005, 0.01]),
        "off": (10.13, [10.125]),
        "unstated": (None, [None]),
        "absurd": (1e30, [2e30]),
    }
    for premise_no, (full_area, part_areas) in lots.items():
        for area in part_areas:
            tables.flat(premise_no, full_area=full_area, part_area=area)
    mismatches = collect_sorted_rows(
        queries.area_mismatch(spark, tables.write()), "premise_no", "parts_area"
    )
    assert mismatches == [("absurd", 2e30), ("off", 10.125), ("unstated", 0)]


def test_lift_count_depends_on_highest_stairwell_floor(spark, tables):
    for section, floor in ((1, 2), (1, 14), (2, 15), (3, None), (None, 20)):
        tables.part(
            destination="МОП",
            name="Лестничная клетка",
            section_int=section,
            floor=floor,
        )
    tables.part(destination="Техническое", name="Электрощитовая", section_int=1)
    tables.part(destination="Техническое", section_int=1)
    register_df = queries.technical_room_register(spark, tables.write())
    assert collect_sorted_rows(register_df, "location", "equipment") == [
        ("Подземная и надземная части, Секция 1", ""),
        ("Подземная часть, Секция 1", "Сети электроснабжения"),
        ("Секция 1", "Лифт, 2 шт."),
        ("Секция 2", "Лифт, 4 шт."),
        ("Секция 3", "Лифт"),
    ]


def test_window_orientations_are_grouped_by_room_no_from(spark, tables):
    for orientation in ("Ю", "С,Ю", None):
        tables.part(
            destination="Окно",
            part_no_from="Ж1.1",
            room_no_from="Ж1",
            orientation=orientation,
        )
    tables.part(destination="Окно", part_no_to="Ж2.1", room_no_to="Ж2", orientation="З")
    tables.part(
        destination="Витраж", part_no_from="Ж1.1", room_no_from="Ж1", orientation="В"
    )
    result_df = queries.window_orientation(spark, tables.write())
    assert collect_sorted_rows(result_df) == [("c1", "Ж1", "С,Ю,Ю", "С,Ю", 2)]


def test_parking_space_area_is_subtracted_from_hall_area(spark, tables):
    sections = {
        "both": (100, 30),
        "overfull": (10, 30),
        "hall": (100, None),
        "none": (None, None),
    }
    for section, (hall_area, spaces_area) in sections.items():
        tables.part(
            section_no=section, name=hall_area and "Автостоянка", part_area=hall_area
        )
        tables.part(
            section_no=section,
            room_kind=spaces_area and "Машино-место",
            part_area=spaces_area,
        )
    halls_df = queries.tep_common_rooms(spark, tables.write()).where("measure_no = 46")
    expected = {"both": 70, "overfull": 0, "hall": 0, "none": None}
    assert dict(collect_sorted_rows(halls_df, "section_no", "amount")) == expected


def test_floor_runs_split_on_gap_or_layout_change(spark, tables):
    layouts = {1: [3], 2: [10, 2], 3: [2, 10], 5: [2, 10], 6: [2, 10]}
    for floor, room_counts in layouts.items():
        for index, rooms in enumerate(room_counts):
            tables.flat(f"Ж1.{floor}.{index}", section_int=1, floor=floor, rooms=rooms)
    runs_df = queries.typical_floor_runs(spark, tables.write())
    assert collect_sorted_rows(
        runs_df, "first_floor", "last_floor", "layout", "is_typical"
    ) == [
        (1, 1, "3", False),
        (2, 3, "2,10", True),
        (5, 6, "2,10", False),
    ]


def test_retail_units_are_classified_by_non_ground_floor_area_share(spark, tables):
    units = {
        "ground": {1: 50},
        "basement": {-1: 50, -2: 5},
        "upper": {2: None},
        "small_basement_part": {1: 70, -1: 30},
        "large_basement_part": {1: 69, -1: 31},
        "small_upper_part": {1: 50, 2: 50},
        "large_upper_part": {1: 40, 2: 55, -1: 5},
    }
    for premise_no, area_by_floor in units.items():
        for floor, area in area_by_floor.items():
            tables.part(
                destination="Ритейл", premise_no=premise_no, floor=floor, part_area=area
            )
    result_df = queries.retail_levels(spark, tables.write())
    assert collect_sorted_rows(result_df, "premise_no", "level_class") == [
        (name, name) for name in sorted(units)
    ]


def test_optional_retail_values_table_is_included_when_present(spark, tables, tmp_path):
    tables.part(
        element="e1", destination="Ритейл", premise_no="Р1.1.1", floor=1, part_area=60
    )
    for name in ("dict_entries", "premise_values"):
        write_rows(name, tables.rows[name], tmp_path / "without" / f"{name}.parquet")
    basement_part = {
        "destination": "Ритейл",
        "premise_no": "Р1.1.1",
        "floor": "-1",
        "part_area": "40",
    }
    for value_id, cell in enumerate(basement_part.items()):
        tables.add("retail_values", value_id, "c1", "e1", *cell)
    without_retail_values, with_retail_values = (
        collect_sorted_rows(queries.retail_levels(spark, source), "area", "level_class")
        for source in (str(tmp_path / "without"), tables.write())
    )
    assert without_retail_values == [(60, "ground")]
    assert with_retail_values == [(100, "large_basement_part")]
