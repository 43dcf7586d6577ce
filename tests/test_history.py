"""Tests for version diffs, the lot register and portfolio history."""

from dataclasses import replace
from datetime import date

import pytest

from floorwise import ParquetWarehouse, current_output
from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.history import lineage, queries
from floorwise.history.register import LotRegister
from floorwise.plans.stores import update_lot_register
from floorwise.portfolio.queries import portfolio_month_end
from floorwise.statements import load_statement
from floorwise.volumes.elements import all_elements
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_before_finishing
from tests.tables import at, collect_sorted_rows


def add_versions(tables, *versions: dict[str, float]) -> None:
    """Add a premise model with monthly versions, each a mapping of flat number to area."""
    tables.model("m", "premise")
    for index, flat_areas in enumerate(versions, 1):
        tables.upload(f"c{index}", "m", index, f"2024-{index:02d}-10")
        tables.part(f"c{index}", name="Коридор")
        for premise_no, area in flat_areas.items():
            tables.flat(premise_no, f"c{index}", part_area=area)


def test_readded_lot_starts_new_validity_period(spark, tables):
    add_versions(tables, {"a": 30, "b": 40}, {"a": 30}, {"a": 31, "b": 40})
    source = tables.write()
    changes_df = queries.lot_version_diff(spark, source)
    assert collect_sorted_rows(changes_df, "seq", "premise_no", "change") == [
        (2, "b", "removed"),
        (3, "a", "resized"),
        (3, "b", "added"),
    ]
    periods_df = queries.lot_area_history(spark, source)
    assert collect_sorted_rows(
        periods_df.selectExpr("premise_no", "first_seq", "month(valid_to) AS ended")
    ) == [
        ("a", 1, 3),
        ("a", 3, None),
        ("b", 1, 2),
        ("b", 3, None),
    ]


def test_month_end_forward_fills_highest_version_until_archived(spark, tables):
    tables.model("m", "premise", archived_at=at("2024-06-01"))
    for index, uploaded_at in (
        (1, "2024-01-31 23:00"),
        (2, "2024-04-10"),
        (3, "2024-03-01"),
    ):
        tables.upload(f"c{index}", "m", index, uploaded_at)
        tables.flat("Ж1", f"c{index}", part_area=index)
    tables.version("extends the calendar", "m", 4, "2024-08-01")
    assert collect_sorted_rows(
        portfolio_month_end(spark, tables.write()), "month_start", "area"
    ) == [(date(2024, month, 1), area) for month, area in enumerate([1, 1, 3, 3, 3], 1)]


def test_register_loads_are_atomic_idempotent_and_order_independent(
    spark, messy, tmp_path
):
    source = ParquetWarehouse(spark, messy)
    folder = str(tmp_path)
    snapshots = snapshot_lookup(source, ["premise"]).materialized()
    register = LotRegister(spark, folder)

    def load_batch(condition: str) -> None:
        register.load(source, replace(snapshots, rows=snapshots.rows.where(condition)))

    load_batch("seq >= 3")
    rows_before = collect_sorted_rows(register.lots())
    with stopped_before_finishing():
        load_batch("seq = 2")
    assert collect_sorted_rows(register.lots()) == rows_before

    load_batch("seq IN (1, 3)")
    lots_df = update_lot_register(spark, source, folder=folder)
    assert_matches_sql(lots_df, messy, load_statement("lot_register"))
    latest_output = current_output(spark, folder)
    update_lot_register(spark, source, folder=folder)
    assert current_output(spark, folder) == latest_output


def test_lineage_distinguishes_modified_from_added_and_removed_elements(spark, tables):
    tables.model("m", "volumes")
    tables.upload("old", "m", 1)
    tables.upload("new", "m", 2)
    cases = {
        "same": ({"volume": 1}, {"volume": 1}),
        "small resized": ({"volume": 2}, {"volume": 2.2}),
        "large resized": ({"volume": 20}, {"volume": 18}),
        "remarked": ({"mark": "A", "volume": 5}, {"mark": "B", "volume": 5}),
        "moved": (
            {"mark": "C", "volume": 6},
            {"mark": "C", "volume": 6, "section": "Секция 2"},
        ),
        "redesigned": ({"mark": "F", "volume": 8}, {"mark": "G", "volume": 9}),
        "removed": ({"mark": "D"}, None),
        "added": (None, {"mark": "E"}),
        "too different": ({"mark": "H", "volume": 30}, {"mark": "I", "volume": 90}),
    }
    for name, versions in cases.items():
        for calc_id, attributes in zip(("old", "new"), versions):
            if attributes:
                tables.element(
                    calc_id, f"{name}, {calc_id}", sk_name="Стена", **attributes
                )
    result_df = queries.element_lineage(spark, tables.write())
    assert collect_sorted_rows(
        result_df, "old_element_id", "new_element_id", "change", "changed_traits"
    ) == [
        (None, "added, new", "added", None),
        (None, "too different, new", "added", None),
        ("large resized, old", "large resized, new", "modified", "volume"),
        ("moved, old", "moved, new", "modified", "section"),
        ("redesigned, old", "redesigned, new", "modified", "mark,volume"),
        ("remarked, old", "remarked, new", "modified", "mark"),
        ("removed, old", None, "removed", None),
        ("same, old", "same, new", "unchanged", None),
        ("small resized, old", "small resized, new", "modified", "volume"),
        ("too different, old", None, "removed", None),
    ]


@pytest.mark.parametrize("large_snapshot", [1, 1000])
def test_adding_or_removing_similar_element_does_not_shift_matches(
    spark, tables, large_snapshot
):
    tables.model("m", "volumes")
    volumes_by_type = {
        "Стена": ([2, 20], [20.5]),
        "Свая": ([10, 12, 14], [8.5, 10.1, 12.1, 14.1]),
    }
    volumes_by_type |= {"Балка": ([None], [3]), "Плита": ([1], [50])}
    for index, calc_id in enumerate(("old", "new")):
        tables.upload(calc_id, "m", index + 1)
        for name, versions in volumes_by_type.items():
            for volume in versions[index]:
                tables.element(calc_id, sk_name=name, volume=volume)
    source = ParquetWarehouse(spark, tables.write())
    elements = all_elements(source)
    lineage_df = lineage.element_lineage(
        snapshot_lookup(source, ["volumes"]), elements, large_snapshot
    )
    assert collect_sorted_rows(lineage_df, "change", "old_volume", "new_volume") == [
        ("added", None, 8.5),
        ("added", None, 50),
        ("modified", None, 3),
        ("modified", 10, 10.1),
        ("modified", 12, 12.1),
        ("modified", 14, 14.1),
        ("modified", 20, 20.5),
        ("removed", 1, None),
        ("removed", 2, None),
    ]


def test_change_log_compares_raw_strings_per_room(spark, tables):
    add_versions(tables, {"gone": 1}, {"new": 1})
    tables.add("dict_entries", "height", "premise", "height", "Высота")
    tables.part("c1", room_no="Ж1", floor="3", rooms=2, name="Холл", stranger=1)
    tables.part("c2", room_no="Ж1", floor="3.0", rooms=None, name="Холл", stranger=2)
    tables.part("c2", room_no="Ж1", name="stored later", height=2.7)
    result_df = queries.premise_change_log(spark, tables.write())
    assert collect_sorted_rows(
        result_df, "room_no", "title", "change", "old_value", "new_value"
    ) == [
        ("gone", None, "room_removed", None, None),
        ("new", None, "room_added", None, None),
        ("Ж1", "Title of floor", "changed", "3", "3.0"),
        ("Ж1", "Title of rooms", "cleared", "2", None),
        ("Ж1", "Высота", "set", None, "2.7"),
    ]


def test_quantity_trend_emits_one_zero_row_for_removed_type(spark, tables):
    tables.model("m", "volumes")
    for index, wall_volumes in enumerate(([2, 3], [4.5, None], []), 1):
        tables.upload(f"v{index}", "m", index)
        tables.element(f"v{index}", sk_name="Свая" if index == 1 else None, volume=7)
        for volume in wall_volumes:
            tables.element(f"v{index}", sk_name="Стена", volume=volume)
    result_df = queries.quantity_version_trend(spark, tables.write())
    assert collect_sorted_rows(
        result_df, "sk_name", "seq", "elements", "volume", "volume_change"
    ) == [
        ("Свая", 1, 1, 7, None),
        ("Свая", 2, 0, 0, -7),
        ("Стена", 1, 2, 5, None),
        ("Стена", 2, 2, 4.5, -0.5),
        ("Стена", 3, 0, 0, -4.5),
    ]
