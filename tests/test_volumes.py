"""Tests for the structural reports and the floor sum store."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from floorwise import ParquetWarehouse, current_output
from floorwise.errors import UsageError
from floorwise.plans.stores import refresh_standards
from floorwise.plans.structural import element_placement_job, standard_estimate_job
from floorwise.volumes import queries
from floorwise.volumes.comparisons import PERCENTILES
from floorwise.volumes.floor_store import FloorSumStore
from floorwise.volumes.inferred import CONTEXT_COLUMNS
from tests.interruptions import stopped_before_finishing
from tests.tables import collect_sorted_rows


def add_wall(tables, calc_id: str, volume: float, floor: int = 1) -> None:
    location = {"section": "Секция 1", "floor_label": f"Этаж {floor} (отм. +3.000)"}
    tables.element(calc_id, sk_name="Стена", volume=volume, **location)


@pytest.fixture
def site(tables):
    """Set up two towers, with calculations 'o1' and 'o2', and configure walls for reporting."""
    tables.add("structure_sheet", 1, "Стена", "Объем", "Материал")
    for object_id in ("o1", "o2"):
        tables.current(object_id, "volumes", object_id)
        tables.building(object_id)
    return tables


def test_parameter_family_order_takes_precedence_over_storage_order(spark, tables):
    tables.element("v1", "both", measured_thickness=198, thickness=200)
    tables.element("v1", "measured", thickness=None, measured_thickness=198)
    tables.element("v1", "unreported parameter", note="текст")
    tables.element("v1", "nothing known", thickness=None, unknown_parameter=1)
    result_df = queries.volume_elements(spark, tables.write())
    assert collect_sorted_rows(result_df, "element_id", "thickness") == [
        ("both", 200),
        ("measured", 198),
        ("unreported parameter", None),
    ]


def test_standards_weight_floors_equally_and_keep_unplaced_elements(spark, site):
    for volume in (1, 2, 3):
        add_wall(site, "o1", volume)
    add_wall(site, "o2", 10)
    add_wall(site, "o2", 7, floor=99)
    site.element("o2", sk_name="Колонна", sk_candidate="Стена", volume=500)
    site.rows["volume_values"] *= 2
    assert collect_sorted_rows(queries.volume_standards(spark, site.write())) == [
        ("Стена", "Башня >13", "Не заполнено", "Объем", 1, 7),
        ("Стена", "Башня >13", "Типовой", "Объем", 2, 8),
    ]


def test_floor_sums_handle_large_structure_sheet(spark, site):
    for row_no in range(2, 10_002):
        site.add(
            "structure_sheet", row_no, f"Тип {row_no}", "Площадь; Объем", "Материал"
        )
    site.add("structure_sheet", 10_002, "Стена", "Площадь", "Материал")
    add_wall(site, "o1", 3)
    site.element("o1", sk_name="Тип 10001", area=7, volume=1)
    result_df = queries.floor_sums(spark, site.write())
    expected = [("Стена", "Объем", 3), ("Тип 10001", "Площадь", 7)]
    assert collect_sorted_rows(result_df, "sk_name", "measure", "total") == expected


def test_inferred_extract_includes_undeclared_parameters(spark, site):
    site.element("o1", "a", sk_name="Стена", volume=2, thickness=200, note="текст")
    site.element("o1", "b", sk_name="Стена", volume="NaN", thickness="200 мм")
    site.element("o1", "not configured", sk_name="Свая", volume="много", mass=1)
    result_df = queries.volumes_extract_inferred(spark, site.write())
    assert result_df.columns[len(CONTEXT_COLUMNS) :] == [
        "Имя СК",
        "Объем",
        "Примечание СВОБОДНОЕ",
        "Толщина",
    ]
    assert collect_sorted_rows(result_df, "element_id", *result_df.columns[-3:]) == [
        ("a", 2.0, "текст", "200"),
        ("b", None, None, "200 мм"),
    ]


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    rng = Random(1)
    volumes_by_type = {
        "Стена": sorted(round(rng.lognormvariate(0, 2), 2) for _ in range(6000)),
        "Свая": [4.0],
    }
    for sk_name, values in volumes_by_type.items():
        for value in (*values, "1,5", None):
            tables.element(sk_name=sk_name, volume=value)
    tables.element(volume=9)
    rows = queries.quantity_quantiles(spark, tables.write()).collect()
    assert {row.sk_name: row.value_count for row in rows} == {"Стена": 6000, "Свая": 1}
    for row in rows:
        values = volumes_by_type[row.sk_name]
        tolerance = 0.001 * len(values) + 1
        for column, quantile in PERCENTILES.items():
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_refresh_recomputes_only_changed_objects_and_recovers_from_interruption(
    spark, site, tmp_path
):
    folder = str(tmp_path / "store")
    store = FloorSumStore(spark, folder)
    site.current("o3", "volumes", "o3")
    site.building("o3")
    for object_id, volume in (("o1", 10), ("o2", 20), ("o3", 60)):
        add_wall(site, object_id, volume)
    store.refresh(ParquetWarehouse(spark, site.write()))

    site.upload("o2 revised", "model-o2", 2)
    add_wall(site, "o2 revised", 40)
    site.rows["bim_models"][-1]["is_archived"] = True
    source = ParquetWarehouse(spark, site.write())
    with stopped_before_finishing():
        store.refresh(source)
    changes_df = refresh_standards(spark, source, folder=folder)

    assert collect_sorted_rows(changes_df) == [
        ("Стена", "Башня >13", "Типовой", 3, 2, 30, 25)
    ]
    rewritten_df = spark.read.parquet(current_output(spark, folder))
    assert set(collect_sorted_rows(rewritten_df, "construction_object_id")) == {
        ("o2",),
        ("o3",),
    }
    assert not store.refresh(source)


def test_recognized_values_keep_nulls_and_drop_candidates_and_duplicates(spark, site):
    site.element(
        "o1", "wall", sk_name="Стена", sk_candidate="Стена", mark=None, stranger=1
    )
    site.element("o1", "pile", sk_name="Свая", volume=1)
    site.element("outdated", "wall", sk_name="Стена")
    site.rows["volume_values"] *= 2
    rows = collect_sorted_rows(
        queries.recognized_values(spark, site.write()), "title", "param_value"
    )
    assert rows == [(None, "1"), ("Имя СК", "Стена"), ("Марка", None)]


def test_deviation_ranking_breaks_ties_by_object_and_missing_structures_are_reported(
    spark, site
):
    site.add("structure_sheet", 2, "Плита", "Количество", "Материал")
    for calc_id, floor, volume in (("o2", 1, 5), ("o1", 2, 15), ("o1", 1, 10)):
        add_wall(site, calc_id, volume, floor)
    add_wall(site, "o1", 1000, floor=99)
    site.element("o2", sk_name="Плита", section="Секция 1", floor_label="Этаж 3")
    source = site.write()
    deviations_df = queries.worst_deviations(spark, source, limit=2).where(
        "sk_name = 'Стена'"
    )
    columns = (
        "rank_no",
        "construction_object_id",
        "total",
        "standard",
        "deviation_pct",
    )
    assert collect_sorted_rows(deviations_df, *columns) == [
        (1, "o1", 15, 10, 50),
        (2, "o2", 5, 10, 50),
    ]
    columns = (
        "sk_name",
        "construction_object_id",
        "floor_title",
        "standard",
        "peer_share",
    )
    missing_df = queries.missing_structures(spark, source)
    assert collect_sorted_rows(missing_df, *columns) == [
        ("Стена", "o2", "Этаж 3", 10, 0.75)
    ]


def test_drift_requires_both_stages_and_design_volume(spark, site):
    site.add("structure_sheet", 2, "Свая", "Объем", "Материал")
    site.current("working", "volumes", "o1", "working")
    for calc_id, volume in (("o1", 8), ("working", 4), ("working", 2), ("o2", 1)):
        add_wall(site, calc_id, volume)
    site.element("working", sk_name="Свая", volume=3)
    assert collect_sorted_rows(queries.stage_quantity_drift(spark, site.write())) == [
        ("o1", "Свая", 0, 1, 0, 3, None),
        ("o1", "Стена", 1, 2, 8, 6, -25),
    ]


def test_frequent_mark_threshold_is_two_percent_of_marked_elements(spark, site):
    for mark in ["A"] * 97 + ["B"] * 2 + ["b"] + [None] * 50:
        site.element("o1", sk_name="Стена", mark=mark)
    result_df = queries.frequent_marks(spark, site.write())
    assert collect_sorted_rows(result_df) == [
        ("Стена", "A", 100, 97),
        ("Стена", "B", 100, 2),
    ]


def test_unit_error_threshold_defaults_to_tenfold_and_is_configurable(spark, tables):
    for volume in (2, 6.4, 19.9, 2000, 0.2, 0, None):
        tables.element(sk_name="Стена", thickness=200, area=10, volume=volume)
    source = tables.write()
    result_df = queries.unit_error_audit(spark, source)
    assert collect_sorted_rows(result_df, "volume", "power_of_ten") == [
        (0.2, -1),
        (19.9, 1),
        (2000, 3),
    ]
    assert queries.unit_error_audit(spark, source, min_factor=3).count() == 4


def test_estimates_include_unmodelled_objects_and_average_across_stages(spark, site):
    site.current("working", "volumes", "o1", "working")
    site.add("section_floors", "entrance", "section-o2", "Этаж 0", "ground")
    site.add("section_floors", "twin of a floor", "section-o2", "Этаж 1", "ground")
    for calc_id, area in (("o1", 10), ("working", 30)):
        site.element(
            calc_id,
            sk_name="Стена",
            area=area,
            section="Секция 1",
            floor_label="Этаж 1",
        )
    site.element("o1", sk_name="Стена", area=500)
    source = site.write()
    assert collect_sorted_rows(
        standard_estimate_job(spark, source, parameter="Площадь")
    ) == [
        ("o1", "Стена", 3, 3, 60, 20, 1 / 3),
        ("o2", "Стена", 4, 3, 60, None, None),
    ]
    sums_df = queries.floor_sums(spark, source, parameter="Площадь")
    assert collect_sorted_rows(sums_df, "measure", "total") == [
        ("Площадь", 40),
        ("Площадь", 500),
    ]
    with pytest.raises(UsageError, match="Уклон"):
        standard_estimate_job(spark, source, parameter="Уклон")


def test_placement_normalizes_section_and_floor_labels(spark, site):
    site.add("section_floors", "cellar", "section-o1", "Этаж -01", None)
    site.add("section_floors", "ground", "section-o1", "Этаж 00", None)
    expected = {
        ("С1", "ЭТАЖ\u00a002 (отм. +3.000)"): ("o1-2", "placed"),
        ("секция\u00a01 ", "этаж -1"): ("cellar", "placed"),
        ("Секция 1", "Этаж -0"): ("ground", "placed"),
        ("Секция 1", "Этаж 10"): (None, "no_floor"),
        ("Секция 1", None): (None, "no_floor"),
        (None, "Этаж 1"): (None, "no_section"),
    }
    for section, floor_label in [*expected, ("Секция 1", "Этаж -01")]:
        site.element("o1", sk_name="Стена", section=section, floor_label=floor_label)
    rows = element_placement_job(spark, site.write()).collect()
    actual = {
        (row.section, row.floor_label): (row.floor_id, row.outcome) for row in rows
    }
    assert actual == expected
