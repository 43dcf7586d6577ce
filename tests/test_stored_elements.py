"""Tests for applying a structure sheet to a snapshot's pre-pivoted elements."""

import re

import pytest

from floorwise import ParquetWarehouse
from floorwise.cli import COMMANDS
from floorwise.operators.lookup import LISTED_KEYS
from floorwise.plans import source_snapshot
from floorwise.sources.schemas import SCHEMAS
from floorwise.statements import load_statement
from floorwise.volumes.elements import COLUMN_TYPES, all_elements
from floorwise.volumes.extract import StructuralExtract
from tests.comparison import assert_matches_sql
from tests.plans import counted_jobs, get_plan_text
from tests.tables import Tables, snapshot_with_sheets

TITLES = ("Имя СК", "Тип конструкции", "Объем", "Толщина", "Нет такого")


@pytest.fixture(scope="module")
def disputed(spark, tmp_path_factory) -> tuple[str, str]:
    """Return source and snapshot paths for synthetic elements with conflicting names and unexpected families."""
    tables = Tables(tmp_path_factory.mktemp("disputed"))
    tables.current("v1", "volumes")
    tables.add(
        "dict_entries", "second_name", "recognition", "sk_name", "Тип конструкции"
    )
    value_rows = [
        ("twice", "recognition", "sk_name", "Колонна"),
        ("twice", "recognition", "sk_name", "Стена"),
        ("twice", "recognition", "sk_name", "Колонна"),
        ("twice", "recognition", "volume", "99"),
        ("twice", "calculation", "volume", "1"),
        ("retitled", "recognition", "second_name", "Стена"),
        ("retitled", "recognition", "sk_name", "Колонна"),
        ("retitled", "standard", "sk_name", "Балка"),
        ("retitled", "calculation", "measured_thickness", "210"),
        ("retitled", "standard", "thickness", "200"),
        ("retitled", "standard", "part_area", "7"),
        ("bare", "recognition", "sk_name", "Стена"),
        ("bare", "recognition", "sk_name", None),
        ("bare", "unknown", "volume", "5"),
        ("guessed", "recognition", "sk_candidate", "Стена"),
        ("declared", "standard", "sk_name", "Стена"),
        *[("repeated", "recognition", "sk_name", "Свая")] * 3000,
    ]
    for value_id, row in enumerate(value_rows):
        tables.add("volume_values", value_id, "v1", *row)
    source = tables.write()
    return source, snapshot_with_sheets(
        spark, source, tmp_path_factory.mktemp("snapshot")
    )


def extract_elements(spark, folder: str, types, titles=TITLES, **options):
    rows = [(row_no, name, "Объем", "Этаж") for row_no, name in enumerate(types)]
    sheet_df = spark.createDataFrame(rows, SCHEMAS["structure_sheet"])
    source = ParquetWarehouse(spark, folder, **options).replacing(
        structure_sheet=sheet_df
    )
    return StructuralExtract.of(source).elements(*COLUMN_TYPES, titles=titles)


def collect_by_element_id(elements_df) -> dict[str, dict]:
    return {row.element_id: row.asDict() for row in elements_df.collect()}


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (["Стена"], {"twice": "Стена", "retitled": "Стена", "bare": "Стена"}),
        (
            ["Стена", "Колонна"],
            {"twice": "Колонна", "retitled": "Стена", "bare": "Стена"},
        ),
        (
            ["Колонна", "Свая"],
            {"twice": "Колонна", "retitled": "Колонна", "repeated": "Свая"},
        ),
        ([], {}),
    ],
)
def test_snapshot_supports_any_sheet_without_repivoting(
    spark, disputed, types, expected
):
    pivoted_df, snapshot_df = (
        extract_elements(spark, folder, types) for folder in disputed
    )
    assert not re.search(
        "Sort|Aggregate|hashpartitioning|param_value", get_plan_text(snapshot_df)
    )
    actual = collect_by_element_id(snapshot_df)
    assert {
        element_id: row["sk_name"] for element_id, row in actual.items()
    } == expected
    assert (
        actual == collect_by_element_id(pivoted_df)
        and snapshot_df.dtypes == pivoted_df.dtypes
    )


def test_snapshot_deduplicates_element_names(spark, disputed):
    snapshot_df = ParquetWarehouse(spark, disputed[1]).pivoted("volume_values")
    names = dict(snapshot_df.selectExpr("element_id", "namings.sk_name").collect())
    assert names["repeated"] == ["Свая"] and names["twice"] == ["Колонна", "Стена"]
    assert names["guessed"] is names["declared"] is None


@pytest.mark.parametrize(
    ("types", "titles", "options"),
    [
        (["Стена"], ["Title of part_area"], {}),
        (["Стена", *map(str, range(LISTED_KEYS))], TITLES, {}),
        (["Стена"], TITLES, {"broadcast": False}),
    ],
    ids=["a title of another family", "a very long sheet", "nothing broadcast"],
)
def test_snapshot_matches_source_for_edge_cases(
    spark, disputed, types, titles, options
):
    expected, actual = (
        collect_by_element_id(extract_elements(spark, folder, types, titles, **options))
        for folder in disputed
    )
    assert actual == expected and len(actual) == 3


def test_snapshot_without_namings_column_falls_back_to_pivot(
    spark, disputed, tmp_path, monkeypatch
):
    monkeypatch.setitem(source_snapshot.PIVOTS, "volume_values", all_elements)
    legacy_snapshot = snapshot_with_sheets(spark, disputed[0], tmp_path)
    expected, actual = (
        collect_by_element_id(extract_elements(spark, folder, ["Стена"]))
        for folder in (disputed[0], legacy_snapshot)
    )
    assert actual == expected


@pytest.mark.parametrize(
    "name",
    [
        *("volumes_extract_job", "nomenclature_export_job", "floor_sums", "qa_log_job"),
        *("standard_estimate_job", "element_placement_job", "stage_quantity_drift"),
    ],
)
def test_sheet_driven_reports_on_snapshot_match_reference_sql(
    spark, messy, messy_snapshot, name
):
    assert_matches_sql(
        COMMANDS[name](spark, messy_snapshot), messy, load_statement(name)
    )


def test_floor_sums_on_snapshot_skip_value_scan_and_run_few_jobs(spark, messy_snapshot):
    COMMANDS["floor_sums"](spark, messy_snapshot)
    with counted_jobs(spark) as jobs:
        sums_df = COMMANDS["floor_sums"](spark, messy_snapshot)
    assert len(jobs) <= 3
    assert "param_value" not in get_plan_text(sums_df)
