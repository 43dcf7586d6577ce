"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from floorwise import ParquetWarehouse
from floorwise.cli import COMMANDS
from floorwise.operators import lookup
from tests.comparison import assert_same_rows
from tests.plans import get_plan_text, recorded_plans, find_value_scans


@pytest.fixture
def plan_of(spark, messy, capsys):
    def explain_command(name: str, *, broadcast: bool = True, **options) -> str:
        source = ParquetWarehouse(spark, messy, broadcast=broadcast)
        COMMANDS[name](spark, source, **options).explain("formatted")
        return capsys.readouterr().out

    return explain_command


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["volumes_extract_job", "portfolio_month_end"])
def test_result_plan_scans_values_once_without_python_udfs_or_cross_joins(
    plan_of, name
):
    plan = plan_of(name)
    assert len(find_value_scans([plan])) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["tep_sheet_job", "nomenclature_export_job", "standards_export_job"]
)
def test_full_job_scans_values_once_without_python_udfs_or_cross_joins(
    spark, messy, name
):
    with recorded_plans() as plans:
        COMMANDS[name](spark, messy).collect()
    assert len(find_value_scans(plans)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", "".join(plans))


def test_single_action_writes_all_nomenclature_tables(spark, messy):
    with recorded_plans() as plans:
        rules_df = (
            COMMANDS["nomenclature_export_job"](spark, messy)
            .select("row_no")
            .distinct()
        )
    assert rules_df.count() > 1
    assert sum(bool(re.search("ReadSchema: .*totals", plan)) for plan in plans) == 1


def test_parts_report_shuffles_once_and_pushes_down_filters(plan_of):
    plan = plan_of("saleable_parts")
    assert len(re.findall("hashpartitioning", plan)) == 1
    assert "partial_min" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(param_value\)", plan)


def test_calc_selection_limits_before_shuffle_and_prunes_description_column(plan_of):
    plan = plan_of("current_premise_calcs")
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert not re.search(r"ReadSchema: .*description", plan)


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize("name", ["tep_sheet_job", "volumes_extract_job", "model_lots"])
def test_large_lookups_avoid_broadcast_and_skewed_partition_keys(plan_of, name):
    plan = plan_of(name, broadcast=False)
    assert "Broadcast" not in plan
    assert not re.search(r"hashpartitioning\((calc_id|param_id)#\d+, \d+\)", plan)


@pytest.fixture
def large_catalogue(monkeypatch):
    catalogue_tables = ("bim_models", "model_versions", "calcs")
    monkeypatch.setattr(
        ParquetWarehouse, "is_small", lambda _, table: table not in catalogue_tables
    )


@pytest.mark.usefixtures("no_automatic_broadcast", "large_catalogue")
@pytest.mark.parametrize("name", ["model_lots", "floor_sums"])
def test_value_rows_are_not_shuffled_with_large_catalogue(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"PushedFilters: .*In\(calc_id", plan)
    assert not any(
        "param_value" in exchange
        for exchange in re.findall(r"\d\) Exchange\nInput .*", plan)
    )


@pytest.mark.usefixtures("no_automatic_broadcast", "large_catalogue")
@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("name", ["model_lots", "floor_sums", "recognized_values"])
def test_calcs_over_in_list_limit_are_semi_joined_before_aggregation(
    spark, messy, monkeypatch, name, broadcast_rows
):
    expected_df = COMMANDS[name](spark, messy)
    monkeypatch.setattr(lookup, "LISTED_KEYS", 1)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    actual_df = COMMANDS[name](spark, messy)
    plan_above_scan = re.split(r"FileScan.*param_value", get_plan_text(actual_df))[0]
    plan_below_aggregate = re.split(r"Aggregate\(keys?=\[\w", plan_above_scan)[-1]
    assert re.search(r"Join \[calc_id.*LeftSemi", plan_below_aggregate)
    assert_same_rows(actual_df, expected_df)


def test_calc_filter_for_requested_objects_is_pushed_down(plan_of):
    plan = plan_of("premise_lookup_job", objects=["o1", "o2", "o3"])
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(calc_id", plan)


@pytest.mark.usefixtures("large_catalogue")
@pytest.mark.parametrize(
    ("job", "kind"),
    [("update_lot_register", "premise"), ("refresh_standards", "volumes")],
)
def test_incremental_load_scans_only_newly_uploaded_values(
    spark, tables, tmp_path, job, kind
):
    def upload_calc(calc_id: str) -> str:
        tables.current(calc_id, kind, owner=f"owner of {calc_id}")
        tables.flat("Ж1", calc_id, part_area=1)
        tables.element(calc_id, sk_name="Стена", volume=1)
        return tables.write()

    tables.add("structure_sheet", 1, "Стена", "Объем", "Этаж")
    COMMANDS[job](spark, upload_calc("first"), folder=str(tmp_path / "store"))
    with recorded_plans() as plans:
        COMMANDS[job](spark, upload_calc("second"), folder=str(tmp_path / "store"))
    scans = find_value_scans(plans)
    assert scans and all("EqualTo(calc_id,second)" in scan for scan in scans)
