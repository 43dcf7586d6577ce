"""Tests for file pruning, cached calculation lookups and materialized pivots."""

import re

import pytest

from floorwise import ParquetWarehouse, current_output
from floorwise.catalog.current import premise_calc_lookup
from floorwise.cli import COMMANDS
from floorwise.operators.lookup import LISTED_KEYS
from floorwise.sinks import calc_store
from floorwise.statements import load_statement
from tests.comparison import assert_matches_sql, assert_same_tables, run_sql
from tests.interruptions import stopped_before_finishing
from tests.plans import (
    counted_jobs,
    recorded_plans,
    get_value_scan_metrics,
    find_value_scans,
)
from tests.tables import Tables, collect_sorted_rows, snapshot_with_sheets, write_rows

CURRENT_CALC_COUNT = LISTED_KEYS + 1


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory) -> tuple[str, str]:
    """Source and snapshot paths, with more current calculations than the IN-list filter limit."""
    tables = Tables(tmp_path_factory.mktemp("portfolio"))
    tables.add("structure_sheet", 1, "Стена", "Объем", "Этаж")
    for object_no in range(CURRENT_CALC_COUNT):
        tables.add("object_sheet", f"o{object_no}", "Дом", "Стадия П")
        for model_id, kind in (
            (f"p{object_no}", "premise"),
            (f"v{object_no}", "volumes"),
        ):
            tables.model(model_id, kind, f"o{object_no}")
            for index in range(1, 5):
                tables.version(f"{model_id}.{index}", model_id, index)
                tables.calc(f"{model_id}.{index}", f"{model_id}.{index}", kind)
        for index in range(1, 5):
            tables.part(f"p{object_no}.{index}", room_no="Ж3.3.2", part_area=index)
            tables.element(f"v{object_no}.{index}", sk_name="Стена", volume=index)
    for _ in range(2000):
        tables.element("v0.1", sk_name="Стена", volume=1)
    source = tables.write()
    folder = tmp_path_factory.mktemp("snapshot")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(calc_store, "BUCKET_ROWS", 700)
        return source, snapshot_with_sheets(spark, source, folder, skip_pivots=True)


@pytest.fixture
def wall(tables):
    tables.current("v1", "volumes")
    tables.add("structure_sheet", 1, "Стена", "Объем", "Этаж")
    tables.element(sk_name="Стена", volume=1, area=5)
    return tables


@pytest.mark.parametrize("name", ["volumes_extract_job", "floor_sums"])
def test_history_is_pruned_when_current_calculations_exceed_in_list_limit(
    spark, portfolio, name
):
    source, snapshot = portfolio
    result_df = COMMANDS[name](spark, snapshot)
    assert_same_tables(result_df.toArrow(), run_sql(source, load_statement(name)))
    files_scanned, rows_scanned = get_value_scan_metrics(result_df)
    assert rows_scanned == 2 * CURRENT_CALC_COUNT
    all_files = ParquetWarehouse(spark, snapshot).table("volume_values").inputFiles()
    assert 0 < files_scanned < len(all_files) / 4


def test_premise_extract_scans_only_files_of_selected_calculations(spark, portfolio):
    source, snapshot = portfolio
    with recorded_plans() as plans:
        result_df = COMMANDS["premise_extract_job"](spark, snapshot)
    (scan,) = find_value_scans(plans)
    assert "tier=newest/bucket=" in scan
    assert_matches_sql(result_df, source, load_statement("premise_extract_job"))


def test_historical_version_lookup_returns_rows_and_prunes_files(spark, portfolio):
    lookup_job = COMMANDS["premise_lookup_job"]
    snapshot = portfolio[1]
    options = {"version": 2, "parameters": ["part_area"]}
    single_object_df = lookup_job(spark, snapshot, objects=["o7"], **options)
    assert [(row.calc_id, row.part_area) for row in single_object_df.collect()] == [
        ("p7.2", 2)
    ]
    assert get_value_scan_metrics(single_object_df)[0] == 1
    assert lookup_job(spark, snapshot, **options).count() == CURRENT_CALC_COUNT
    assert lookup_job(spark, snapshot, objects=["nobody"], **options).count() == 0


def test_large_calculation_is_split_across_buckets(spark, portfolio):
    values_df = spark.read.parquet(
        current_output(spark, f"{portfolio[1]}/volume_values")
    )
    bucket_sizes = collect_sorted_rows(
        values_df.where("calc_id = 'v0.1'").groupBy("bucket").count(), "count"
    )
    assert len(bucket_sizes) > 10 and max(bucket_sizes) < (700,)


@pytest.mark.parametrize("name", ["floor_sums", "recognized_values", "model_lots"])
def test_report_with_warm_cache_triggers_at_most_three_eager_jobs(
    spark, portfolio, name
):
    for source in portfolio:
        COMMANDS["floor_sums"](spark, source), COMMANDS["model_lots"](spark, source)
        with counted_jobs(spark) as jobs:
            COMMANDS[name](spark, source)
        assert len(jobs) <= 3


def test_new_upload_or_sheet_edit_invalidates_cache(spark, wall, tmp_path):
    def write_tables(*names: str) -> None:
        for name in names:
            write_rows(name, wall.rows[name], tmp_path / "live" / f"{name}.parquet")

    write_tables(*wall.rows)
    source = ParquetWarehouse(spark, str(tmp_path / "live"))
    assert collect_sorted_rows(COMMANDS["floor_sums"](spark, source), "total") == [(1,)]
    wall.upload("v2", "model-v1", 2)
    wall.element("v2", sk_name="Стена", volume=2, area=7)
    write_tables("model_versions", "calcs", "volume_values")
    assert collect_sorted_rows(COMMANDS["floor_sums"](spark, source), "total") == [(2,)]
    wall.rows["structure_sheet"][0]["sum_params"] = "Площадь"
    write_tables("structure_sheet")
    assert collect_sorted_rows(COMMANDS["floor_sums"](spark, source), "total") == [(7,)]


def test_cache_key_depends_on_content_of_overridden_sheets(spark, wall):
    source = ParquetWarehouse(spark, wall.write())
    objects_df = source.table("object_sheet")
    for sheet_df, expected_count in (
        (objects_df, 1),
        (objects_df.replace("o1", "o2"), 0),
        (objects_df.limit(0), 0),
    ):
        assert (
            COMMANDS["floor_sums"](
                spark, source.replacing(object_sheet=sheet_df)
            ).count()
            == expected_count
        )


def test_lookup_cache_recovers_from_interruption_and_is_reused_across_runs(
    spark, tables, tmp_path
):
    tables.current("c1", "premise")
    folder = tables.write()
    cache_dir = str(tmp_path / "choices")
    with stopped_before_finishing():
        premise_calc_lookup(ParquetWarehouse(spark, folder, choices=cache_dir))
    for is_cached in (False, True):
        with counted_jobs(spark) as jobs:
            lookup = premise_calc_lookup(
                ParquetWarehouse(spark, folder, choices=cache_dir)
            )
        assert (jobs == []) == is_cached
        assert collect_sorted_rows(lookup.rows, "calc_id") == [("c1",)]
        assert all(cache_dir in file for file in lookup.rows.inputFiles())


def test_overriding_values_or_dictionary_invalidates_materialized_pivot(
    spark, messy_snapshot
):
    snapshot = ParquetWarehouse(spark, messy_snapshot)
    assert snapshot.pivoted("premise_values") is not None
    for name in ("premise_values", "dict_entries"):
        assert (
            snapshot.replacing(**{name: snapshot.table(name).limit(3)}).pivoted(
                "premise_values"
            )
            is None
        )
