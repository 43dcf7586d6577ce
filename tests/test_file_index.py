"""Tests for file skipping on plain Parquet tables when selected calculations exceed LISTED_KEYS."""

from pathlib import Path

import pytest

from floorwise import ParquetWarehouse
from floorwise.cli import COMMANDS
from floorwise.operators.lookup import LISTED_KEYS
from floorwise.sinks.calc_store import CalcStore
from floorwise.sinks.folder import Folder
from floorwise.sources.file_index import FileIndex
from floorwise.sources.schemas import SCHEMAS, VALUE_TABLES
from floorwise.statements import load_statement
from tests.comparison import assert_matches_sql, assert_same_tables, run_sql
from tests.interruptions import stopped_before_finishing
from tests.plans import counted_jobs, get_value_scan_metrics
from tests.tables import Tables, collect_sorted_rows, write_rows

CURRENT_CALC_COUNT = LISTED_KEYS + 1
UPLOADS = (1, 2, 3, 4)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Write a source with many objects and four uploads, one file per upload and value table."""
    folder = tmp_path_factory.mktemp("deliveries")
    tables = Tables(folder)
    tables.add("structure_sheet", 1, "Стена", "Объем", "Этаж")
    for number in range(CURRENT_CALC_COUNT):
        tables.add("object_sheet", f"o{number}", "Дом", "Стадия П")
        for model_id, model_type in (
            (f"p{number}", "premise"),
            (f"v{number}", "volumes"),
        ):
            tables.model(model_id, model_type, f"o{number}")
            for upload in UPLOADS:
                tables.version(f"{model_id}.{upload}", model_id, upload)
                tables.calc(f"{model_id}.{upload}", f"{model_id}.{upload}", model_type)
        for upload in UPLOADS:
            tables.part(f"p{number}.{upload}", room_no="Ж3.3.2", part_area=upload)
            tables.element(f"v{number}.{upload}", sk_name="Стена", volume=upload)
    for name, rows in tables.rows.items():
        if name not in VALUE_TABLES.values():
            write_rows(name, rows, folder / f"{name}.parquet")
            continue
        for upload in UPLOADS:
            upload_rows = [row for row in rows if row["calc_id"].endswith(f".{upload}")]
            write_rows(
                name, upload_rows, folder / f"{name}.parquet" / f"{upload}.parquet"
            )
    return str(folder)


def deliver(folder: Path, file_name: str, *calc_ids: str) -> None:
    rows = [
        {"value_id": 1, "calc_id": calc_id, "element_id": "e"} for calc_id in calc_ids
    ]
    write_rows("premise_values", rows, folder / "table" / file_name)


def make_file_index(spark, folder: Path) -> FileIndex:
    table = CalcStore(Folder(spark, str(folder / "table")), SCHEMAS["premise_values"])
    return FileIndex(table, Folder(spark, str(folder / "index")))


def get_scanned_files_and_calcs(
    spark, folder: Path, *calc_ids: str
) -> tuple[list[str], list[str]]:
    """Return the names of the files scanned for `calc_ids` and all calc ids in those files."""
    index = make_file_index(spark, folder)
    files = index.files_of(
        spark.sql("SELECT explode(:ids) AS calc_id", {"ids": list(calc_ids)})
    )
    scanned_ids = [
        calc_id for (calc_id,) in collect_sorted_rows(index.read(files), "calc_id")
    ]
    return [Path(file).name for file in files], scanned_ids


@pytest.mark.parametrize("name", ["volumes_extract_job", "floor_sums"])
def test_scans_only_file_containing_current_calcs(spark, deliveries, name):
    result_df = COMMANDS[name](spark, deliveries)
    assert_same_tables(result_df.toArrow(), run_sql(deliveries, load_statement(name)))
    assert get_value_scan_metrics(result_df) == (1, 2 * CURRENT_CALC_COUNT)


def test_premise_jobs_skip_files_for_any_version(spark, deliveries):
    extract_df = COMMANDS["premise_extract_job"](spark, deliveries)
    assert_matches_sql(extract_df, deliveries, load_statement("premise_extract_job"))
    lookup_df = COMMANDS["premise_lookup_job"](
        spark, deliveries, version=2, parameters=["part_area"]
    )
    assert [row.part_area for row in lookup_df.collect()] == [2] * CURRENT_CALC_COUNT
    assert get_value_scan_metrics(lookup_df)[0] == 1


def test_rerun_resolves_files_without_reading_index(spark, deliveries, tmp_path):
    for _ in range(2):
        with counted_jobs(spark) as job_ids:
            source = ParquetWarehouse(spark, deliveries, choices=str(tmp_path))
            COMMANDS["floor_sums"](spark, source)
    assert len(job_ids) <= 3


def test_reindexes_only_new_and_modified_files(spark, tmp_path):
    deliver(tmp_path, "a.parquet", "c1", "c2")
    deliver(tmp_path, "b.parquet", "c3")
    assert get_scanned_files_and_calcs(spark, tmp_path, "c1") == (
        ["a.parquet"],
        ["c1", "c2"],
    )
    (first_part,) = (tmp_path / "index").iterdir()

    deliver(tmp_path, "b.parquet", "c1", "c3")
    deliver(tmp_path, "c.parquet", "c4")
    assert get_scanned_files_and_calcs(spark, tmp_path, "c1")[0] == [
        "a.parquet",
        "b.parquet",
    ]
    assert get_scanned_files_and_calcs(spark, tmp_path, "c4") == (["c.parquet"], ["c4"])
    assert get_scanned_files_and_calcs(spark, tmp_path, "unknown") == ([], [])
    (new_part,) = set((tmp_path / "index").iterdir()) - {first_part}
    indexed_files = collect_sorted_rows(
        spark.read.parquet(str(new_part / "calcs")), "file"
    )
    assert {Path(file).name for (file,) in indexed_files} == {"b.parquet", "c.parquet"}


def test_special_file_names_empty_files_and_interrupted_run_lose_no_rows(
    spark, tmp_path
):
    special_name = "выгрузка [1] {a,b} 5% +#?*.parquet"
    deliver(tmp_path, special_name, "c1")
    deliver(tmp_path, "other file.parquet", "c2")
    deliver(tmp_path, "empty.parquet")
    deliver(tmp_path, "_unfinished.parquet", "c1")
    with stopped_before_finishing():
        get_scanned_files_and_calcs(spark, tmp_path, "c1")
    assert get_scanned_files_and_calcs(spark, tmp_path, "c1") == (
        ["empty.parquet", special_name],
        ["c1"],
    )
    assert get_scanned_files_and_calcs(spark, tmp_path, "c2") == (
        ["empty.parquet", "other file.parquet"],
        ["c2"],
    )


def test_preserves_partition_columns(spark, tmp_path):
    rows = [(1, "c1", "e", "floor", "3"), (2, "c/2", "e", "floor", "4")]
    values_df = spark.createDataFrame(rows, SCHEMAS["premise_values"])
    values_df.write.partitionBy("calc_id").parquet(str(tmp_path / "table"))
    assert get_scanned_files_and_calcs(spark, tmp_path, "c/2")[1] == ["c/2"]
    assert get_scanned_files_and_calcs(spark, tmp_path, "c1")[1] == ["c1"]
