"""End-to-end tests for job output, input validation and recovery after interruption."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorwise import ParquetWarehouse, Warehouse, current_output
from floorwise.errors import DuplicateCellsError, SourceError, UsageError
from floorwise.plans import structural
from floorwise.plans.premise_extract import premise_extract_job, special_flats_job
from floorwise.plans.premise_lookup import premise_lookup_job
from floorwise.plans.premise_report import premise_report_job
from floorwise.plans.report_pack import REPORTS, premise_report_pack
from floorwise.plans.source_snapshot import source_snapshot_job
from floorwise.plans.tep_sheet import object_tep_sheet, tep_sheet_job
from floorwise.sources.schemas import DATABASE_SCHEMAS
from floorwise.statements import load_statement
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_before_finishing
from tests.tables import read_csv_rows, collect_sorted_rows


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def house(tables):
    """Source tables for one construction object with a special flat and a floor screed."""
    tables.current("c1", "premise")
    tables.flat("Ж1.1.1", section_no="Секция 1", sale_rooms=1, has_duplex=1, floor=5)
    tables.current("v1", "volumes")
    tables.building()
    tables.add("structure_sheet", 1, "Стяжка/пол", "Площадь; Количество", "Тип этажа")
    for area in (10, 15):
        tables.element(
            sk_name="Стяжка/пол", area=area, section="Секция 1", floor_label="Этаж 1"
        )
    return tables


def test_extract_is_reused_only_if_committed_for_same_request(spark, house, folder):
    source = house.write()
    with stopped_before_finishing(folder):
        premise_extract_job(spark, source, folder=folder)
    with pytest.raises(SourceError):
        premise_extract_job(spark, Warehouse(spark), folder=folder)

    saved_rows = collect_sorted_rows(premise_extract_job(spark, source, folder=folder))
    assert len(saved_rows) == len(house.rows["premise_values"])
    assert (
        collect_sorted_rows(premise_extract_job(spark, Warehouse(spark), folder=folder))
        == saved_rows
    )
    assert premise_extract_job(spark, source, objects=["o2"], folder=folder).isEmpty()


def test_special_flats_job_reads_saved_extract(spark, house, folder, caplog):
    house.part("c1", "stored twice", name="Кухня")
    house.part("c1", "stored twice", name="Холл")
    premise_extract_job(spark, house.write(), folder=folder)
    house.rows["premise_values"].clear()
    result_df = special_flats_job(spark, house.write(), folder=folder)
    assert collect_sorted_rows(result_df) == [
        ("o1", "Стадия П", "Ж1.1.1", 1, "has_duplex")
    ]
    assert "stored more than once: 1 surplus rows" in caplog.text


def test_lookup_selects_requested_parameters_and_rejects_invalid_options(spark, house):
    source = house.write()
    result_df = premise_lookup_job(
        spark, source, version=1, pattern=r"\.1$", parameters=["floor"]
    )
    assert result_df.columns == [
        "construction_object_id",
        "calc_id",
        "element_id",
        "room_no",
        "floor",
    ]
    assert collect_sorted_rows(result_df, "room_no", "floor") == [("Ж1.1.1", 5)]
    with pytest.raises(UsageError, match="flor"):
        premise_lookup_job(spark, source, parameters=["flor"])
    with pytest.raises(UsageError, match="regular expression"):
        premise_lookup_job(spark, source, pattern="(Ж")


def test_lookup_returns_custom_parameter_as_string(spark, house):
    house.add("dict_entries", "height", "premise", "Высота, м.", "Высота, м.")
    house.flat("Ж7", height="2.70")
    options = {"version": 1, "pattern": "Ж7", "parameters": ["Высота, м."]}
    assert (
        premise_lookup_job(spark, house.write(), **options).first()["Высота, м."]
        == "2.70"
    )


def test_special_flats_job_filters_by_requested_features(spark, house):
    house.flat("Ж1.1.2", sale_rooms=1, has_balcony=1, has_three_sides=1)
    result_df = special_flats_job(
        spark, house.write(), features=["has_three_sides", "has_balcony"]
    )
    assert collect_sorted_rows(result_df, "premise_no", "features") == [
        ("Ж1.1.2", "has_three_sides,has_balcony")
    ]
    with pytest.raises(UsageError, match="has_duplex"):
        special_flats_job(spark, house.write(), features=["name"])


def test_object_tep_sheet_has_section_columns_and_total(spark, house):
    house.flat("Ж2.1.1", section_no="Секция 2.1", floor=3)
    sheet_df = object_tep_sheet(spark, house.write(), construction_object_id="o1")
    assert sheet_df.columns == [
        "measure_no",
        "label",
        "Секция 1",
        "Секция 2.1",
        "Итого по объекту",
    ]
    rows = sheet_df.collect()
    assert [row.measure_no for row in rows] == list(range(1, 49))
    assert [row[1:] for row in rows[:2]] == [
        ("Footprint", None, None, 0),
        ("Storeys", 5, 3, 8),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_premise_report_includes_only_current_models(spark, house, broadcast):
    house.flat("Ж9", "not current", part_area=1)
    source = ParquetWarehouse(spark, house.write(), broadcast=broadcast)
    result_df = premise_report_job(spark, source, report="sfa_gfa")
    assert collect_sorted_rows(result_df) == [("o1", "Стадия П", "c1", 0, 0, 0, 0)]
    with pytest.raises(UsageError, match="choose from"):
        premise_report_job(spark, source, report="floor_sums")


def test_strict_tep_sheet_rejects_duplicate_cells(spark, messy):
    with pytest.raises(DuplicateCellsError):
        tep_sheet_job(spark, messy, strict=True)


def test_report_pack_writes_each_report_for_current_calculations(spark, messy, folder):
    premise_report_pack(spark, messy, folder=folder)
    for name in REPORTS:
        expected_sql = f"""SELECT construction_object_id, stage, report.*
                       FROM ({load_statement("current_premise_calcs")}) chosen
                       JOIN ({load_statement(name)}) report ON report.calc_id = chosen.calc_id"""
        report_df = spark.read.parquet(f"{current_output(spark, folder)}/{name}")
        assert_matches_sql(report_df, messy, expected_sql)


def test_nomenclature_writes_table_per_valid_rule_and_overwrites_on_rerun(
    spark, house, folder, tmp_path, caplog
):
    source = house.write()
    structural.nomenclature_export_job(spark, source, folder=folder)
    (table_dir,) = Path(current_output(spark, folder)).glob("tables/*Стяжка_пол*-row1")
    common_fields = {
        "object_name": "Object o1",
        "stage": "Стадия П",
        "sk_name": "Стяжка/пол",
    }
    common_fields["release_name"] = ""
    configured_fields = {"Тип этажа": "Типовой", "Площадь": "25.0", "Количество": "2"}
    assert read_csv_rows(table_dir) == [common_fields | configured_fields]

    sheet_path = tmp_path / "structures.csv"
    header = "Имя СК;Имя параметра;Параметры для группирования"
    rules = ["Балка;;Марка", "Кровля;Уклон;Марка", "Стяжка/пол;Объем;Марка"]
    sheet_path.write_text("\n".join([header, *rules]), encoding="utf-8")
    structural.nomenclature_export_job(
        spark, source, structure_sheet=str(sheet_path), folder=folder
    )
    output_dir = Path(current_output(spark, folder))
    (table_dir,) = output_dir.glob("tables/*-row*")
    assert read_csv_rows(table_dir) == [
        common_fields | {"Марка": "Не заполнено", "Объем": "0.0"}
    ]
    null_counts = {
        row["column_name"]: row["null_count"]
        for row in read_csv_rows(output_dir / "null_counts")
    }
    assert (null_counts["volume"], null_counts["area"]) == ("2", "0")
    assert "row 2: a cell is blank" in caplog.text
    assert "row 3: unknown title 'Уклон'" in caplog.text


def test_nomenclature_escapes_group_keys_and_counts_nulls_once_per_element(
    spark, house, folder
):
    house.add("structure_sheet", 2, "Стена", "Количество", "Материал, Марка")
    house.add("structure_sheet", 3, "Стена", "Объем", "Этаж")
    house.add("structure_sheet", 4, "Свая", "Глубина", "Этаж")
    house.element(sk_name="Стена", material="a|b", mark="c")
    house.element(sk_name="Стена", material="a\\", mark="b|c")
    house.element(sk_name="Свая")
    result_df = structural.nomenclature_export_job(spark, house.write(), folder=folder)
    assert collect_sorted_rows(result_df.where("row_no = 2"), "group_values") == [
        (r"a\\|b\|c",),
        (r"a\|b|c",),
    ]
    null_counts = read_csv_rows(Path(current_output(spark, folder)) / "null_counts")
    assert {"column_name": "mark", "null_count": "3", "row_count": "5"} in null_counts


def test_standards_are_written_by_type_to_sanitized_paths(spark, house, folder):
    structural.standards_export_job(spark, house.write(), folder=folder)
    output_dir = Path(current_output(spark, folder))
    (chart_dir,) = output_dir.glob("charts/*Стяжка_пол*/*Башня _13*")
    assert [(row["morphotype"], row["total"]) for row in read_csv_rows(chart_dir)] == [
        ("Башня >13", "25.0")
    ]
    (standards_dir,) = output_dir.glob("standards/*Стяжка_пол*")
    assert [row["standard"] for row in read_csv_rows(standards_dir)] == ["25.0"]
    assert [
        row["deviation_pct"] for row in read_csv_rows(output_dir / "deviations")
    ] == ["0.0"]


def test_qa_log_is_written_to_named_folder_even_for_empty_extract(
    spark, house, folder, caplog
):
    house.rows["structure_sheet"][0]["sk_name"] = "Свая"
    source = house.write()
    structural.qa_log_job(spark, source, name="Сваи", folder=folder)
    log_rows = read_csv_rows(Path(current_output(spark, f"{folder}/Сваи")))
    counts = [(row["check_name"], row["elements"]) for row in log_rows]
    assert counts == [("no_floor", "0"), ("no_section", "0")]
    assert structural.EMPTY_EXTRACT_WARNING in caplog.text
    with pytest.raises(UsageError):
        structural.qa_log_job(spark, source, name="../elsewhere", folder=folder)


def test_empty_extract_logs_warning(spark, house, caplog):
    assert not structural.volumes_extract_job(spark, house.write()).isEmpty()
    assert structural.EMPTY_EXTRACT_WARNING not in caplog.text
    house.rows["object_sheet"].clear()
    assert structural.volumes_extract_job(spark, house.write()).isEmpty()
    assert structural.EMPTY_EXTRACT_WARNING in caplog.text


def test_snapshot_resumes_after_interruption_and_is_readable_as_source(
    spark, messy, folder
):
    with stopped_before_finishing("/calcs/"):
        source_snapshot_job(spark, messy, folder=folder)
    calcs_only_source = Warehouse(
        spark, {"calcs": ParquetWarehouse(spark, messy).table("calcs")}
    )
    source_snapshot_job(spark, calcs_only_source, folder=folder)
    snapshot = ParquetWarehouse(spark, folder)
    for name in DATABASE_SCHEMAS:
        assert_matches_sql(
            snapshot.verified_table(name), messy, f"SELECT * FROM {name}"
        )
    files = list(
        Path(current_output(spark, f"{folder}/volume_values")).glob(
            "tier=*/*/*.parquet"
        )
    )
    assert files
    for file in files:
        calc_ids = pq.read_table(file)["calc_id"].to_pylist()
        assert calc_ids == sorted(calc_ids)


def test_snapshot_rejects_missing_columns_and_type_mismatches(spark, tables):
    source = tables.write()
    pq.write_table(
        pa.table({"construction_object_id": [1]}), f"{source}/object_meta.parquet"
    )
    with pytest.raises(
        SourceError, match="is bigint, not string; release_id is missing"
    ):
        source_snapshot_job(spark, source)
