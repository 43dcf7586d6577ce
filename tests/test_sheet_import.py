"""Tests for importing spreadsheet CSV exports saved with a Russian locale."""

import pytest

from floorwise import current_output
from floorwise.cli import main
from floorwise.errors import NoPublishedOutputError, SourceError, UsageError
from floorwise.plans.sheet_import import import_sheets
from floorwise.sources.sheets import HEADER_MAPPINGS
from tests.tables import collect_sorted_rows

RUSSIAN_LOCALE_ARGS = ["--encoding", "windows-1251", "--decimal", ","]


@pytest.fixture
def export(tmp_path) -> str:
    """Write a CRM export for one object with reversed column order, a title row and one lot."""
    headers = list(HEADER_MAPPINGS["crm_export"])[::-1]
    lot = {"Код": "№ 1", "Наименование": '" Ёлки; ""А""\n-1"'}
    lot |= {"Площадь общая": "41,5", "Этаж": "2,5"}
    rows = ({header: header for header in headers}, {"Наименование": "Дом"}, lot)
    lines = (";".join(row.get(header, "") for header in headers) for row in rows)
    (tmp_path / "o1.csv").write_bytes("\r\n".join(lines).encode("cp1251"))
    return str(tmp_path / "o1.csv")


def test_import_preserves_cell_text_and_parses_decimal_comma(spark, export):
    cells_df = import_sheets(
        spark, {"crm_export": export}, encoding="cp1251", decimal=","
    )
    assert collect_sorted_rows(cells_df.drop("sheet")) == [
        ("o1", 0, "lot_name", "Дом", None),
        ("o1", 1, "code", "№ 1", None),
        ("o1", 1, "floor_no", "2,5", None),
        ("o1", 1, "lot_name", ' Ёлки; "А"\n-1', None),
        ("o1", 1, "total_area", "41,5", 41.5),
    ]


def test_import_command_writes_typed_table(spark, export, tmp_path):
    folder = str(tmp_path / "sheets")
    assert (
        main(
            [
                "import_sheets",
                "--crm-export",
                export,
                "--folder",
                folder,
                *RUSSIAN_LOCALE_ARGS,
            ]
        )
        == 0
    )
    stored_df = spark.read.parquet(f"{current_output(spark, folder)}/crm_export")
    assert collect_sorted_rows(stored_df, "total_area", "total_area_text") == [
        (None, None),
        (41.5, "41,5"),
    ]


def test_report_reads_russian_locale_csv_directly(
    spark, tables, export, tmp_path, capsys
):
    output_args = ["--format", "parquet", "--output", str(tmp_path / "lots")]
    input_args = ["--source", tables.write(), "--crm-export", export]
    assert main(["crm_lots", *input_args, *RUSSIAN_LOCALE_ARGS, *output_args]) == 0
    lots_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted_rows(lots_df, "code", "total_area") == [("№ 1", 41.5)]


def test_missing_column_raises_before_output_is_published(spark, export, tmp_path):
    files = {"crm_export": export, "object_sheet": export}
    folder = str(tmp_path / "sheets")
    with pytest.raises(SourceError, match="object_name is missing"):
        import_sheets(spark, files, encoding="cp1251", folder=folder)
    with pytest.raises(NoPublishedOutputError):
        current_output(spark, folder)


@pytest.mark.parametrize(
    "option", [{"encoding": "klingon"}, {"encoding": "utf-16"}, {"decimal": "'"}]
)
def test_rejects_unsupported_options(spark, export, option):
    with pytest.raises(UsageError):
        import_sheets(spark, {"crm_export": export}, **option)
