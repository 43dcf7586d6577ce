"""Readers for manually maintained sheets and CRM exports stored outside the source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.errors import UsageError, reading
from floorwise.functions import aliased_columns, quoted
from floorwise.sources.csv import read_export_with_row_numbers
from floorwise.sources.schemas import NUMERIC_SHEET_COLUMNS, enforce_schema
from floorwise.sources.warehouse import Warehouse

SheetSource = DataFrame | str | None

# Maps the original headers of each spreadsheet to schema column names.
HEADER_MAPPINGS = {
    "structure_sheet": {
        "Имя СК": "sk_name",
        "Имя параметра": "sum_params",
        "Параметры для группирования": "group_params",
    },
    "object_sheet": {"name": "object_name", "Стадия": "stage"},
    "crm_export": {
        "Код": "code",
        "Наименование": "lot_name",
        "Вид помещения": "room_kind",
        "Блок-секция": "section_int",
        "Этаж": "floor_no",
        "Номер на площадке": "flat_index",
        "Количество комнат": "rooms",
        "Площадь общая": "total_area",
        "Площадь без балкона": "area_no_balcony",
        "Площадь балкона": "balcony_area",
        "Площадь лоджии": "loggia_area",
        "Площадь террасы": "terrace_area",
        "Тип квартиры": "sale_type",
        "(БА) Типология": "flat_type",
    },
}


@dataclass(frozen=True)
class Locale:
    """How a spreadsheet saved its CSV. A Russian one uses `Locale("windows-1251", ",")`."""

    encoding: str = "utf-8"
    decimal: str = "."

    def __post_init__(self):
        if self.decimal not in (".", ","):
            raise UsageError(
                f"the decimal mark is a point or a comma, not {self.decimal!r}"
            )

    def with_point(self, expr: str) -> str:
        """Return a SQL expression that replaces the decimal separator in `expr` with a point."""
        return f"replace({expr}, '{self.decimal}', '.')"


def read_sheet(
    spark: SparkSession, name: str, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read sheet `name` as Parquet if `path` ends in `.parquet`, else as semicolon-delimited CSV.

    CSV input may be a file or a folder of files exported directly from a spreadsheet, with the
    headers in `HEADER_MAPPINGS`. If `row_no` is missing, rows get their spreadsheet row numbers,
    except in a CRM export, where numbering starts at 0 with the title row. If a CRM export has no
    `construction_object_id`, it is derived from the file name.
    """
    with reading(name, path):
        if path.endswith(".parquet"):
            return enforce_schema(spark.read.parquet(path), name)
        return enforce_schema(
            _normalize_sheet(read_export_with_row_numbers(spark, path, encoding), name),
            name,
        )


def with_sheets(
    source: Warehouse, locale: Locale = Locale(), **sheets: SheetSource
) -> Warehouse:
    """Return `source` with sheets overridden by DataFrames or paths; None keeps the source's sheet.

    Every named sheet is validated eagerly, before a long job starts. `locale` applies to paths.
    """
    overrides = {}
    for name, sheet in sheets.items():
        if sheet is None:
            source.verified_table(name)
        elif isinstance(sheet, DataFrame):
            overrides[name] = sheet
        else:
            sheet_df = read_sheet(source.spark, name, str(sheet), locale.encoding)
            numeric_columns = {
                column: F.expr(locale.with_point(column))
                for column in NUMERIC_SHEET_COLUMNS[name]
            }
            overrides[name] = sheet_df.withColumns(numeric_columns)
    return source.replacing(**overrides)


def _normalize_sheet(raw_df: DataFrame, name: str) -> DataFrame:
    sheet_df = raw_df.withColumnsRenamed(HEADER_MAPPINGS[name])
    row_offset = 0 if name == "crm_export" else 2
    row_no_expr = "row_no" if "row_no" in sheet_df.columns else f"_row + {row_offset}"
    derived_columns = {"row_no": f"try_cast({row_no_expr} AS bigint)"}
    if name == "crm_export" and "construction_object_id" not in sheet_df.columns:
        derived_columns["construction_object_id"] = "substring_index(_file, '.', 1)"
    passthrough_columns = [
        quoted(column) for column in sheet_df.columns if column not in derived_columns
    ]
    return sheet_df.select(*passthrough_columns, *aliased_columns(**derived_columns))
