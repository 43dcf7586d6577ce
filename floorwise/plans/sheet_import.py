"""Import the config sheets and the sales export from spreadsheet CSV into typed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from floorwise.errors import UsageError
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import cast_text
from floorwise.session import materialize_as_parquet, run_concurrently
from floorwise.sinks.editions import open_output_editions
from floorwise.sources.schemas import NUMERIC_SHEET_COLUMNS, SHEET_SCHEMAS
from floorwise.sources.sheets import Locale, read_sheet

# Key columns that identify a row and are not unpivoted into cells.
ROW_KEY = {"construction_object_id": "string", "row_no": "bigint"}


def import_sheets(
    spark: SparkSession,
    files: Mapping[str, str],
    *,
    encoding: str = "utf-8",
    decimal: str = ".",
    folder: str | None = None,
) -> DataFrame:
    """Convert semicolon-delimited CSV sheets to typed Parquet tables and return their non-null cells.

    `files` maps each sheet name to a file or a folder of files. Columns are matched by header, and
    a file with a missing column is rejected before anything is written. Numeric columns are cast
    to numbers (null if unparseable), with the raw text kept in `<column>_text`.
    """
    if not files or not set(files) <= set(SHEET_SCHEMAS):
        raise UsageError(f"give the file of one or more of {', '.join(SHEET_SCHEMAS)}")
    locale = Locale(encoding, decimal)
    raw_sheets = {
        name: read_sheet(spark, name, str(path), encoding)
        for name, path in files.items()
    }
    with open_output_editions(spark, folder, "sheets").publish() as edition:

        def import_sheet(name: str) -> DataFrame:
            typed_df = materialize_as_parquet(
                _cast_columns(raw_sheets[name], name, locale),
                (edition.folder / name).path,
            )
            return _unpivot_non_null_cells(typed_df, name)

        cell_dfs = run_concurrently(spark, import_sheet, raw_sheets)
    return reduce(DataFrame.union, cell_dfs)


def _cast_columns(raw_df: DataFrame, sheet_name: str, locale: Locale) -> DataFrame:
    column_exprs = {name: name for name in raw_df.columns}
    for name, data_type in NUMERIC_SHEET_COLUMNS[sheet_name].items():
        column_exprs |= {
            name: cast_text(locale.with_point(name), data_type),
            f"{name}_text": name,
        }
    return raw_df.select(*aliased_columns(**column_exprs))


def _unpivot_non_null_cells(df: DataFrame, sheet_name: str) -> DataFrame:
    stack_args = [
        (
            f"'{name}', {name}_text, double({name})"
            if name in NUMERIC_SHEET_COLUMNS[sheet_name]
            else f"'{name}', {name}, double(NULL)"
        )
        for name in SHEET_SCHEMAS[sheet_name].names
        if name not in ROW_KEY
    ]
    return df.selectExpr(
        f"'{sheet_name}' AS sheet",
        *(
            key if key in df.columns else f"{data_type}(NULL) {key}"
            for key, data_type in ROW_KEY.items()
        ),
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, cell_text, cell_number)",
    ).where("cell_text IS NOT NULL")
