"""Readers for semicolon-delimited CSV, the exchange format for extracts, sheets and reports."""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwise.errors import UsageError
from floorwise.functions import aliased_columns, quoted
from floorwise.sinks.folder import Folder
from floorwise.sources.csv_rows import (
    CLOSED_ROW_PATTERN,
    POSITION_COLUMNS,
    read_multiline_rows,
)

# Quotes are escaped by doubling, as spreadsheets expect, and whitespace is preserved.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Exports up to this size are not worth scanning to check whether their files are splittable.
SMALL_EXPORT_BYTES = 16 * 1024 * 1024

# Merging lines into rows costs one shuffle, which pays off only if a file spans many splits.
LONG_FILE_BYTES = 512 * 1024 * 1024

# Number of bytes read from the start of a file to detect its line ending.
MAX_HEADER_BYTES = 64 * 1024

# Matches a line whose cells are all unquoted or have a closing quote. Whitespace-only lines are
# excluded because Spark keeps them in one read mode and drops them in the other.
COMPLETE_ROW_PATTERN = rf"\A(?![\x00-\x20]+\z){CLOSED_ROW_PATTERN}"


def read_internal_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv` losslessly, distinguishing nulls from empty strings."""
    # Spark converts every cell equal to nullValue to null, including a quoted empty string. With a
    # sentinel that never occurs in the data, only unquoted empty cells become null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        nullValue=null_sentinel,
        enforceSchema=False,
    )


def read_export(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read an export (a file, or a folder of files with the same header) as string columns.

    Empty cells are null. `encoding` must be UTF-8 or a single-byte encoding such as Windows-1251.
    Spark supports few of those, so the bytes are read as Latin-1 and transcoded. Large files are
    read in parallel even if cells contain line breaks; see `csv_rows` for the exceptions.
    """
    return _read_cells_with_position(spark, path, encoding).drop(*POSITION_COLUMNS)


def read_export_with_row_numbers(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read like `read_export`, adding the `_file` name and a zero-based `_row` number per file.

    Rows are numbered within each split, then offset by the row count of the preceding splits.
    """
    split_key = ["_path", "_split"]
    rows = _read_cells_with_position(spark, path, encoding)
    running_total = "sum(count) OVER (PARTITION BY _path ORDER BY _split)"
    offsets = (
        rows.groupBy(*split_key)
        .count()
        .selectExpr(*split_key, f"{running_total} - count AS _earlier")
    )
    row_number = F.expr(
        "_earlier + row_number() OVER (PARTITION BY _path, _split ORDER BY _row) - 1"
    )
    return (
        rows.join(offsets, split_key)
        .withColumn("_row", row_number)
        .drop(*split_key, "_earlier")
    )


def _read_cells_with_position(
    spark: SparkSession, path: str, encoding: str
) -> DataFrame:
    """Read and decode the export's columns, adding the `POSITION_COLUMNS` of each row."""
    if encoding.lower() in ("utf-8", "utf8"):
        return _read_in_splits(spark, path, "UTF-8")
    latin1_chars = decode_high_bytes("latin-1")
    target_chars = decode_high_bytes(encoding)
    raw_df = _read_in_splits(spark, path, "ISO-8859-1")
    raw_names = raw_df.drop(*POSITION_COLUMNS).columns
    decoded_cols = (
        F.translate(quoted(name), latin1_chars, target_chars) for name in raw_names
    )
    decoded_names = (
        name.translate(str.maketrans(latin1_chars, target_chars)) for name in raw_names
    )
    return raw_df.select(
        *map(Column.alias, decoded_cols, decoded_names), *POSITION_COLUMNS
    )


def _read_in_splits(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Read line by line if each line is a row, else by merging lines, else one task per file."""
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    source = Folder(spark, path)
    is_large = not source.exists() or source.size() > SMALL_EXPORT_BYTES
    if (
        is_large
        and spark.read.text(path)
        .where(~F.col("value").rlike(COMPLETE_ROW_PATTERN))
        .isEmpty()
    ):
        return reader.csv(path, encoding=charset).select(
            "*", *aliased_columns(**POSITION_COLUMNS)
        )
    unsplit_df = reader.csv(path, encoding=charset, multiLine=True)
    rows = (
        read_multiline_rows(spark, path, charset)
        if is_large and _should_merge_lines(unsplit_df)
        else None
    )
    if rows is None:
        return unsplit_df.select("*", *aliased_columns(**POSITION_COLUMNS))
    fields = [f"cell_{index}" for index in range(len(unsplit_df.columns))]
    cells = F.from_csv(
        "text", ", ".join(f"{field} string" for field in fields), CSV_OPTIONS
    )
    named_cols = (
        F.col("cells")[field].alias(name)
        for field, name in zip(fields, unsplit_df.columns)
    )
    return rows.withColumn("cells", cells).select(*named_cols, *POSITION_COLUMNS)


def _should_merge_lines(df: DataFrame) -> bool:
    """Check that some files are too large for one task and that all of those use LF or CRLF."""
    files = (Folder(df.sparkSession, unquote(uri)) for uri in df.inputFiles())
    prefixes = [
        file.head(MAX_HEADER_BYTES) for file in files if file.size() > LONG_FILE_BYTES
    ]
    return bool(prefixes) and all(
        re.match(rb"[^\r\n]+\r?\n", prefix) for prefix in prefixes
    )


def decode_high_bytes(encoding: str) -> str:
    """Return the characters for bytes 128-255 in an ASCII-compatible single-byte encoding."""
    try:
        characters = bytes(range(256)).decode(encoding, errors="replace")
    except LookupError as error:
        raise UsageError(f"unknown encoding {encoding!r}") from error
    if len(characters) != 256 or characters[:128].encode() != bytes(range(128)):
        raise UsageError(f"{encoding} is not supported; save the file as UTF-8")
    return characters[128:]


def union_exports(
    spark: SparkSession, paths: Sequence[str], types: Mapping[str, str] | None = None
) -> DataFrame:
    """Union several exports by column name, filling missing columns with null.

    Columns are strings unless `types` specifies a type; values that fail to cast become null.
    """
    if not paths:
        raise UsageError("name at least one export to load")
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (read_export(spark, path) for path in paths),
    )
    casts = {
        name: dtype
        for name, dtype in (types or {}).items()
        if name in combined_df.columns
    }
    return combined_df.withColumns(
        {name: F.col(quoted(name)).try_cast(dtype) for name, dtype in casts.items()}
    )
