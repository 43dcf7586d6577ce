"""Parallel reading of multiline CSV files by reassembling rows from their lines.

A task that starts in the middle of a file cannot know whether it is inside a quoted cell. Each
split therefore counts its rows for both cases, and a running sum over the splits determines which
applies. Only the lines of multiline rows are grouped. No step handles more than one split or row
at a time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.session import materialize_as_parquet, observe_metrics

SPLIT_KEY = ("_file", "_path", "_split")

# Source position of a row, evaluated right after the scan. `_row` increases within a split.
POSITION_COLUMNS = {
    "_file": "_metadata.file_name",
    "_path": "_metadata.file_path",
    "_split": "_metadata.file_block_start",
    "_row": "monotonically_increasing_id()",
}

OPEN_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
CELL_PATTERN = rf'(?:{OPEN_CELL_PATTERN}"|(?!")[^;]*+)'
CLOSED_ROW_PATTERN = rf"\A{CELL_PATTERN}(?:;{CELL_PATTERN})*+\z"
OPEN_ROW_PATTERN = rf"\A(?:{CELL_PATTERN};)*+{OPEN_CELL_PATTERN}\z"

RUNNING_LINE_WINDOW = f"OVER (PARTITION BY {', '.join(SPLIT_KEY)} ORDER BY _row)"
RUNNING_SPLIT_WINDOW = "OVER (PARTITION BY _path ORDER BY _split)"


def read_multiline_rows(
    spark: SparkSession, path: str, charset: str
) -> DataFrame | None:
    """Return the `text` and `POSITION_COLUMNS` of each data row in LF- or CRLF-terminated files.

    As in Spark's own reader, empty lines between rows are skipped, and CRLF in a cell becomes LF if
    the file's first line ends in CRLF. Returns None when only a sequential read can determine the
    rows: if quotes are misplaced or unclosed, a row in a CRLF file ends in a bare LF, or the files
    have different headers or are in partition folders.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if text_df.columns != ["value"]:
        return None
    lines = materialize_as_parquet(_read_lines_with_quote_state(text_df, charset))
    splits, observation = observe_metrics(
        _resolve_split_states(lines), faults="count_if(is_faulty)"
    )
    splits = materialize_as_parquet(splits)
    if observation.get["faults"]:
        return None
    rows = _merge_lines_into_rows(lines.join(splits, list(SPLIT_KEY)))
    if (
        len(text_df.inputFiles()) > 1
        and rows.where("_row = 1").select("text").distinct().count() > 1
    ):
        return None
    return rows.where("_row > 1 AND text != ''")


def _ends_in_quoted_cell(line: Column) -> Column:
    """Return whether a row's first line ends inside a quoted cell, or null if it is malformed."""
    return F.when(line.rlike(CLOSED_ROW_PATTERN), False).when(
        line.rlike(OPEN_ROW_PATTERN), True
    )


def _read_lines_with_quote_state(text_df: DataFrame, charset: str) -> DataFrame:
    """Annotate each line with its quote state (inside a cell or not) relative to its split's start.

    `turns` is true if the line toggles the state, and `is_turned` if it starts in the opposite
    state from its split. `kept` and `turned` are running counts of the lines that start in the
    same and in the opposite state, respectively.
    """
    value = F.col("value")
    text = F.make_valid_utf8(value) if charset == "UTF-8" else F.decode(value, charset)
    lines = text_df.select(
        *aliased_columns(**POSITION_COLUMNS),
        text.alias("line"),
        value.endswith("\r").alias("has_cr"),
    )
    line = F.col("line")
    has_quote = line.contains('"')
    # A line that parses in only one state may contain a literal quote, such as an inch mark.
    toggles_state = (
        F.when(F.isnull("from_inside"), F.expr("from_outside IS TRUE"))
        .when(F.isnull("from_outside"), ~F.col("from_inside"))
        .otherwise(
            (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2
            == 1
        )
    )
    return (
        lines.withColumn(
            "line", F.expr("if(has_cr, left(line, length(line) - 1), line)")
        )
        .withColumn("from_outside", has_quote & _ends_in_quoted_cell(line))
        .withColumn(
            "from_inside", ~has_quote | _ends_in_quoted_cell(F.concat(F.lit('"'), line))
        )
        .withColumn("turns", toggles_state)
        .withColumn("is_no_heading", (line == "") | line.contains("\r"))
        .select(
            "*",
            *aliased_columns(
                is_turned=f"(count_if(turns) {RUNNING_LINE_WINDOW} % 2 = 1) != turns"
            ),
        )
        .select(
            "*", *aliased_columns(kept=f"count_if(NOT is_turned) {RUNNING_LINE_WINDOW}")
        )
        .select(
            "*", *aliased_columns(turned=f"count_if(is_turned) {RUNNING_LINE_WINDOW}")
        )
        .select("*", *aliased_columns(line_no="kept + turned"))
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (`starts_inside`) and row offset (`earlier`).

    `is_faulty` is true if a line, parsed from its actual start state, does not end in the assumed
    state. In a CRLF file only the last row may lack its CR; the `bare_*` columns track such rows.
    """
    mismatch_outside = "NOT from_outside <=> turns"
    mismatch_inside = "NOT from_inside <=> (NOT turns)"
    splits = lines.groupBy(*SPLIT_KEY).agg(
        *aliased_columns(
            turns="count_if(turns) % 2 = 1",
            kept="max(kept)",
            turned="max(turned)",
            wrong_outside=f"bool_or(if(is_turned, {mismatch_inside}, {mismatch_outside}))",
            wrong_inside=f"bool_or(if(is_turned, {mismatch_outside}, {mismatch_inside}))",
            bare_outside="min(line_no) FILTER (WHERE NOT has_cr AND is_turned = turns)",
            bare_inside="min(line_no) FILTER (WHERE NOT has_cr AND is_turned != turns)",
            has_cr="min_by(has_cr, _row)",
            is_no_heading="min_by(is_no_heading, _row)",
        )
    )
    state_cols = aliased_columns(
        starts_inside=f"(count_if(turns) {RUNNING_SPLIT_WINDOW} % 2 = 1) != turns",
        is_last=f"lead(_split) {RUNNING_SPLIT_WINDOW} IS NULL",
        is_crlf=f"first(has_cr) {RUNNING_SPLIT_WINDOW}",
    )
    row_count = "if(starts_inside, turned, kept)"
    first_lf_line = "if(starts_inside, bare_inside, bare_outside)"
    error_conditions = (
        "if(starts_inside, wrong_inside, wrong_outside)",
        "is_last AND starts_inside != turns",
        "_split = 0 AND is_no_heading",
        f"is_crlf AND {first_lf_line} <= kept + turned - int(is_last)",
    )
    row_offset = f"sum({row_count}) {RUNNING_SPLIT_WINDOW} - {row_count}"
    resolved_cols = aliased_columns(
        earlier=row_offset, is_faulty=" OR ".join(error_conditions)
    )
    return splits.select("*", *state_cols).select(
        *SPLIT_KEY, "starts_inside", "is_crlf", *resolved_cols
    )


def _merge_lines_into_rows(lines: DataFrame) -> DataFrame:
    """Merge lines into rows, numbered from 1 per file and assigned to their first line's split."""
    numbered_lines = lines.selectExpr(
        *SPLIT_KEY,
        "earlier + if(starts_inside, turned, kept) AS _row",
        r"if(has_cr AND NOT is_crlf, concat(line, '\r'), line) AS text",
        "line_no",
        "is_turned = starts_inside AND NOT turns AS is_whole",
    )
    merged_text = r"array_join(sort_array(collect_list(struct(_split, line_no, text))).text, '\n')"
    multiline_groups = numbered_lines.where("NOT is_whole").groupBy(
        "_file", "_path", "_row"
    )
    single_line_rows = numbered_lines.where("is_whole").select(
        *POSITION_COLUMNS, "text"
    )
    return single_line_rows.unionByName(
        multiline_groups.agg(*aliased_columns(text=merged_text, _split="min(_split)"))
    )
