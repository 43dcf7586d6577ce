"""The bill of quantities, aggregated according to the rules in the structure sheet."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.directory import release_lookup_by_name
from floorwise.catalog.sheets import (
    COUNT_TITLE,
    FLOOR_TYPE_TITLE,
    MORPHOTYPE_TITLE,
    SheetMetadata,
    validate_structure_sheet,
    get_sheet_metadata,
)
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import DENOISE_SCALE, as_double, total
from floorwise.functions.text import folder_name, fill_missing_text
from floorwise.operators.lookup import Lookup
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import EXTRACT_COLUMNS, StructuralExtract

log = logging.getLogger(__name__)

# Sheet titles that map to a column of the extract instead of a stored parameter.
DERIVED_TITLES = {
    "Этаж": "floor_title",
    MORPHOTYPE_TITLE: "morphotype",
    FLOOR_TYPE_TITLE: "floor_type",
    COUNT_TITLE: "'1'",
}

BILL_KEY = ("row_no", "sk_name", "object_name", "stage")

# Every output table starts with these columns.
LEADING_COLUMNS = ("object_name", "stage", "sk_name")


def bill_of_quantities(extract: StructuralExtract) -> DataFrame:
    """Return one row per rule and group, with arrays of `group_values`, `measures` and `totals`.

    The rules are the valid rows of the structure sheet; invalid rows are logged and skipped. Rules
    are joined to the elements as data, so one aggregation handles them all even if their columns
    differ. Each group also has an element count (`elements`) and per-column null counts (`nulls`).
    Types without a rule get groups with a null `row_no`, used only for these counts.
    """
    source = extract.source
    metadata = get_sheet_metadata(extract.source)
    _log_skipped_rows(metadata)
    elements = extract.wide(
        [title for title in metadata.titles if title not in DERIVED_TITLES]
    )
    rules_by_type = _build_rules_lookup(source, "sk_name")
    derived_entries = ", ".join(
        f"'{title}', {column}" for title, column in DERIVED_TITLES.items()
    )
    group_values = (
        f"transform(group_titles, title -> {fill_missing_text('by_title[title]')})"
    )
    total_exprs = (
        total(as_double(f"by_title[get(measures, {index})]"))
        for index in range(metadata.width)
    )
    aggregations = aliased_columns(
        totals=f"slice(array({', '.join(total_exprs)}), 1, size(measures))",
        elements="count(*)",
        nulls=f"array({', '.join(f'count(*) - count({name})' for name in EXTRACT_COLUMNS)})",
    )
    enriched_df = elements.withColumn(
        "by_title", F.expr(f"map_concat(by_title, map({derived_entries}))")
    )
    aggregated_df = (
        rules_by_type.attach(enriched_df, how="left", spread_by="element_id")
        .groupBy(*BILL_KEY, "measures", *aliased_columns(group_values=group_values))
        .agg(*aggregations)
    )
    return release_lookup_by_name(source).attach(aggregated_df, how="left")


def extract_null_counts(bill: DataFrame) -> DataFrame:
    """Return the null count and row count for each column of the bill's underlying extract."""
    null_count_exprs = {
        name: f"nulls[{index}]" for index, name in enumerate(EXTRACT_COLUMNS)
    }
    count_exprs = {"row_count": "elements"} | null_count_exprs
    # Every rule of a type covers all its elements, so deduplicate to one row of counts per type.
    counts_by_type = (
        bill.groupBy(*aliased_columns(structure_type="sk_name"), "row_no")
        .agg(
            *aliased_columns(
                **{name: f"sum({expr})" for name, expr in count_exprs.items()}
            )
        )
        .drop("row_no")
        .distinct()
    )
    return (
        counts_by_type.agg(
            *aliased_columns(**{name: total(name) for name in count_exprs})
        )
        .unpivot("row_count", None, "column_name", "null_count")
        .select("column_name", "null_count", "row_count")
    )


def to_long_format(bill: DataFrame) -> DataFrame:
    """Explode the bill to one row per group and measure, with the same schema for all rules.

    Group values are joined with `|`; any `|` or backslash within a value is backslash-escaped.
    """
    escaped_values = (
        r"transform(group_values, value -> regexp_replace(value, r'[|\\]', r'\\$0'))"
    )
    return bill.selectExpr(
        *BILL_KEY,
        f"array_join({escaped_values}, '|') AS group_values",
        "inline(arrays_zip(measures, totals)) AS (measure, total)",
        "release_name",
    )


def to_rule_tables(source: Warehouse, bill: DataFrame) -> tuple[Lookup, DataFrame]:
    """Return the headers and rows of one table per rule, as expected by `write_csv_tables`."""
    rules = _build_rules_lookup(source, "row_no")
    group_headers = "array_distinct(group_titles)"
    sum_headers = "transform(measures, sum -> if(array_contains(group_titles, sum), sum || ' (sum)', sum))"
    header_expr = f"concat(array{LEADING_COLUMNS}, {group_headers}, {sum_headers}, array('release_name')) AS cells"
    group_cells = f"transform({group_headers}, title -> group_values[array_position(group_titles, title) - 1])"
    format_branches = f"string(bigint(sum)), string(round(sum, {DENOISE_SCALE}))"
    sum_cells = f"zip_with(measures, totals, (title, sum) -> if(title = '{COUNT_TITLE}', {format_branches}))"
    row_expr = f"concat(array({', '.join(LEADING_COLUMNS)}), {group_cells}, {sum_cells}, array(release_name)) AS cells"
    rows_df = rules.attach(bill, "table", "group_titles").selectExpr("table", row_expr)
    return (
        Lookup(rules.rows.selectExpr("table", header_expr), ("table",), rules.is_small),
        rows_df,
    )


def _build_rules_lookup(source: Warehouse, key: str) -> Lookup:
    derived_columns = aliased_columns(
        measures="array_distinct(sum_titles)",
        table=f"concat({folder_name('sk_name')}, '-row', row_no)",
    )
    valid_rules = validate_structure_sheet(source).where("status = 'ok'")
    lookup_df = valid_rules.select(
        "row_no", "sk_name", "group_titles", *derived_columns
    )
    return Lookup(lookup_df, (key,), source.is_small("structure_sheet"))


def _log_skipped_rows(metadata: SheetMetadata) -> None:
    for row_no, status, unknown_title in metadata.examples:
        reason = (
            "a cell is blank"
            if status == "incomplete"
            else f"unknown title {unknown_title!r}"
        )
        log.warning("skipping structure sheet row %d: %s", row_no, reason)
    if remaining_count := metadata.skipped - len(metadata.examples):
        log.warning(
            "skipping %d more rows; structure_sheet_check lists them all",
            remaining_count,
        )
