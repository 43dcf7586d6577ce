"""Pivoting from one row per element and parameter to one row per element."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns, quoted
from floorwise.functions.numbers import cast_text
from floorwise.splits import limit_rows_per_task, scale_shuffle_partitions

ELEMENT_KEY = ("calc_id", "element_id")

# A DataFrame with this column is partitioned by it, with all rows of an element in one shard.
SHARD_COLUMN = "_shard"


def get_element_key(df: DataFrame) -> list[str]:
    """Return the element grouping key, including `SHARD_COLUMN` if present to avoid a shuffle."""
    # The element id comes first because its leading bytes already decide most sort comparisons.
    return [
        *reversed(ELEMENT_KEY),
        *([SHARD_COLUMN] if SHARD_COLUMN in df.columns else []),
    ]


def slot_index(column: str, values: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in `values`, or 0 if it is absent.

    Computing this on the dictionary lets the pivot compare small integers instead of strings.
    """
    return F.array_position(F.lit(list(values)).cast("array<string>"), F.col(column))


def slot_conditions(slot_column: str, names: Sequence[str]) -> dict[str, str]:
    """Map each name to a SQL condition that `slot_column` equals its 1-based index."""
    return {
        name: f"{slot_column} = {position}" for position, name in enumerate(names, 1)
    }


def pivot_first_cells(
    df: DataFrame, conditions: Mapping[str, str], order_by: str, **aggregates: str
) -> DataFrame:
    """Pivot to one row per element, taking the first non-null `param_value` for each condition.

    A cell is a struct of the `order_by` columns and the value. The minimum struct is kept, so each
    task shuffles one row per element regardless of duplicates, and results can be merged with `min`.
    `aggregates` are additional aggregate expressions over the element's rows.
    """
    return _aggregate_min_cells(
        df, conditions, f"struct({order_by}, param_value)", aggregates
    )


def pivot_first_values(
    df: DataFrame,
    conditions: Mapping[str, str],
    types: Mapping[str, str],
    rank_expr: str,
) -> DataFrame:
    """Like `pivot_first_cells` then `cast_cells`, ordered by a single-digit `rank_expr` and `value_id`.

    For callers that need only the values. Each cell is shuffled as a nine-byte sort key encoding
    the rank and the id, followed by the value, which is more compact than a struct.
    """
    unsigned_hex_id = "lpad(hex(value_id ^ shiftleft(1L, 63)), 16, '0')"
    sort_key = f"unhex(concat(string({rank_expr}), coalesce(concat('1', {unsigned_hex_id}), repeat('0', 17))))"
    elements = _aggregate_min_cells(
        df, conditions, f"concat({sort_key}, binary(param_value))", {}
    )
    cast_exprs = {
        name: cast_text(f"string(substr({quoted(name)}, 10))", types[name])
        for name in conditions
    }
    return elements.select(*ELEMENT_KEY, *aliased_columns(**cast_exprs))


def cast_cells(
    elements: DataFrame, types: Mapping[str, str], *extra_columns: str
) -> DataFrame:
    """Cast the values from `pivot_first_cells` to their types; unparseable numbers become null."""
    cast_exprs = {
        name: cast_text(f"{quoted(name)}.param_value", data_type)
        for name, data_type in types.items()
    }
    return elements.select(*ELEMENT_KEY, *aliased_columns(**cast_exprs), *extra_columns)


def _aggregate_min_cells(
    df: DataFrame,
    conditions: Mapping[str, str],
    cell_expr: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    if SHARD_COLUMN not in df.columns:
        scale_shuffle_partitions(df)
        df = limit_rows_per_task(df, "element_id")
    min_cells = {
        name: f"min(_cell) FILTER (WHERE {condition})"
        for name, condition in conditions.items()
    }
    return (
        df.withColumn("_cell", F.expr(f"if(param_value IS NULL, NULL, {cell_expr})"))
        .groupBy(*get_element_key(df))
        .agg(*aliased_columns(**min_cells, **aggregates))
    )
