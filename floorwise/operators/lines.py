"""Aggregation for reports with a fixed list of numbered lines."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ReportLine:
    """A report line definition: its number, its label, and one SQL aggregate per metric."""

    def __init__(self, number: int, label: str, *agg_exprs: str):
        self.number = number
        self.label = label
        self.figures = agg_exprs


def aggregate_report_lines(
    df: DataFrame, group_cols: Sequence[str], lines: Iterable[ReportLine], schema: str
) -> DataFrame:
    """Return one row per group and report line, computing all lines in a single aggregation.

    `schema` gives the column names and types of the number, label and metrics, in that order.
    """
    line_structs = ", ".join(
        f"CAST(struct({line.number}, '{line.label}', {', '.join(line.figures)})"
        f" AS struct<{schema}>)"
        for line in lines
    )
    aggregated_df = df.groupBy(*group_cols).agg(
        F.expr(f"array({line_structs}) AS _lines")
    )
    return aggregated_df.selectExpr(*group_cols, "inline(_lines)")
