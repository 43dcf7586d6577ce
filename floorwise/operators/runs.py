"""Grouping rows into runs of consecutive positions (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def group_consecutive_runs(
    df: DataFrame, group_columns: Sequence[str], position_column: str
) -> GroupedData:
    """Group rows by `group_columns` and by maximal runs of consecutive integers in `position_column`.

    Within a run, position minus row number is constant.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(position_column)
    )
    return df.withColumn("run", F.col(position_column).cast("bigint") - rank).groupBy(
        *group_columns, "run"
    )
