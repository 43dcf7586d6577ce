"""Counting and filling missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns, quoted
from floorwise.functions.text import MISSING_LABEL


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column of `df` with its null count and the total row count."""
    null_counts = aliased_columns(
        **{name: f"count(*) - count({quoted(name)})" for name in df.columns}
    )
    return (
        df.agg(F.count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", None, "column_name", "null_count")
        .selectExpr("column_name", "null_count", "_rows AS row_count")
    )


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill null numbers with 0 and null strings with `MISSING_LABEL`, so they show up in groupings."""
    return df.fillna(0).fillna(MISSING_LABEL)
