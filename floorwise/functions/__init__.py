"""Scalar and aggregate expressions shared by the reports.

These helpers take and return Spark SQL strings. This lets business rules be plain module constants,
and a sheet of fifty measures takes fifty Py4J calls instead of thousands. Values from users or from
data are never interpolated into these strings; they enter query plans as `lit` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, aliasing each SQL expression to its keyword."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or other special characters."""
    return f"`{name.replace('`', '``')}`"
