"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by the SQL `order_by`, numbered in `rank_no`.

    `order_by` must leave no ties. Spark also applies the limit before the shuffle, so each task
    shuffles at most `limit` rows of a skewed group.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_columns)} ORDER BY {order_by})"
    )
    return df.withColumn("rank_no", rank).where(f"rank_no <= {limit:d}")


def first_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group by the SQL `order_by`, which must leave no ties."""
    return top_n_per_group(df, group_columns, order_by, 1).drop("rank_no")
