"""Deterministic train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_FRACTION = 0.2
NUM_HASH_BUCKETS = 1_000


def train_test_split_column(df: DataFrame, group_cols: Sequence[str]) -> Column:
    """Return a column that is 'test' for about `TEST_FRACTION` of the rows and 'train' otherwise.

    Rows are bucketed by a hash of `group_cols`, so each group stays in one split and reruns are
    reproducible. The threshold is a percentile over rows, which keeps the fraction on target when
    groups are few or differ in size.
    """
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(NUM_HASH_BUCKETS))
    (threshold,) = df.agg(F.percentile(bucket, TEST_FRACTION)).first()
    return F.when(bucket < (threshold or 0), "test").otherwise("train")
