"""Split and partition sizing so that tasks can sort highly compressed tables in memory.

A parameter row takes about 5 bytes on disk but over 200 in a sort, so a default-sized split would
need gigabytes of memory.
"""

import math
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.session import new_scratch_folder

# About a million parameter rows.
SPLIT_BYTES = 4 << 20

SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
}

# Write Parquet row groups that fit these splits, since a row group cannot be split on read.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": SPLIT_BYTES}

# Maximum rows to sort per task, and the table size below which that cannot be greatly exceeded.
SORTED_ROWS = 3_000_000
SORTED_BYTES = 3 * SPLIT_BYTES

# Sorting the pivoted elements of this many splits takes about as much memory as one split's rows.
SPLITS_PER_PARTITION = 4

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Records the value set by `scale_shuffle_partitions`, to distinguish it from a user setting.
SCALED_PARTITIONS_KEY = "spark.floorwise.scaledPartitions"

_scaling_lock = Lock()


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a table or stream with `read`, using input splits of at most `SPLIT_BYTES`.

    There is no reader option for this; a scan takes its split size from the session that opened
    its files. `read` therefore gets a clone of `spark`, leaving the original session's settings
    and other tables unaffected.
    """
    df = read(_clone_session(spark, frozenset(spark.conf.getAll.items())))
    return _plan_to_dataframe(spark, df._jdf.logicalPlan())


def write_compact_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `session.materialize_as_parquet`, for DataFrames with one row per value or element."""
    spark = df.sparkSession
    path = path or new_scratch_folder(spark, "table")
    df.write.options(**COMPACT_WRITE_OPTIONS).parquet(path)
    return read_with_small_splits(
        spark, lambda session: session.read.schema(df.schema).parquet(path)
    )


def limit_rows_per_task(rows: DataFrame, spread_by: str) -> DataFrame:
    """Return all `rows` with at most about `SORTED_ROWS` per task, regardless of row group size.

    If row groups exceed the limit, several tasks read each one and keep a shard, assigned by
    hashing the `spread_by` column. The shard count depends on the largest row group rather than
    the table size.
    """
    scan_dfs = (
        _plan_to_dataframe(rows.sparkSession, scan)
        for scan in _find_value_scans(rows)
        if scan.relation().sizeInBytes() > SORTED_BYTES
        and scan.relation().fileFormat().toString() == "Parquet"
    )
    # Unfiltered Parquet counts read no columns, so only count after filters for large row groups.
    max_partition_rows = max(map(_count_max_partition_rows, scan_dfs), default=0)
    if max_partition_rows > SORTED_ROWS:
        max_partition_rows = min(max_partition_rows, _count_max_partition_rows(rows))
    if max_partition_rows <= SORTED_ROWS:
        return rows
    num_shards = math.ceil(max_partition_rows / SORTED_ROWS)
    shard_col = F.pmod(F.hash(spread_by), F.lit(num_shards))
    return reduce(
        DataFrame.union,
        (rows.where(shard_col == shard_id) for shard_id in range(num_shards)),
    )


def scale_shuffle_partitions(rows: DataFrame) -> None:
    """Raise the initial AQE partition count so the elements of `rows` can be sorted in memory.

    AQE coalesces small aggregation partitions but never splits large ones, and the partition count
    cannot be set per aggregation. `INITIAL_PARTITIONS_KEY` is therefore raised session-wide, but
    only if the user has not set it and the value files are too large for the current count.
    """
    conf = rows.sparkSession.conf
    total_bytes = sum(scan.relation().sizeInBytes() for scan in _find_value_scans(rows))
    required_partitions = math.ceil(total_bytes / (SPLITS_PER_PARTITION * SPLIT_BYTES))
    with _scaling_lock:
        initial_partitions = conf.get(INITIAL_PARTITIONS_KEY, None)
        can_override = initial_partitions in (
            None,
            conf.get(SCALED_PARTITIONS_KEY, None),
        )
        if can_override and required_partitions > int(
            initial_partitions or conf.get("spark.sql.shuffle.partitions")
        ):
            conf.set(SCALED_PARTITIONS_KEY, required_partitions)
            conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def _find_value_scans(rows: DataFrame) -> list[JavaObject]:
    """Return the leaves of the logical plan of `rows` that scan parameter value files."""
    leaves = rows._jdf.logicalPlan().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        and leaf.schema().getFieldIndex("param_value").isDefined()
    ]


def _count_max_partition_rows(rows: DataFrame) -> int:
    return (
        rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )


def _plan_to_dataframe(spark: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, limit in SPLIT_SETTINGS.items():
        session.conf.set(key, min(limit, _parse_byte_size(session.conf.get(key))))
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
