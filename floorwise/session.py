"""Session configuration, shared scratch storage and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from floorwise.errors import UsageError
from floorwise.functions import aliased_columns

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that affect performance but never results. Only `build_session` and
# `apply_tuning_defaults` apply them.
TUNING_CONF = {
    # A parameter row compresses to about five bytes. With Spark's default split sizes one task
    # would sort tens of millions of rows, and a table of a million rows would not be split at all.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    # One district can hold a third of all rows; splitting skewed joins is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings for sessions that the library starts itself.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have many short stages, so codegen and plan descriptions take much of the runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The monitors' streaming state never expires, so it must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("floorwise").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_tuning_defaults(spark)
    return spark


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply the `TUNING_CONF` settings that are not already set on the session."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: int | str | None
) -> Iterator[None]:
    """Override a session setting within the block. A `value` of None leaves it unchanged."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, previous_value if value is None else value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local = context.master.split("[")[0] == "local"
        if not configured_dir and not is_local:
            raise UsageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="floorwise-")
        )
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that was given no output folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet, by default to the shared folder, and read it back.

    For a wide DataFrame this is faster than `materialize`, because later reads benefit from column
    pruning and from partition pruning on the `partition_by` columns.
    """
    path = path or new_scratch_folder(df.sparkSession, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Return `df` and an `Observation` that collects `metrics` on write, without an extra job.

    Do not shuffle before writing: only a job's final stage counts a retried task exactly once.
    """
    observation = Observation()
    return df.observe(observation, *aliased_columns(**metrics)), observation


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
