"""Spark helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.llm.texts import TextBuffer, iter_chunk_slices
from floorwise.session import materialize_as_parquet, temporary_setting

CHUNK_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["doc", "variant"]
NULL_ID = 2**63 - 1

MOST_CROWDED_KEYS = 1_000_000

# Text prefix length used for range partitioning; sorting within a partition uses the full text.
RANGE_CHARS = 256


def doc_key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns: the document id (nulls sort last) and a hash of the text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("variant"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes unless already configured, as documents can be long."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, CHUNK_BYTES)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel(TextBuffer, *other_arrays)` on size-limited chunks."""
    limit_arrow_batch_bytes(spark)

    def process_chunks(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *other_arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield kernel(
                    TextBuffer(texts[chunk]), *(array[chunk] for array in other_arrays)
                )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Catalyst does not duplicate the call in a filter on its result.
    return F.arrow_udf(process_chunks, result_type).asNondeterministic()


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to batches of complete groups, sorted by their integer `key`.

    Unlike `applyInArrow`, this processes thousands of small groups per call. The caller must
    ensure that no group is large.
    """
    limit_arrow_batch_bytes(rows.sparkSession)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield kernel(batch[:last_group_start])
        yield from map(kernel, pending)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_groups, schema)
    )


def staged(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet in the shared directory and clean up its shuffle files."""
    spark = frame.sparkSession
    with (
        temporary_setting(spark, SHUFFLE_CLEANUP_CONF, "true"),
        temporary_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return materialize_as_parquet(frame)


def find_hot_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the values of `key` with more than `limit` rows, and their row counts as `members`.

    Only the top `MOST_CROWDED_KEYS` keys are returned, so the result can be broadcast. Any key
    beyond that cap has less than a millionth of the rows. Callers use the result to mitigate skew,
    never to skip work.
    """
    return _take_largest_keys(staged(_find_frequent_keys(rows, key, limit)), key)


def filter_duplicate_keys(
    rows: DataFrame, key: str, *spread_by: str, crowd: int = 256
) -> DataFrame:
    """Return the rows whose integer `key` occurs more than once. Evaluates `rows` twice.

    Hot keys (more than `crowd` rows) are already known to be duplicates and need no match in the
    shuffle join. To avoid skew, their rows use a hash of the `spread_by` columns as the join key.
    """
    duplicate_keys = staged(_find_frequent_keys(rows, key, 1))
    hot_keys = _take_largest_keys(duplicate_keys.where(F.col("members") > crowd), key)
    join_key = F.when(F.isnull("members"), F.col(key)).otherwise(F.xxhash64(*spread_by))
    return (
        rows.join(F.broadcast(hot_keys), key, "left")
        .join(
            duplicate_keys.select(F.col(key).alias("found")),
            join_key == F.col("found"),
            "left",
        )
        .where("coalesce(members, found) IS NOT NULL")
        .select(*rows.columns)
    )


def _find_frequent_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > limit)
    )


def _take_largest_keys(key_counts: DataFrame, key: str) -> DataFrame:
    if key_counts.count() <= MOST_CROWDED_KEYS:
        return key_counts
    return staged(key_counts.orderBy(F.desc("members"), key).limit(MOST_CROWDED_KEYS))
