"""Tests for the DataFrame helpers that bound group and broadcast sizes."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from floorwise.llm import frames
from floorwise.session import temporary_setting


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    df = spark.range(500).selectExpr("bigint(sqrt(id)) AS key")

    def count_by_key(batch):
        return pa.record_batch(batch["key"].value_counts().flatten(), ["key", "size"])

    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        actual = frames.map_groups(
            df, "key", count_by_key, "key long, size long"
        ).collect()
    assert sorted(actual) == sorted(df.groupBy("key").count().collect())


def test_find_hot_keys_limits_result_size(spark, monkeypatch):
    df = spark.range(25).selectExpr("bigint(sqrt(id)) AS key")
    assert sorted(frames.find_hot_keys(df, "key", 3).collect()) == [
        (2, 5),
        (3, 7),
        (4, 9),
    ]
    monkeypatch.setattr(frames, "MOST_CROWDED_KEYS", 2)
    assert sorted(frames.find_hot_keys(df, "key", 3).collect()) == [(3, 7), (4, 9)]


def test_filter_duplicate_keys_spreads_hot_key_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "if(id < 3000, id DIV 2998, id) AS key")
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        duplicates_df = frames.filter_duplicate_keys(df, "key", "id")
        actual = duplicates_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(3000))
    assert max(Counter(row.task for row in actual).values()) < 500
