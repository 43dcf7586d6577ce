"""Tests for the generic operators, checked against brute-force implementations."""

from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floorwise.operators.clipping import sigma_clipped_means
from floorwise.operators.components import find_component_roots
from floorwise.operators.lookup import (
    Lookup,
    fits_broadcast,
    get_salt_count,
    salted_join,
)
from floorwise.operators.neighbours import find_nearest_neighbours
from floorwise.operators.nulls import fill_nulls, null_counts
from floorwise.operators.pairing import match_one_to_one
from floorwise.operators.quantiles import exact_quantiles
from floorwise.session import materialize, temporary_setting
from tests.tables import collect_sorted_rows


def make_dataframe(spark, rows, column_names: str):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names.split())
    )


def make_grouped_dataframe(spark, groups: dict):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return make_dataframe(spark, rows, "name value")


@pytest.mark.parametrize("is_small", [True, False])
def test_broadcast_and_salted_lookups_return_same_rows(spark, is_small):
    rows = [*(("hot", number) for number in range(50)), ("unknown", 50), (None, 51)]
    fact_df = make_dataframe(spark, rows, "key number")
    dim_df = make_dataframe(
        spark, [("hot", "a"), ("unused", "b"), (None, "c")], "key label"
    )
    lookup = Lookup(dim_df, ("key",), is_small)
    label_counts = Counter(
        row.label for row in lookup.attach(fact_df, how="left").collect()
    )
    assert label_counts == {"a": 50, None: 2}
    assert collect_sorted_rows(lookup.restrict(fact_df, "number")) == rows[:50]


@pytest.mark.parametrize(("cores", "salts"), [(8, 16), (400, 256), (8000, 4096)])
def test_salt_count_scales_with_default_parallelism(cores, salts):
    assert get_salt_count(Mock(sparkContext=Mock(defaultParallelism=cores))) == salts


def test_fits_broadcast_accounts_for_row_width(spark):
    df = spark.range(200).selectExpr("id", "repeat('x', 1000000) AS remark")
    assert not fits_broadcast(df)
    assert fits_broadcast(df.select("id"))


def test_large_lookup_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(4_000).selectExpr("'hot' AS key", "id")
    lookup = Lookup(
        make_dataframe(spark, [("hot", "a")], "key label"), ("key",), is_small=False
    )
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_sizes = (
            lookup.attach(materialize(fact_df))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 1_500


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {
        "single": [4.5],
        "pair": [1, -2],
        "just over the sketch size": range(21),
        "ties": rng.integers(0, 3, 500),
        "skewed": rng.lognormal(0, 3, 3001),
        "half zeros": [0] * 200 + list(rng.normal(size=200)),
    }
    probabilities = {"low": 0, "q1": 0.25, "median": 0.5, "near_top": 0.99, "high": 1}
    result_df = exact_quantiles(
        make_grouped_dataframe(spark, groups),
        ["name"],
        "value",
        probabilities,
        accuracy=accuracy,
    )
    assert {name: stats for name, *stats in result_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))]
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize("max_passes", [2, 20])
def test_sigma_clipping_matches_numpy_reference(spark, max_passes):
    groups = {
        "equal": [0.1] * 30,
        "single": [7],
        "staircase": [1, 2] * 20 + [10**power for power in range(2, 7)],
        "both sides": [0, 1] * 30 + [-500, 500],
    }

    def sigma_clip(values):
        inliers, passes = np.array(values, dtype=float), 0
        while passes < max_passes:
            within_bounds = abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-6
            if within_bounds.all():
                break
            inliers = inliers[within_bounds]
            passes = passes + 1
        return [len(values), len(inliers), passes, inliers.mean()]

    df = make_grouped_dataframe(spark, groups)
    result_df = sigma_clipped_means(
        df, ["name"], "value", sigmas=3, max_passes=max_passes
    )
    assert {name: stats for name, *stats in result_df.collect()} == {
        name: pytest.approx(sigma_clip(values)) for name, values in groups.items()
    }


def test_connected_components_match_union_find(spark):
    rng = Random(1)
    path = rng.sample(range(120), 120)
    edges = [
        *(("path", left, right) for left, right in zip(path, path[1:])),
        *(("star around its largest", 99, leaf) for leaf in range(99)),
        *(("sparse", rng.randrange(150), rng.randrange(150)) for _ in range(110)),
        *(("loops and repeats", *edge) for edge in [(1, 1), (2, 3), (3, 2), (2, 3)]),
    ]
    parents = {}

    def find_root(scope, node):
        while (scope, node) in parents:
            node = parents[scope, node]
        return node

    for scope, left, right in edges:
        smaller, larger = sorted((find_root(scope, left), find_root(scope, right)))
        if smaller != larger:
            parents[scope, larger] = smaller

    result_df = find_component_roots(
        make_dataframe(spark, edges, "scope a b"), ["scope"], "a", "b"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, find_root(*key)) for key in parents
    )


def test_hub_connects_neighbours_with_smaller_and_larger_ids(spark):
    edges_df = spark.range(3000).selectExpr("1500L AS hub", "id AS neighbour")
    result_df = find_component_roots(edges_df, [], "hub", "neighbour")
    assert collect_sorted_rows(result_df) == [(node, 0) for node in range(1, 3000)]


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    fact_df = spark.range(6000).selectExpr(
        "if(id < 2000, 0, nullif(id, 5999)) AS key", "id"
    )
    dim_df = spark.range(5000).selectExpr("id AS key", "id + 1 AS found")
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        temporary_setting(spark, "spark.sql.shuffle.partitions", 32),
    ):
        joined = salted_join(fact_df, dim_df, ["key"], F.col("id"))
        joined = joined.withColumn("task", F.spark_partition_id()).collect()
    assert [row.found for row in sorted(joined, key=lambda row: row.id)] == (
        [1] * 2000 + list(range(2001, 5001)) + [None] * 1000
    )
    assert max(Counter(row.task for row in joined).values()) < 600


def test_matching_is_one_to_one_and_identical_in_large_group_mode(spark):
    group_sizes = {"copies": (300, 280), "only old": (3, 0), None: (1, 2)}
    rows = [
        (kind, is_new, f"{kind}-{is_new}-{index}", index % 3)
        for kind, counts in group_sizes.items()
        for is_new, count in zip((False, True), counts)
        for index in range(count)
    ]
    items_df = make_dataframe(spark, rows, "kind is_new id size").withColumn(
        "item", F.struct("id", "size")
    )
    pairs, large_group_pairs = (
        collect_sorted_rows(
            match_one_to_one(items_df, ["kind"], "item.size", large_groups=is_large),
            "old.id",
            "new.id",
        )
        for is_large in (False, True)
    )
    assert pairs == large_group_pairs
    assert len(pairs) == sum(max(counts) for counts in group_sizes.values())
    assert sorted(item_id for pair in pairs for item_id in pair if item_id) == sorted(
        row[2] for row in rows
    )


def test_nulls_are_counted_and_filled_by_type(spark):
    df = make_dataframe(
        spark, [("", 1.5, True), (None, None, None)], "text number flag"
    )
    assert collect_sorted_rows(fill_nulls(df)) == [
        ("", 1.5, True),
        ("Не заполнено", 0, None),
    ]
    assert collect_sorted_rows(null_counts(df)) == [
        ("flag", 1, 2),
        ("number", 1, 2),
        ("text", 1, 2),
    ]


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": np.r_[rng.lognormal(0, 2, (400, 3)), np.zeros((200, 3))],
        "grid": rng.integers(0, 4, (150, 3)).astype(float),
        "few": rng.normal(size=(3, 3)),
        "alone": np.ones((1, 3)),
    }
    rows = [
        (name, str(n), list(point))
        for name in groups
        for n, point in enumerate(groups[name])
    ]
    neighbours_by_point = defaultdict(list)
    neighbours_df = find_nearest_neighbours(
        make_dataframe(spark, rows, "group id point"), 5, cell_size=8
    )
    for row in neighbours_df.orderBy("rank_no").collect():
        neighbours_by_point[row.group, int(row.id)].append(
            (int(row.neighbour), row.distance)
        )
    for name, points in groups.items():
        for point_id, point in enumerate(points):
            distances = np.linalg.norm(points - point, axis=1)
            nearest = dict(neighbours_by_point[name, point_id])
            assert point_id not in nearest
            assert list(nearest.values()) == pytest.approx(sorted(distances)[1:6])
            assert list(nearest.values()) == pytest.approx(distances[list(nearest)])
