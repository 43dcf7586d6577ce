"""Test product quantization against a brute-force k-means in pure Python."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorwise.errors import UsageError
from floorwise.llm import queries
from floorwise.llm.pivot_search import (
    choose_pivots,
    find_nearest_entries,
    pivot_distances,
)
from floorwise.llm.vector_codes import compress_vectors
from tests.llm.corpora import with_clashes
from tests.llm.plain import sha256

SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)


def make_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def find_nearest_centroid(point, codebook) -> tuple[int, int]:
    distances = (
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in codebook
    )
    return min((distance, index) for index, distance in enumerate(distances))


def brute_force_quantize(
    points: list[list[int]], num_subspaces: int, num_centroids: int, num_iterations: int
):
    """Return the codebooks and each point's (code, error), seeding k-means with the first points."""
    subspace_dim = len(points[0]) // num_subspaces
    codebooks = []
    assignments = []
    for subspace in range(num_subspaces):
        subvectors = [
            point[subspace * subspace_dim : (subspace + 1) * subspace_dim]
            for point in points
        ]
        codebook = subvectors[:num_centroids]
        for _ in range(num_iterations):
            cluster_ids = [
                find_nearest_centroid(point, codebook)[1] for point in subvectors
            ]
            for cluster_id in set(cluster_ids):
                members = [
                    point
                    for point, assigned_id in zip(subvectors, cluster_ids)
                    if assigned_id == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(point, codebook) for point in subvectors]
        )
    encoded = (zip(*point_assignments) for point_assignments in zip(*assignments))
    return codebooks, [(bytes(code), sum(errors)) for errors, code in encoded]


@pytest.mark.parametrize("spread", [2, 50, 10**8])
@pytest.mark.parametrize("width", [1, 2, 8])
def test_pivot_pruning_matches_brute_force_including_ties(spread, width):
    rng = np.random.default_rng(width)
    points, centroids = (
        rng.integers(-spread, spread, (count, width)) for count in (300, 16)
    )
    pivots = choose_pivots(points[:16], 4)
    actual = find_nearest_entries(
        points, pivot_distances(points, pivots), centroids, pivots
    )
    expected = [
        find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(actual.distance, actual.entry)) == expected
    assert actual.evaluations < (1 if width == 8 else 0.5) * len(points) * len(
        centroids
    )


def test_audit_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    valid_rows = [
        (n, [rng.gauss(n % 3, 0.002) for _ in range(16)], rng.choice((1, 2, None)))
        for n in range(-20, 130)
    ]
    valid_rows[1] = (valid_rows[1][0], valid_rows[0][1], 1)
    invalid_values = (None, math.nan, math.inf, -math.inf)
    invalid_rows = [
        (-99, None, 1),
        *((-50 - n, [x] + [0] * 15, 1) for n, x in enumerate(invalid_values)),
    ]
    pq.write_table(
        make_arrow_table([*reversed(valid_rows), *invalid_rows]),
        tmp_path / "embeddings.parquet",
    )
    embeddings = make_arrow_table(valid_rows)["embedding"].to_pylist()
    codebooks, encoded = brute_force_quantize(
        [[math.floor(4096 * x) for x in v] for v in embeddings], 8, 16, 6
    )
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(valid_rows, encoded):
        error_by_label[label] += error
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        )
    )
    assert sorted(queries.vector_codes(spark, str(tmp_path)).collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), (code, error) in zip(valid_rows, encoded)
    ]


def test_handles_ragged_vectors_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, [-3, 1, 2]),
        (1, [5]),
        (2, []),
        (3, [1, 1, -8]),
        (3, [1, 1, -8]),
        (None, [-9, 0]),
    ]
    vectors_df = with_clashes(
        spark.createDataFrame(make_arrow_table(rows[::-1])).repartition(3)
    )
    actual = compress_vectors(vectors_df, parts=2, entries=2, rounds=2, scale=1)
    codebooks, encoded = brute_force_quantize(
        [(point + [0] * 4)[:4] for _, point in rows], 2, 2, 2
    )
    assert actual.codebooks.tolist() == codebooks
    assert actual.rows.columns == [
        *vectors_df.drop("embedding").columns,
        "code",
        "error",
    ]
    assert Counter(
        (row.vec_id, bytes(row.code), row.error) for row in actual.rows.collect()
    ) == (Counter((vec_id, *result) for (vec_id, _), result in zip(rows, encoded)))


@pytest.mark.parametrize("count", [0, 3])
def test_uses_rows_as_codebooks_when_fewer_rows_than_centroids(spark, count):
    vectors_df = spark.createDataFrame(
        make_arrow_table([(n, [n] * 8) for n in range(count)] + [(9, None)])
    )
    codes_df, codebooks = compress_vectors(vectors_df, rounds=1)
    assert codebooks.shape[1] == count
    assert sorted(codes_df.select("code", "error").collect()) == [
        (bytes([n] * 8), 0) for n in range(count)
    ]


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(UsageError, match="smaller scale"):
        compress_vectors(spark.createDataFrame(make_arrow_table([(1, [-1e30] * 8)])))
