"""Compress embeddings to one byte per subvector by product quantization (Jégou et al. 2011).

All arithmetic uses integers, so codes and codebooks do not depend on how the rows are partitioned.
Vectors are staged once with their distances to fixed pivots. Each k-means iteration scans that
table, using those distances to prune the search (see `pivot_search`), and each task emits only its
partial sums.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.arrays import to_binary_array, records
from floorwise.llm.frames import limit_arrow_batch_bytes, staged
from floorwise.llm.pivot_search import (
    NearestNeighbors,
    choose_pivots,
    find_nearest_entries,
    pivot_distances,
)

IS_VALID_EMBEDDING = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


class CompressedVectors(NamedTuple):
    """The encoded `rows`, and integer `codebooks` indexed by subspace, centroid and dimension."""

    rows: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    pivots: int = 4,
) -> CompressedVectors:
    """Replace `embedding` with its `code` (one byte per subvector) and its squared `error`.

    Each component x is quantized to floor(`scale` * x). Codebooks are initialized from the
    subvectors of the `entries` rows with the smallest `vec_id`. Each iteration assigns every
    subvector to its nearest centroid, breaking ties by lowest index, and updates each non-empty
    cluster's centroid to its mean, rounded down. `pivots` affects only how much is pruned.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are
    zero-padded to a common length divisible by `parts`. Null ids sort last, equal ids are ordered
    by vector, and duplicate rows count separately. Fewer rows than `entries` produce smaller
    codebooks, and empty input produces empty ones. Other columns are preserved unless named `code`
    or `error`. Raises `UsageError` if components are so large that a distance could exceed 64 bits.
    """
    if min(parts, entries, scale, pivots) < 1 or entries > 256:
        raise UsageError(
            "parts, scale and pivots must be positive, and entries from 1 to 256"
        )
    limit_arrow_batch_bytes(vectors.sparkSession)
    valid_df = vectors.where(IS_VALID_EMBEDDING)
    shape = (parts, _subvector_width(valid_df, parts, scale))
    points_df = valid_df.select(
        F.struct("*").dropFields("embedding").alias("row"),
        F.expr(f"transform(embedding, x -> floor(double(x) * {scale:d})) AS point"),
    )
    seed_rows = (
        points_df.orderBy(F.asc_nulls_last("row.vec_id"), "point")
        .select("point")
        .take(entries)
    )
    codebooks = _split_into_subvectors(
        pa.array([row.point for row in seed_rows], pa.list_(pa.int64())), shape
    )
    pivot_candidates = (
        codebooks if seed_rows else np.zeros((parts, 1, shape[1]), np.int64)
    )
    space = _SubspaceConfig(
        shape,
        np.array(
            [choose_pivots(candidates, pivots) for candidates in pivot_candidates]
        ),
    )

    pivot_distances_udf = F.arrow_udf(space.to_pivots, "array<double>")
    staged_df = staged(points_df.withColumn("to_pivots", pivot_distances_udf("point")))
    for _ in range(rounds):
        codebooks = _update_centroids(staged_df, space, codebooks)

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode(points: pa.Array, pivot_dists: pa.Array) -> pa.Array:
        assignments = [
            nearest for _, nearest in space.assign(points, pivot_dists, codebooks)
        ]
        codes = np.stack([nearest.entry for nearest in assignments], axis=1).astype(
            np.uint8
        )
        packed_codes = to_binary_array(codes.ravel(), parts * np.arange(len(codes) + 1))
        return records(
            code=packed_codes, error=sum(nearest.distance for nearest in assignments)
        )

    row = F.col("row").withField("code", F.col("coded.code"))
    row = row.withField("error", F.col("coded.error"))
    encoded_df = staged_df.withColumn("coded", encode("point", "to_pivots"))
    return CompressedVectors(
        encoded_df.select(row.alias("row")).select("row.*"), codebooks
    )


class _SubspaceConfig(NamedTuple):
    """The number and width of the subspaces, and the pivots of each subspace."""

    shape: tuple[int, int]
    pivots: np.ndarray

    def to_pivots(self, points: pa.Array) -> pa.Array:
        distances = np.hstack(
            list(
                map(
                    pivot_distances,
                    _split_into_subvectors(points, self.shape),
                    self.pivots,
                )
            )
        )
        offsets = distances.shape[1] * np.arange(len(distances) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, distances.ravel())

    def assign(
        self, points: pa.Array, pivot_dists: pa.Array, codebooks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, NearestNeighbors]]:
        distances = (
            pivot_dists.flatten()
            .to_numpy()
            .reshape(len(points), *self.pivots.shape[:2])
        )
        for subspace, subvectors in enumerate(
            _split_into_subvectors(points, self.shape)
        ):
            yield subvectors, find_nearest_entries(
                subvectors,
                distances[:, subspace],
                codebooks[subspace],
                self.pivots[subspace],
            )


def _subvector_width(valid_df: DataFrame, parts: int, scale: int) -> int:
    max_abs_expr = "max(double(greatest(array_max(embedding), -array_min(embedding))))"
    max_length, max_abs = valid_df.selectExpr(
        "max(size(embedding))", max_abs_expr
    ).first()
    if max_abs and 2 * (max_abs * scale + 1) >= math.sqrt(2**63 / max_length):
        raise UsageError(
            f"components of size {max_abs:g} need a smaller scale than {scale}"
        )
    return math.ceil((max_length or 0) / parts)


def _split_into_subvectors(points: pa.ListArray, shape: tuple[int, int]) -> np.ndarray:
    """Zero-pad the points and return them indexed by subspace, point and dimension."""
    padded = np.zeros((len(points), math.prod(shape)), np.int64)
    value_mask = np.arange(padded.shape[1]) < points.value_lengths().to_numpy()[:, None]
    padded[value_mask] = points.flatten().to_numpy()
    return padded.reshape(len(points), *shape).transpose(1, 0, 2).copy()


def _update_centroids(
    staged_df: DataFrame, space: _SubspaceConfig, codebooks: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration, collecting only one row per dimension of each non-empty cluster."""
    sums_df = (
        staged_df.select("point", "to_pivots")
        .mapInArrow(
            partial(_partial_centroid_sums, space, codebooks),
            "cell long, total long, members long",
        )
        .groupBy("cell")
        .agg(F.sum(F.col("total").cast("decimal(28, 0)")), F.sum("members"))
    )
    updated_codebooks = codebooks.copy()
    for flat_index, total, count in sums_df.collect():
        updated_codebooks.flat[flat_index] = int(total) // count
    return updated_codebooks


def _partial_centroid_sums(
    space: _SubspaceConfig, codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals, counts = np.zeros((2, *codebooks.shape), np.int64)
    for batch in batches:
        for subspace, (subvectors, nearest) in enumerate(
            space.assign(*batch.columns, codebooks)
        ):
            counts[subspace] += np.bincount(
                nearest.entry, minlength=codebooks.shape[1]
            )[:, None]
            for dim, components in enumerate(subvectors.T):
                np.add.at(totals[subspace, :, dim], nearest.entry, components)
    nonempty = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": nonempty,
            "total": totals.flat[nonempty],
            "members": counts.flat[nonempty],
        }
    )
