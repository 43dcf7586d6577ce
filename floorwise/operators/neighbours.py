"""Exact k-nearest-neighbour search over low-dimensional points, without a cross join.

A k-d tree fitted to a sample partitions each group's points into cells of roughly equal count. Each
point first searches its own cell, which gives an upper bound on its search radius, and then only the
other cells within that radius. The sample affects how work is distributed, never the result.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.operators.lookup import Lookup
from floorwise.operators.picks import top_n_per_group
from floorwise.session import materialize_as_parquet

SAMPLES_PER_CELL = 32
MAX_SAMPLE = 2_000_000
DISTANCE_BATCH_SIZE = 1 << 19

ROUTED_SCHEMA = "group string, id string, point array<double>, cell long"
NEIGHBOUR_SCHEMA = (
    "group string, point array<double>, neighbour string, distance double"
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Split(NamedTuple):
    """An internal k-d tree node; leaf cells are None. Points at or above `border` go to `upper`."""

    axis: int
    border: float
    lower: "_Split | None"
    upper: "_Split | None"


def find_nearest_neighbours(
    points: DataFrame, limit: int, cell_size: int = 1024
) -> DataFrame:
    """Find each row's `limit` nearest neighbours in its group: `neighbour`, `distance`, `rank_no`.

    `points` has the string columns `group` and `id`, which form a unique key, and `point`, an array
    of doubles. It is read twice. There should be few groups. Distance ties are broken arbitrarily.
    """
    # Duplicate points are queried only once, and at most k of their rows are kept as candidates.
    k = limit + 1
    representatives = materialize_as_parquet(
        top_n_per_group(points, ["group", "point"], "id", k)
    )
    query_points = representatives.where("rank_no = 1")
    route = partial(_route_to_cells, _fit_trees(query_points, cell_size))
    own_cell_columns = {"reach": F.lit(0.0), "home": F.lit(0)}
    candidates = representatives.withColumns(own_cell_columns).mapInArrow(
        route, ROUTED_SCHEMA
    )

    def search_cells(df: DataFrame) -> DataFrame:
        queries_by_cell = df.mapInArrow(route, ROUTED_SCHEMA).groupBy("group", "cell")
        cells = queries_by_cell.cogroup(candidates.groupBy("group", "cell"))
        return cells.applyInArrow(
            partial(_search_cell, k), f"{NEIGHBOUR_SCHEMA}, cell long"
        )

    local_matches = materialize_as_parquet(
        search_cells(query_points.withColumns(own_cell_columns))
    )
    radius_queries = local_matches.groupBy(
        "group", "point", F.col("cell").alias("home")
    ).agg(
        F.expr(f"if(count(*) = {k:d}, max(distance), double('Infinity')) AS reach"),
        F.min("neighbour").alias("id"),
    )
    order_by = "distance, neighbour"
    nearest = top_n_per_group(
        local_matches.union(search_cells(radius_queries)),
        ["group", "point"],
        order_by,
        k,
    )
    point_lookup = Lookup.measured(nearest.drop("rank_no", "cell"), ("group", "point"))
    neighbours = (
        point_lookup.attach(points, spread_by="id")
        .where("neighbour != id")
        .drop("point")
    )
    return top_n_per_group(neighbours, ["group", "id"], order_by, limit)


def _fit_trees(points: DataFrame, cell_size: int) -> dict[str, _Split | None]:
    fraction = min(
        1.0, SAMPLES_PER_CELL / cell_size, MAX_SAMPLE / max(points.count(), 1)
    )
    sample = points.where(
        F.pmod(F.xxhash64("point"), F.lit(2**32)) < fraction * 2**32
    ).toArrow()
    leaf_size = math.ceil(cell_size * fraction)
    return {
        group: _build_kd_tree(
            _to_matrix(sample.filter(pc.field("group") == group)["point"]), leaf_size
        )
        for group in sample["group"].unique().to_pylist()
    }


def _build_kd_tree(sample: np.ndarray, leaf_size: int) -> _Split | None:
    """Split the sample at the median of its widest axis until cells have at most `leaf_size` points."""
    if len(sample) <= leaf_size:
        return None
    axis = int(np.ptp(sample, axis=0).argmax())
    values = np.sort(sample[:, axis])
    threshold = values[
        min(max(len(values) // 2, np.sum(values == values[0])), len(values) - 1)
    ]
    is_upper = sample[:, axis] >= threshold
    if is_upper.all() or not is_upper.any():
        return None
    return _Split(
        axis,
        float(threshold),
        _build_kd_tree(sample[~is_upper], leaf_size),
        _build_kd_tree(sample[is_upper], leaf_size),
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(points)).reshape(len(points), -1)


def _route_to_cells(
    trees: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row for its own cell and every cell closer than `reach`, skipping the `home` cell."""
    for batch in batches:
        for group in batch["group"].unique():
            rows = batch.filter(pc.equal(batch["group"], group))
            points = _to_matrix(rows["point"])
            home_cells = rows["home"].to_numpy()
            for cell, indices in _find_cells_in_radius(
                trees.get(group.as_py()), points, rows["reach"].to_numpy()
            ):
                routed = rows.select(["group", "id", "point"]).take(
                    indices[home_cells[indices] != cell]
                )
                yield routed.append_column("cell", pa.array(np.full(len(routed), cell)))


def _find_cells_in_radius(
    tree: _Split | None, points: np.ndarray, radius: np.ndarray
) -> Iterator[tuple]:
    """Yield each cell's positive id and the indices of points inside it or closer than `radius`."""
    stack = [
        (
            tree,
            1,
            np.arange(len(points)),
            np.zeros_like(points),
            np.ones(len(points), bool),
        )
    ]
    while stack:
        node, path, indices, offsets, in_node = stack.pop()
        if node is None:
            yield path % (2**61 - 1) + 1, indices
            continue
        split_offset = points[indices, node.axis] - node.border
        for side, child in enumerate((node.lower, node.upper)):
            on_other_side = (split_offset >= 0) != side
            child_offsets = offsets.copy()
            child_offsets[on_other_side, node.axis] = split_offset[on_other_side]
            in_range = (in_node & ~on_other_side) | (
                np.linalg.norm(child_offsets, axis=1) < radius[indices]
            )
            if in_range.any():
                in_child = (in_node & ~on_other_side)[in_range]
                stack.append(
                    (
                        child,
                        2 * path + side,
                        indices[in_range],
                        child_offsets[in_range],
                        in_child,
                    )
                )


def _search_cell(wanted: int, visitors: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the `wanted` nearest of a cell's `candidates` for each query point in `visitors`."""
    k = min(wanted, len(candidates))
    nearest = np.zeros((len(visitors), k), int)
    distance = np.zeros((len(visitors), k))
    if nearest.size:
        query_points = _to_matrix(visitors["point"])
        candidate_points = _to_matrix(candidates["point"])
        batch_size = max(1, DISTANCE_BATCH_SIZE // len(candidate_points))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_points), batch_size)
        ):
            distance_matrix = np.linalg.norm(
                query_points[batch, None] - candidate_points, axis=2
            )
            nearest[batch] = np.argpartition(distance_matrix, k - 1, axis=1)[:, :k]
            distance[batch] = np.take_along_axis(
                distance_matrix, nearest[batch], axis=1
            )
    return (
        visitors.drop_columns("id")
        .take(np.repeat(np.arange(len(visitors)), k))
        .append_column("neighbour", candidates["id"].take(nearest.ravel()))
        .append_column("distance", pa.array(distance.ravel()))
    )
