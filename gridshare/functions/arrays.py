"""Convert batches of shapes between nested Arrow lists and flat NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A polygon is a list of closed rings, shell first, each an array of (x, y) rows.
Polygon = list[np.ndarray]

VERTICES_PER_SLICE = 20_000


class Vertices(NamedTuple):
    """All vertices of a batch in storage order, with parent indices for each nesting level."""

    x: np.ndarray
    y: np.ndarray
    ring: np.ndarray
    ring_polygon: np.ndarray
    polygon_shape: np.ndarray

    @property
    def polygon(self) -> np.ndarray:
        return self.ring_polygon[self.ring]

    @property
    def shape(self) -> np.ndarray:
        return self.polygon_shape[self.ring_polygon][self.ring]

    @property
    def edge_starts(self) -> np.ndarray:
        """Indices of the vertices that start an edge, i.e. all but the last of each ring."""
        return np.flatnonzero(self.ring[1:] == self.ring[:-1])


def flatten_shapes(shapes: pa.Array) -> Vertices:
    """Flatten a column of shapes. Null and empty shapes contribute no vertices."""
    level, parent_ids = shapes, []
    for _ in range(3):
        parent_ids.append(
            np.repeat(
                np.arange(len(level)), level.value_lengths().fill_null(0).to_numpy()
            )
        )
        level = level.flatten()
    return Vertices(
        level.field("x").to_numpy(), level.field("y").to_numpy(), *reversed(parent_ids)
    )


def build_shape_array(shapes: Sequence[Sequence[Polygon] | None]) -> pa.Array:
    """Build a column of shapes from lists of polygons."""
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate([np.empty((0, 2)), *rings])
    level = pa.StructArray.from_arrays([points[:, 0], points[:, 1]], ["x", "y"])
    for lists in (rings, polygons, shapes):
        offsets = np.cumsum(
            [0, *(0 if item is None else len(item) for item in lists)], dtype=np.int32
        )
        level = pa.ListArray.from_arrays(
            offsets, level, mask=pa.array([item is None for item in lists], pa.bool_())
        )
    return level


def split_batches_by_vertices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by the vertex count of their ``shape`` column to bound per-task memory."""
    for batch in batches:
        offsets = np.unique(
            [0, *flatten_shapes(batch["shape"]).shape[::VERTICES_PER_SLICE], len(batch)]
        )
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def split_shapes_by_vertices(shapes: pa.Array) -> Iterator[pa.Array]:
    """Apply ``split_batches_by_vertices`` to a single column of shapes."""
    return (
        batch["shape"]
        for batch in split_batches_by_vertices([pa.record_batch({"shape": shapes})])
    )


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that each sum to less than ``limit``, excluding their last element."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise([*find_run_starts(offsets // limit).tolist(), len(sizes)])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count and enumerate the copies: [2, 0, 1] returns [0, 0, 2] and [0, 1, 0]."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def dense_rank(
    group_ids: np.ndarray, values: np.ndarray, tolerance: float | np.ndarray = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank (group, value) pairs, treating adjacent values within their combined ``tolerance`` as ties.

    Returns each element's rank and the index of the first element of each rank.
    """
    order = np.lexsort((values, group_ids))
    max_gap = (
        2 * tolerance
        if np.isscalar(tolerance)
        else tolerance[order[1:]] + tolerance[order[:-1]]
    )
    is_new = np.ones(len(order), bool)
    is_new[1:] = (np.diff(group_ids[order]) != 0) | (np.diff(values[order]) > max_gap)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks, order[is_new]


def group_min(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the minimum value per group, or infinity for an empty group."""
    minima = np.full(num_groups, np.inf)
    np.minimum.at(minima, group_ids, values)
    return minima


def group_max(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the maximum value per group, or negative infinity for an empty group."""
    return -group_min(group_ids, -values, num_groups)


def find_run_starts(group_ids: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal group IDs. IDs must be non-negative."""
    return np.flatnonzero(np.diff(group_ids, prepend=-1))
