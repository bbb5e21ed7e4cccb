"""Reconstruct valid polygons from non-overlapping trapezoids."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from gridshare.functions.arrays import Polygon, dense_rank, find_run_starts
from gridshare.functions.sweep import (
    SNAP_TOLERANCE,
    Trapezoids,
    rounding_error_bound,
    x_at,
)

# A directed boundary segment with the interior on its left: (start corner, end corner, supporting line).
Segment = tuple[int, int, object]


def outline(pieces: Trapezoids) -> list[Polygon]:
    """Dissolve trapezoids into polygons by removing their shared boundaries."""
    corners, points = _index_corners(pieces)
    rings = [
        points[ids]
        for ids in _trace_rings(
            _extract_boundary_segments(pieces, corners, points), points.tolist()
        )
    ]
    rings_by_area = sorted(
        ((signed_area(ring), ring) for ring in rings), key=lambda pair: pair[0]
    )
    polygons = [[ring] for area, ring in rings_by_area if area > 0]
    for hole in (ring for area, ring in rings_by_area if area < 0):
        midpoint = (hole[0] + hole[1]) / 2
        next(
            (poly for poly in polygons[:-1] if _ring_contains_point(poly[0], midpoint)),
            polygons[-1],
        ).append(hole)
    return polygons[::-1]


def signed_area(ring: np.ndarray) -> float:
    """Return a ring's signed area: positive for shells produced by ``outline`` and negative for holes."""
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _index_corners(pieces: Trapezoids) -> tuple[np.ndarray, np.ndarray]:
    """Return corner IDs (anticlockwise from lower left) and coordinates, snapping corners within rounding error."""
    lines = np.concatenate([pieces.left, pieces.right, pieces.right, pieces.left])
    y = np.concatenate([pieces.bottom, pieces.bottom, pieces.top, pieces.top])
    x = x_at(lines, y)
    error = rounding_error_bound(lines, y)
    levels, min_y_idx = dense_rank(np.zeros(len(y)), y, SNAP_TOLERANCE)
    corner_ids, _ = dense_rank(levels, x, error)
    error_order = np.lexsort((x, error, corner_ids))
    min_error_idx = error_order[find_run_starts(corner_ids[error_order])]
    return corner_ids.reshape(4, -1), np.column_stack(
        [x[min_error_idx], y[min_y_idx[levels[min_error_idx]]]]
    )


def _extract_boundary_segments(
    pieces: Trapezoids, corners: np.ndarray, points: np.ndarray
) -> list[Segment]:
    low_left, low_right, high_right, high_left = corners
    has_area = (points[low_left, 1] < points[high_left, 1]) & (
        (low_left != low_right) | (high_left != high_right)
    )
    start = corners[:, has_area]
    end = np.roll(corners[:, has_area], -1, axis=0)
    side_start = start[1::2].ravel()
    side_end = end[1::2].ravel()
    lines = np.concatenate([pieces.right[has_area], pieces.left[has_area]])
    sloped = lines[:, 0] != lines[:, 2]
    sloped_sides = dict(
        zip(
            zip(side_start[sloped].tolist(), side_end[sloped].tolist()),
            lines[sloped].tolist(),
        )
    )
    return [
        *_cancel_opposite_segments(
            start[::2].ravel(), end[::2].ravel(), np.arange(len(points)), "level"
        ),
        *_cancel_opposite_segments(
            side_start[~sloped],
            side_end[~sloped],
            np.argsort(points[:, 0], kind="stable"),
            "upright",
        ),
        *(
            (src, dst, line)
            for (src, dst), line in sloped_sides.items()
            if (dst, src) not in sloped_sides
        ),
    ]


def _cancel_opposite_segments(
    start: np.ndarray, end: np.ndarray, order: np.ndarray, line: str
) -> Iterator[Segment]:
    """Yield the segments left after opposing collinear sides cancel. ``order`` sorts the corners along each line."""
    net_flow = np.cumsum(
        (
            np.bincount(start, minlength=len(order))
            - np.bincount(end, minlength=len(order))
        )[order]
    )
    idx = np.flatnonzero(net_flow)
    for src, dst in zip(
        order[idx + (net_flow[idx] < 0)].tolist(),
        order[idx + (net_flow[idx] > 0)].tolist(),
    ):
        yield src, dst, line


def _trace_rings(
    segments: list[Segment], points: list[list[float]]
) -> Iterator[list[int]]:
    """Trace the boundary, taking the leftmost turn at each junction and closing a ring when a corner is revisited."""
    outgoing = defaultdict(list)
    for idx, (start, _, _) in enumerate(segments):
        outgoing[start].append(idx)

    def get_angle(idx: int) -> float:
        (x0, y0), (x1, y1) = (points[corner] for corner in segments[idx][:2])
        return math.atan2(y1 - y0, x1 - x0)

    successors, collinear_corners = {}, set()
    for idx, (_, end, line) in enumerate(segments):
        candidates = outgoing[end]
        if len(candidates) > 1:
            candidates = sorted(
                candidates,
                key=lambda i: (get_angle(idx) + math.pi - get_angle(i)) % math.tau,
            )
        elif segments[candidates[0]][2] == line:
            collinear_corners.add(end)
        successors[idx] = candidates[0]

    for idx in sorted(successors, key=lambda i: segments[i][:2]):
        walk = []
        while idx in successors:
            walk.append(segments[idx][0])
            idx = successors.pop(idx)
        yield from _split_into_simple_rings(
            [corner for corner in walk if corner not in collinear_corners]
        )


def _split_into_simple_rings(walk: list[int]) -> Iterator[list[int]]:
    path: dict[int, None] = {}
    for corner in walk + walk[:1]:
        ring = [corner]
        while corner in path:
            ring.append(path.popitem()[0])
        if len(ring) > 3:
            yield ring[::-1]
        path[corner] = None


def _ring_contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    edges = np.hstack([ring[:-1], ring[1:]])
    crossing_edges = edges[(edges[:, 1] > point[1]) != (edges[:, 3] > point[1])]
    return np.count_nonzero(x_at(crossing_edges, point[1]) > point[0]) % 2 == 1
