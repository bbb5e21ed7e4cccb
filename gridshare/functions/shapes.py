"""The shape data type and per-shape geometric measurements.

A shape is a list of polygons, a polygon is a list of closed rings (shell first, then holes, in either winding order)
and a ring is a list of vertices in planar metres. A shape covers the union of its polygons, including their boundaries.

Area and interior point are computed on Arrow batches because Spark interprets lambda expressions over arrays one
element at a time, which is about four times slower.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridshare.functions.arrays import (
    Vertices,
    group_max,
    group_min,
    find_run_starts,
    split_shapes_by_vertices,
    flatten_shapes,
)
from gridshare.functions.sweep import detect_self_crossings

SHAPE = "array<array<array<struct<x:double,y:double>>>>"

# SQL expressions over a column named shape.
IS_NON_EMPTY = "size(shape) > 0"
VERTICES = "flatten(flatten(shape))"
VERTEX_COUNT = f"array_size({VERTICES})"
BOUNDS = {
    f"{bound}_{axis}": f"array_{bound}({VERTICES}.{axis})"
    for bound in ("min", "max")
    for axis in "xy"
}
BBOX_CENTRE = {
    axis: f"({BOUNDS['min_' + axis]} + {BOUNDS['max_' + axis]}) / 2" for axis in "xy"
}
BOUNDARY_LENGTH = """aggregate(
    flatten(transform(flatten(shape), ring -> transform(
        slice(ring, 2, size(ring)), (vertex, i) -> hypot(vertex.x - ring[i].x, vertex.y - ring[i].y)))),
    0D, (total, edge) -> total + edge)"""

# Span widths within this tolerance, in metres, are treated as ties.
WIDTH_TIE_TOLERANCE = 1e-10


def area(shape: Column | str) -> Column:
    """Return the area of shells minus holes in square metres: null for a null shape and 0 for an empty one."""

    def measure_area(shapes: pa.Array) -> pa.Array:
        return _propagate_nulls(
            _compute_areas(flatten_shapes(shapes), len(shapes)), shapes
        )

    return apply_arrow_udf(measure_area, "double", shape)


def area_and_interior_point(shape: Column | str) -> Column:
    """Return a struct of ``area`` and a point (``x``, ``y``) on the shape. Null and empty shapes get a null point."""

    def measure_area_and_point(shapes: pa.Array) -> pa.Array:
        vertices = flatten_shapes(shapes)
        areas = _compute_areas(vertices, len(shapes))
        x, y = (
            pa.array(coords, from_pandas=True)
            for coords in _find_interior_points(vertices, areas)
        )
        return pa.StructArray.from_arrays(
            [_propagate_nulls(areas, shapes), x, y], ["area", "x", "y"]
        )

    return apply_arrow_udf(
        measure_area_and_point, "area double, x double, y double", shape
    )


def is_self_crossing(shape: Column | str) -> Column:
    """Return whether any two of the shape's edges cross at a point that is not an endpoint of either."""

    def find_crossings(shapes: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    detect_self_crossings(chunk)
                    for chunk in split_shapes_by_vertices(shapes)
                ]
            )
        )

    return apply_arrow_udf(find_crossings, "boolean", shape)


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply an Arrow UDF, marked nondeterministic so that Catalyst doesn't duplicate it during predicate pushdown."""
    return F.arrow_udf(func, return_type).asNondeterministic()(column)


def _propagate_nulls(values: np.ndarray, shapes: pa.Array) -> pa.Array:
    return pa.array(
        values, pa.float64(), mask=shapes.is_null().to_numpy(zero_copy_only=False)
    )


def _compute_areas(vertices: Vertices, num_shapes: int) -> np.ndarray:
    # Make x relative to each ring's first vertex to avoid floating-point cancellation with large map coordinates.
    x = vertices.x - vertices.x[find_run_starts(vertices.ring)][vertices.ring]
    start = vertices.edge_starts
    shoelace_terms = (x[start] + x[start + 1]) * (
        vertices.y[start + 1] - vertices.y[start]
    )
    ring_areas = (
        -np.abs(
            np.bincount(
                vertices.ring[start], shoelace_terms, len(vertices.ring_polygon)
            )
        )
        / 2
    )
    ring_areas[find_run_starts(vertices.ring_polygon)] *= -1
    return np.bincount(
        vertices.polygon_shape[vertices.ring_polygon], ring_areas, num_shapes
    )


def _find_interior_points(vertices: Vertices, areas: np.ndarray) -> np.ndarray:
    """Return the midpoint of each shape's widest scan-line span (first on ties), or its first vertex if area is 0."""
    points = np.full((2, len(areas)), np.nan)
    shape_ids = vertices.shape
    first_idx = find_run_starts(shape_ids)
    points[:, shape_ids[first_idx]] = vertices.x[first_idx], vertices.y[first_idx]

    span_shape, left, right, scan_y = _compute_scan_line_spans(
        vertices._replace(x=vertices.x - points[0, shape_ids])
    )
    width = right - left
    widest = np.flatnonzero(
        (
            width
            >= group_max(span_shape, width, len(areas))[span_shape]
            - WIDTH_TIE_TOLERANCE
        )
        & (areas[span_shape] != 0)
    )
    selected = widest[find_run_starts(span_shape[widest])]
    points[0, span_shape[selected]] += (left[selected] + right[selected]) / 2
    points[1, span_shape[selected]] = scan_y[selected]
    return points


def _compute_scan_line_spans(vertices: Vertices) -> tuple[np.ndarray, ...]:
    """Scan each polygon between the two vertex y values around its centre. Return (shape, left, right, y) per span."""
    x = vertices.x
    y = vertices.y
    polygon = vertices.polygon
    count = len(vertices.polygon_shape)
    above = (
        y > ((group_min(polygon, y, count) + group_max(polygon, y, count)) / 2)[polygon]
    )
    scan_y = (
        group_max(polygon[~above], y[~above], count)
        + group_min(polygon[above], y[above], count)
    ) / 2

    start = vertices.edge_starts
    start = start[above[start] != above[start + 1]]
    low = start + above[start]
    high = start + ~above[start]
    edge_polygon = polygon[start]
    crossing_x = x[low] + (scan_y[edge_polygon] - y[low]) * (x[high] - x[low]) / (
        y[high] - y[low]
    )
    crossing_x = crossing_x[np.lexsort((crossing_x, edge_polygon))]
    return (
        vertices.polygon_shape[edge_polygon[::2]],
        crossing_x[::2],
        crossing_x[1::2],
        scan_y[edge_polygon[::2]],
    )
