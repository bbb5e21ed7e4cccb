"""Test the NumPy geometry helpers against exact arithmetic on lattice shapes that touch, overlap and cross."""

import math
import tracemalloc
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshare.functions import arrays, sweep
from gridshare.functions.outline import outline, signed_area
from gridshare.functions.sweep import (
    detect_self_crossings,
    decompose,
    merge_dense_figures,
    union,
    x_at,
)
from tests import plain_geometry as plain

EAST, NORTH = 400_000, 4_400_000

lattice_points = st.tuples(st.integers(EAST, EAST + 6), st.integers(NORTH, NORTH + 6))
rings = st.lists(lattice_points, min_size=3, max_size=7).map(
    lambda points: plain.ring(*points)
)
shapes = st.lists(st.lists(rings, min_size=1, max_size=2), min_size=1, max_size=2)
strip_widths = st.sampled_from([None, 1.0, 2.5])
PROBES = [(EAST + x / 2, NORTH + y / 2) for x in range(-1, 14) for y in range(-1, 14)]


def is_covered(trapezoids, x, y):
    left, right = (
        (x - x0) * (y1 - y0) - (y - y0) * (x1 - x0)
        for x0, y0, x1, y1 in (trapezoids.left.T, trapezoids.right.T)
    )
    return bool(
        (
            (trapezoids.bottom <= y)
            & (y <= trapezoids.top)
            & (left >= 0)
            & (right <= 0)
        ).any()
    )


def total_area(trapezoids):
    widths = sum(
        x_at(trapezoids.right, y) - x_at(trapezoids.left, y)
        for y in (trapezoids.bottom, trapezoids.top)
    )
    return float(widths @ (trapezoids.top - trapezoids.bottom)) / 2


def merge_figures(trapezoids):
    return trapezoids._replace(figure=np.zeros_like(trapezoids.figure))


def split_by_figure(trapezoids, num_figures):
    return [
        sweep.take(trapezoids, trapezoids.figure == figure)
        for figure in range(num_figures)
    ]


def trace_outline(trapezoids):
    return [
        [list(map(tuple, ring.tolist())) for ring in polygon]
        for polygon in outline(trapezoids)
    ]


@given(shapes, strip_widths)
def test_trapezoids_exactly_cover_interior_and_boundary(shape, strip_width):
    trapezoids = decompose(arrays.build_shape_array([shape]), strip_width)
    expected = [plain.covers_by_parity(shape, probe) for probe in PROBES]
    assert [is_covered(trapezoids, *probe) for probe in PROBES] == expected
    assert total_area(trapezoids) == pytest.approx(
        plain.area_inside([shape], any), abs=1e-6
    )


@given(
    st.lists(st.lists(rings, min_size=1, max_size=3), min_size=1, max_size=2),
    strip_widths,
)
def test_decompose_by_ring_covers_shell_minus_holes_plus_boundaries(
    polygons, strip_width
):
    with mock.patch.object(sweep, "STEP", 64):
        trapezoids = decompose(
            arrays.build_shape_array([[polygon] for polygon in polygons]),
            strip_width,
            by_ring=True,
        )
    for polygon, figure in zip(
        polygons, split_by_figure(trapezoids, len(polygons)), strict=True
    ):
        assert [is_covered(figure, *probe) for probe in PROBES] == [
            plain.covers([polygon], probe) for probe in PROBES
        ]


@given(st.lists(shapes, min_size=1, max_size=3))
def test_self_crossings_are_distinguished_from_touches(batch):
    has_crossing = detect_self_crossings(arrays.build_shape_array([None, *batch, []]))
    assert has_crossing.tolist() == [False, *map(plain.crosses_itself, batch), False]


@given(st.lists(rings, min_size=1, max_size=4), strip_widths)
def test_union_outline_preserves_area_and_has_simple_rings(shells, strip_width):
    batch = [[[shell]] for shell in shells]
    merged = trace_outline(
        union(merge_figures(decompose(arrays.build_shape_array(batch), strip_width)))
    )
    assert plain.area(merged) == pytest.approx(plain.area_inside(batch, any), abs=1e-6)
    for ring in (ring for polygon in merged for ring in polygon):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3


@given(shapes)
def test_repaired_shape_preserves_interior_and_has_no_self_crossings(shape):
    repaired = trace_outline(union(decompose(arrays.build_shape_array([shape]))))
    assert not plain.crosses_itself(repaired)
    for probe in PROBES[::7]:
        assert plain.on_boundary(shape, probe) or plain.covers(
            repaired, probe
        ) == plain.covers_by_parity(shape, probe)


@given(st.lists(shapes, min_size=1, max_size=3))
def test_chunked_batch_sweep_matches_per_shape_sweep(batch):
    with mock.patch.object(sweep, "STEP", 16):
        batch_results = split_by_figure(
            union(decompose(arrays.build_shape_array(batch))), len(batch)
        )
        assert detect_self_crossings(arrays.build_shape_array(batch)).tolist() == list(
            map(plain.crosses_itself, batch)
        )
    for shape, trapezoids in zip(batch, batch_results, strict=True):
        assert plain.area(trace_outline(trapezoids)) == pytest.approx(
            total_area(decompose(arrays.build_shape_array([shape]))), abs=1e-6
        )


def test_sweep_of_large_star_polygon_uses_bounded_memory():
    star = arrays.build_shape_array([plain.star(EAST, NORTH, 500, 1000, 6000)])
    tracemalloc.start()
    has_crossing = detect_self_crossings(star)
    trapezoids = decompose(star)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not has_crossing[0] and peak_bytes < 64e6
    assert total_area(trapezoids) == pytest.approx(
        6000 * 500 * 1000 * math.sin(math.tau / 6000) / 2
    )


def test_holes_are_assigned_to_enclosing_shell():
    outer_polygon = [plain.box_ring(0, 0, 10, 10), plain.box_ring(1, 1, 9, 9)]
    inner_polygon = [plain.box_ring(3, 3, 7, 7), plain.box_ring(4, 4, 5, 5)]
    polygons = outline(
        decompose(arrays.build_shape_array([[outer_polygon, inner_polygon]]))
    )
    assert [[signed_area(ring) for ring in polygon] for polygon in polygons] == [
        [100, -64],
        [16, -1],
    ]


def test_sliver_gap_between_nearly_coincident_edges_remains_a_hole():
    east_end = (388.828125, 334.4375)
    bend = (248.5, 356.21875)
    west_end = (115.71875, 376.828125)
    polygons = [
        plain.polygon((0, 0), (500, 0), east_end, west_end),
        plain.polygon(
            (0, 0),
            west_end,
            bend,
            east_end,
            (500, 0),
            (500, 376.82672),
            (500, 500),
            (0, 500),
        ),
    ]
    polygons = [plain.translate(polygon, EAST, NORTH) for polygon in polygons]
    merged = trace_outline(
        union(merge_figures(decompose(arrays.build_shape_array(polygons))))
    )
    assert plain.area(merged) == pytest.approx(
        plain.area_inside(polygons, any), abs=1e-4
    )


def test_long_horizontal_polygon_yields_about_one_trapezoid_per_vertex():
    south_edge = [(EAST + 2.0 * n, NORTH + math.sin(n * n)) for n in range(10_000)]
    road = plain.polygon(*south_edge, *((x, y + 8) for x, y in reversed(south_edge)))
    trapezoids = decompose(arrays.build_shape_array([road]))
    assert len(trapezoids.figure) < 25_000
    assert total_area(trapezoids) == pytest.approx(8 * 2 * 9_999)


def test_dense_overlaps_are_merged_in_batches():
    polygons = [
        plain.translate(plain.polygon((0, 0), (90, 10), (100, 100), (10, 90)), n % 3, 0)
        for n in range(3_000)
    ]
    merged = merge_dense_figures(
        merge_figures(decompose(arrays.build_shape_array(polygons)))
    )
    assert len(merged.figure) <= 1024
    assert total_area(union(merged)) == pytest.approx(
        plain.area_inside(polygons[:3], any)
    )


def test_shape_array_round_trip_preserves_nulls_and_order():
    column = arrays.build_shape_array(
        [None, plain.box(0, 0, 1, 1) + plain.box(2, 2, 3, 3), [], plain.box(5, 5, 6, 6)]
    )
    assert column.is_null().to_pylist() == [True, False, False, False]
    assert arrays.flatten_shapes(column).shape.tolist() == [1] * 10 + [3] * 5
    assert arrays.flatten_shapes(column.slice(2)).x.tolist() == [5, 6, 6, 5, 5]
