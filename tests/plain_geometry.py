"""Slow but exact reference geometry operations on shapes represented as nested lists of (x, y) points."""

import math
import struct
from fractions import Fraction
from itertools import combinations, pairwise


def ring(*points):
    vertices = [(float(x), float(y)) for x, y in points]
    return vertices + vertices[:1]


def box_ring(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def box(x0, y0, x1, y1):
    return [[box_ring(x0, y0, x1, y1)]]


def polygon(*points):
    return [[ring(*points)]]


def star(x, y, inner_radius, outer_radius, num_vertices):
    radii = [
        outer_radius if index % 2 else inner_radius for index in range(num_vertices)
    ]
    angles = [math.tau * index / num_vertices for index in range(num_vertices)]
    return polygon(
        *((x + r * math.cos(a), y + r * math.sin(a)) for r, a in zip(radii, angles))
    )


def translate(shape, dx, dy):
    return shape and [
        [[(x + dx, y + dy) for x, y in coords] for coords in part] for part in shape
    ]


def as_lists(shape):
    """Convert a shape returned by Spark or Arrow to nested lists of (x, y) tuples."""
    return shape and [
        [[(point["x"], point["y"]) for point in coords] for coords in part]
        for part in shape
    ]


def wkb(shape, byte_order="<", srid=None, multi=True):
    def pack_header(geometry_type, count, srid=None):
        srid_bytes = b"" if srid is None else struct.pack(byte_order + "i", srid)
        prefix = struct.pack(
            byte_order + "BI",
            byte_order == "<",
            geometry_type | (0x20000000 if srid_bytes else 0),
        )
        return prefix + srid_bytes + struct.pack(byte_order + "I", count)

    def pack_rings(part):
        return b"".join(
            struct.pack(
                f"{byte_order}I{2 * len(coords)}d", len(coords), *sum(coords, ())
            )
            for coords in part
        )

    if not multi:
        return pack_header(3, len(shape[0]), srid) + pack_rings(shape[0])
    return pack_header(6, len(shape), srid) + b"".join(
        pack_header(3, len(part)) + pack_rings(part) for part in shape
    )


def _exact(point):
    return tuple(
        int(value) if value == int(value) else Fraction(value) for value in point
    )


def edges(shape):
    return [
        edge
        for part in shape or ()
        for coords in part
        for edge in pairwise(map(_exact, coords))
    ]


def _orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _on_edge(point, a, b):
    return (
        all(min(a[i], b[i]) <= point[i] <= max(a[i], b[i]) for i in (0, 1))
        and _orientation(a, b, point) == 0
    )


def _edges_cross(edge_a, edge_b):
    return all(
        _orientation(*a, b[0]) * _orientation(*a, b[1]) < 0
        for a, b in ((edge_a, edge_b), (edge_b, edge_a))
    )


def on_boundary(shape, point):
    return any(_on_edge(_exact(point), a, b) for a, b in edges(shape))


def covers(shape, point):
    """Return whether the point is on the boundary, or inside any polygon's shell and outside its holes."""
    ring_coverage = (
        [covers_by_parity([[coords]], point) for coords in part] for part in shape or ()
    )
    return any(
        in_shell and not any(in_holes) for in_shell, *in_holes in ring_coverage
    ) or on_boundary(shape, point)


def covers_by_parity(shape, point):
    """Return whether the point is on the boundary, or inside by the even-odd rule over all polygons' edges combined."""
    point = _exact(point)
    active_edges = [
        (a, b) for a, b in edges(shape) if (a[1] > point[1]) != (b[1] > point[1])
    ]
    return sum(
        _orientation(a, b, point) * (b[1] - a[1]) > 0 for a, b in active_edges
    ) % 2 == 1 or on_boundary(shape, point)


def intersects(shape_a, shape_b):
    return (
        any(_edges_cross(a, b) for a in edges(shape_a) for b in edges(shape_b))
        or any(covers(shape_b, start) for start, _ in edges(shape_a))
        or any(covers(shape_a, start) for start, _ in edges(shape_b))
    )


def crosses_itself(shape):
    return any(_edges_cross(a, b) for a, b in combinations(edges(shape), 2))


def area(shape):
    doubled_areas = [
        [
            abs(sum(_orientation((0, 0), a, b) for a, b in edges([[coords]])))
            for coords in part
        ]
        for part in shape
    ]
    return float(sum(shell - sum(holes) for shell, *holes in doubled_areas)) / 2


def _scanline_intervals(shape, y):
    active_edges = [(a, b) for a, b in edges(shape) if (a[1] > y) != (b[1] > y)]
    xs = sorted(
        a[0] + (y - a[1]) * Fraction(b[0] - a[0]) / (b[1] - a[1])
        for a, b in active_edges
    )
    return list(zip(xs[::2], xs[1::2]))


def interior_point(shape):
    if not shape:
        return None, None
    if area(shape) == 0:
        return shape[0][0][0]
    spans = []
    for part in shape:
        ys = {Fraction(y) for coords in part for _, y in coords}
        mid_y = (min(ys) + max(ys)) / 2
        if len(ys) > 1:
            y = (
                max(yi for yi in ys if yi <= mid_y) + min(yi for yi in ys if yi > mid_y)
            ) / 2
            spans += [
                (right - left, (left + right) / 2, y)
                for left, right in _scanline_intervals([part], y)
            ]
    _, x, y = max(spans, key=lambda span: span[0])
    return float(x), float(y)


def area_inside(shapes, combine):
    """Return the area of the shapes' union (``any``) or intersection (``all``) using slab decomposition."""
    all_edges = [edge for shape in shapes for edge in edges(shape)]
    slab_ys = {a[1] for a, _ in all_edges}
    for (a, b), other in combinations(all_edges, 2):
        if _edges_cross((a, b), other):
            slab_ys.add(
                a[1]
                + (b[1] - a[1])
                * Fraction(_orientation(*other, a))
                / (_orientation(*other, a) - _orientation(*other, b))
            )
    total_area = 0
    for low, high in pairwise(sorted(slab_ys)):
        spans_by_shape = [
            _scanline_intervals(shape, Fraction(low + high) / 2) for shape in shapes
        ]
        for left, right in pairwise(
            sorted({x for spans in spans_by_shape for span in spans for x in span})
        ):
            if combine(
                any(start <= left and right <= end for start, end in spans)
                for spans in spans_by_shape
            ):
                total_area += (right - left) * (high - low)
    return float(total_area)


def components(nodes, edge_list):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edge_list:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in component_by_node.items()}
