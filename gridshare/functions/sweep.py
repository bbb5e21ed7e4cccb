"""Decompose an Arrow batch of shapes into trapezoids, the fixed-width rows used by the Spark spatial joins.

A trapezoid is the region between two y values and two lines. The lines store the endpoints of their source edges
rather than rounded corners, so a point exactly on an edge of a shape is exactly on a side of a trapezoid.
"""

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from gridshare.functions.arrays import (
    Vertices,
    dense_rank,
    expand,
    group_min,
    chunk_ranges,
    flatten_shapes,
)

# Distance in metres within which coordinates are snapped together when merging outlines.
SNAP_TOLERANCE = 1e-8

# Long shapes are swept in vertical strips about this many edges wide, which keeps the runtime near linear.
EDGES_PER_STRIP = 32

# Figures with more trapezoids than this are merged in chunks.
DENSE_FIGURE_THRESHOLD = 1024

# Number of edge pairs or edge-slab intersections processed per chunk. This bounds memory usage for
# shapes such as stars, where most edges overlap most others in y.
STEP = 1 << 17


class Edges(NamedTuple):
    """Lines (x0, y0, x1, y1), lower endpoint first, clipped to ``bottom`` and ``top`` and grouped by ``figure``."""

    figure: np.ndarray
    bottom: np.ndarray
    top: np.ndarray
    line: np.ndarray


class Trapezoids(NamedTuple):
    """Regions from ``bottom`` to ``top`` between a ``left`` and a ``right`` line, grouped by ``figure``."""

    figure: np.ndarray
    bottom: np.ndarray
    top: np.ndarray
    left: np.ndarray
    right: np.ndarray


Rows = TypeVar("Rows", bound=tuple)


def take(rows: Rows, index: np.ndarray) -> Rows:
    """Select rows of ``Edges`` or ``Trapezoids``."""
    return type(rows)(*(column[index] for column in rows))


def concatenate(*parts: Rows) -> Rows:
    """Concatenate ``Edges`` or ``Trapezoids`` row-wise."""
    return type(parts[0])(*map(np.concatenate, zip(*parts)))


def x_at(line: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Interpolate each line's x coordinate at ``y``. The result is exact at both endpoints."""
    x0, y0, x1, y1 = line.T
    return np.where(y == y1, x1, x0 + (y - y0) * (x1 - x0) / (y1 - y0))


def rounding_error_bound(line: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the error bound of ``x_at`` for a rounded or snapped ``y``. It grows as the line nears horizontal."""
    x0, y0, x1, y1 = line.T
    return np.where(
        (y == y0) | (y == y1) | (x0 == x1),
        0.0,
        SNAP_TOLERANCE * (1 + np.abs((x1 - x0) / (y1 - y0))),
    )


def decompose(
    shapes: pa.Array, strip_width: float | None = None, by_ring: bool = False
) -> Trapezoids:
    """Decompose each shape into trapezoids that cover it exactly, using the even-odd rule.

    ``figure`` is the shape's index in the batch. If ``strip_width`` is set, no trapezoid with nonzero area crosses
    a multiple of it in x. ``by_ring`` expects single-polygon shapes and applies the rule to each ring separately:
    the interior is then the shell minus all holes, even where holes overlap or extend outside the shell.
    """
    vertices = flatten_shapes(shapes)
    return decompose_edges(
        _extract_edges(vertices),
        strip_width,
        _get_edge_hole_ids(vertices) if by_ring else None,
    )


def decompose_edges(
    edges: Edges, strip_width: float | None = None, hole_ids: np.ndarray | None = None
) -> Trapezoids:
    """Like ``decompose``, for edges that form closed rings per figure. Passing ``hole_ids`` enables ``by_ring``."""
    by_ring = hole_ids is not None
    hole_ids = np.zeros_like(edges.figure) if hole_ids is None else hole_ids
    parts, closing_edges, strip_shape, source_idx = _split_into_strips(
        edges, strip_width, hole_ids
    )
    sides = concatenate(parts, closing_edges)
    sweep_idx = np.flatnonzero(sides.bottom < sides.top)
    sides = take(sides, sweep_idx)
    side_hole = hole_ids[source_idx[sweep_idx]]
    is_edge = sweep_idx < len(parts.figure)
    sides.line[sides.line[:, 0] == sides.line[:, 2], 1::2] = 0, 1

    heights, slab_chunks = _split_into_slabs(sides, 0.0)
    spans = [np.empty(0, np.int64)] * 4
    for side, slab, x in slab_chunks:
        starts, ends = np.lexsort((x, side_hole[side], slab)).reshape(-1, 2).T
        if by_ring:
            starts, ends = _subtract_hole_spans(
                starts, ends, side_hole[side] > 0, is_edge[side], slab, x
            )
        spans = _merge_vertical_spans(
            *map(
                np.concatenate,
                zip(spans, (side[starts], side[ends], slab[starts], slab[starts] + 1)),
            )
        )
    left, right, bottom, top = spans
    shape_ids = strip_shape[sides.figure[left]]
    interior = Trapezoids(
        shape_ids,
        heights.y[bottom],
        heights.y[top],
        sides.line[left],
        sides.line[right],
    )
    return concatenate(interior, _find_degenerate_horizontal_edges(edges, hole_ids))


def union(pieces: Trapezoids) -> Trapezoids:
    """Merge each figure's trapezoids into non-overlapping trapezoids that cover the same region."""
    lines, line_ids = np.unique(
        np.concatenate([pieces.left, pieces.right]), axis=0, return_inverse=True
    )
    sides = Edges(*(np.tile(column, 2) for column in pieces[:3]), lines[line_ids])
    heights, slab_chunks = _split_into_slabs(sides, SNAP_TOLERANCE)
    spans = [[np.empty(0, np.int64)] * 4]
    for side, slab, x in slab_chunks:
        delta = np.where(side < len(pieces.figure), 1, -1)
        order = np.lexsort((x - delta * SNAP_TOLERANCE, slab))
        depth = np.cumsum(delta[order])
        starts = order[depth == delta[order]]
        ends = order[depth == 0]
        left = line_ids[side[starts]]
        right = line_ids[side[ends]]
        slab = slab[starts]
        at_junction = _starts_at_junction(lines[left], lines[right], slab, heights.y)
        spans.append(_merge_vertical_spans(left, right, slab, slab + 1, at_junction))
    left, right, bottom, top = map(np.concatenate, zip(*spans))
    return Trapezoids(
        heights.figure[bottom],
        heights.y[bottom],
        heights.y[top],
        lines[left],
        lines[right],
    )


def merge_dense_figures(pieces: Trapezoids) -> Trapezoids:
    """Reduce dense figures by merging chunks of doubling size, to avoid sweeping many overlaps at once."""
    chunk_size = 64
    while True:
        sizes = np.bincount(pieces.figure)
        sizes[sizes <= max(chunk_size, DENSE_FIGURE_THRESHOLD)] = 0
        is_dense = sizes[pieces.figure] > 0
        if not is_dense.any():
            return pieces
        figure_ids, offsets = expand(sizes)
        chunk_ids, first_idx = dense_rank(figure_ids, offsets // chunk_size)
        dense_idx = np.flatnonzero(is_dense)[
            np.argsort(pieces.figure[is_dense], kind="stable")
        ]
        merged = union(take(pieces, dense_idx)._replace(figure=chunk_ids))
        pieces = concatenate(
            take(pieces, ~is_dense),
            merged._replace(figure=figure_ids[first_idx][merged.figure]),
        )
        chunk_size *= 2


def detect_self_crossings(shapes: pa.Array) -> np.ndarray:
    """Return whether each shape has two edges that cross at a single point that is not an endpoint of either."""
    edges = _extract_edges(flatten_shapes(shapes))
    parts, _, strip_shape, _ = _split_into_strips(
        edges, None, np.zeros_like(edges.figure)
    )
    has_crossing = np.zeros(len(shapes), bool)
    for a_idx, b_idx in _find_candidate_edge_pairs(
        parts, *_levels(parts, 0.0)[:2], touching=True
    ):
        a, b = parts.line[a_idx].T, parts.line[b_idx].T
        has_crossing[
            strip_shape[
                parts.figure[
                    a_idx[_separates_endpoints(a, b) & _separates_endpoints(b, a)]
                ]
            ]
        ] = True
    return has_crossing


class _Heights(NamedTuple):
    figure: np.ndarray
    y: np.ndarray


def _separates_endpoints(line: np.ndarray, segment: np.ndarray) -> np.ndarray:
    x0, y0, x1, y1 = line
    start_cross, end_cross = (
        (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
        for x, y in (segment[:2], segment[2:])
    )
    return np.sign(start_cross) * np.sign(end_cross) < 0


def _make_vertical_lines(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.zeros_like(x), x, np.ones_like(x)])


def _extract_edges(vertices: Vertices) -> Edges:
    x = vertices.x
    y = vertices.y
    start = vertices.edge_starts
    is_descending = y[start] > y[start + 1]
    low = start + is_descending
    high = start + ~is_descending
    return Edges(
        vertices.shape[start],
        y[low],
        y[high],
        np.column_stack([x[low], y[low], x[high], y[high]]),
    )


def _get_edge_hole_ids(vertices: Vertices) -> np.ndarray:
    """Return each edge's 1-based hole index within its polygon, or 0 for shell edges."""
    _, ring_idx = expand(np.bincount(vertices.ring_polygon))
    return ring_idx[vertices.ring[vertices.edge_starts]]


def _subtract_hole_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    is_hole: np.ndarray,
    is_edge: np.ndarray,
    slab: np.ndarray,
    x: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Subtract hole spans from shell spans. An edge with no interior on either side is kept as a zero-width span."""
    delta = np.where(is_hole, -1, 1)
    delta[ends] *= -1
    has_hole = np.isin(slab, slab[is_hole])
    affected_idx = np.flatnonzero(has_hole)
    unaffected = ~has_hole[starts]
    # Sort exits before entries on ties, so that a strip boundary inside a hole is not counted as interior.
    order = affected_idx[
        np.lexsort((delta[affected_idx], x[affected_idx], slab[affected_idx]))
    ]
    is_entry = np.cumsum(delta[order]) == 1
    idx = np.flatnonzero(is_entry | ~np.roll(is_entry, 1) & is_edge[order])
    return np.append(starts[unaffected], order[idx]), np.append(
        ends[unaffected], order[idx + is_entry[idx]]
    )


def _find_degenerate_horizontal_edges(edges: Edges, hole_ids: np.ndarray) -> Trapezoids:
    """Return horizontal edges that may have no adjacent interior, as zero-height trapezoids.

    This can only happen when the figure has a hole or two horizontal edges share a y value.
    """
    horizontal = take(edges, edges.bottom == edges.top)
    level, _ = dense_rank(horizontal.figure, horizontal.bottom)
    horizontal = take(
        horizontal,
        (np.bincount(level)[level] > 1)
        | np.isin(horizontal.figure, edges.figure[hole_ids > 0]),
    )
    min_x, max_x = np.sort(horizontal.line[:, ::2]).T
    return Trapezoids(
        horizontal.figure,
        horizontal.bottom,
        horizontal.top,
        _make_vertical_lines(min_x),
        _make_vertical_lines(max_x),
    )


def _split_into_strips(
    edges: Edges, strip_width: float | None, hole_ids: np.ndarray
) -> tuple[Edges, Edges, np.ndarray, np.ndarray]:
    """Split shapes into vertical strips, one figure per strip. Each hole gets its own vertical closing edges.

    Returns the clipped edges, the closing edges, each strip's shape, and the source of each clipped and closing edge.
    """
    shape_ids, (x0, y0, x1, y1) = edges.figure, edges.line.T
    if strip_width is None:
        edge_counts = np.bincount(shape_ids)
        mean_dx = (
            np.bincount(shape_ids, np.abs(x1 - x0))[shape_ids] / edge_counts[shape_ids]
        )
        origin = group_min(shape_ids, np.minimum(x0, x1), len(edge_counts))[shape_ids]
        width = np.floor(EDGES_PER_STRIP * mean_dx) + 1
    else:
        origin, width = np.zeros(len(shape_ids)), np.full(len(shape_ids), strip_width)
    first_strip, last_strip = (
        np.floor((x - origin) / width).astype(np.int64) for x in (x0, x1)
    )

    edge_idx, offsets = expand(np.abs(last_strip - first_strip) + 1)
    strip = (
        first_strip[edge_idx] + offsets * np.sign(last_strip - first_strip)[edge_idx]
    )
    figure_ids, first_idx = dense_rank(shape_ids[edge_idx], strip)

    split_idx = np.flatnonzero(offsets)
    source_idx = edge_idx[split_idx]
    right_figure = np.maximum(figure_ids[split_idx], figure_ids[split_idx - 1])
    split_x = origin[source_idx] + strip[first_idx[right_figure]] * width[source_idx]
    split_y = np.clip(
        x_at(edges.line[source_idx][:, [1, 0, 3, 2]], split_x),
        y0[source_idx],
        y1[source_idx],
    )
    bottom, top = y0[edge_idx], y1[edge_idx]
    bottom[split_idx] = top[split_idx - 1] = split_y

    order = np.lexsort((split_y, hole_ids[source_idx], right_figure))
    low, high = order[::2], order[1::2]
    left_closing_edges = Edges(
        right_figure[low],
        split_y[low],
        split_y[high],
        _make_vertical_lines(split_x[low]),
    )
    closing_edges = concatenate(
        left_closing_edges,
        left_closing_edges._replace(figure=left_closing_edges.figure - 1),
    )
    sources = np.concatenate([edge_idx, source_idx[low], source_idx[low]])
    return (
        Edges(figure_ids, bottom, top, edges.line[edge_idx]),
        closing_edges,
        shape_ids[edge_idx[first_idx]],
        sources,
    )


def _levels(
    edges: Edges, slack: float, *extra_heights: _Heights
) -> tuple[np.ndarray, np.ndarray, _Heights]:
    """Dense-rank y values by figure with tolerance ``slack``. Return bottom ranks, top ranks and distinct heights."""
    heights = concatenate(
        _Heights(edges.figure, edges.bottom),
        _Heights(edges.figure, edges.top),
        *extra_heights,
    )
    levels, first_idx = dense_rank(*heights, slack)
    num_edges = len(edges.figure)
    return (
        levels[:num_edges],
        levels[num_edges : 2 * num_edges],
        take(heights, first_idx),
    )


def _find_candidate_edge_pairs(
    edges: Edges, low: np.ndarray, high: np.ndarray, touching: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs for edges whose x and y ranges both overlap."""
    order = np.argsort(low, kind="stable")
    overlap_end = np.searchsorted(
        low[order], high[order], "right" if touching else "left"
    )
    pair_counts = np.maximum(overlap_end - np.arange(len(order)) - 1, 0)
    min_x, max_x = np.sort(edges.line[order, ::2]).T
    for chunk_start, chunk_end in chunk_ranges(pair_counts, STEP):
        local_idx, offsets = expand(pair_counts[chunk_start:chunk_end])
        a_idx = chunk_start + local_idx
        b_idx = chunk_start + local_idx + offsets + 1
        overlapping = np.flatnonzero(
            (min_x[a_idx] <= max_x[b_idx]) & (min_x[b_idx] <= max_x[a_idx])
        )
        yield order[a_idx[overlapping]], order[b_idx[overlapping]]


def _find_crossing_heights(
    edges: Edges, low: np.ndarray, high: np.ndarray
) -> Iterator[_Heights]:
    for pair in _find_candidate_edge_pairs(edges, low, high, touching=False):
        a, b = (take(edges, idx) for idx in pair)
        bottom, top = np.maximum(a.bottom, b.bottom), np.minimum(a.top, b.top)
        dx0, dx1 = (x_at(a.line, y) - x_at(b.line, y) for y in (bottom, top))
        if (crosses := dx0 * dx1 < 0).any():
            yield _Heights(
                a.figure[crosses],
                bottom[crosses]
                + (top - bottom)[crosses] * dx0[crosses] / (dx0 - dx1)[crosses],
            )


def _split_into_slabs(
    edges: Edges, slack: float
) -> tuple[_Heights, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Split figures into horizontal slabs at every edge endpoint and crossing.

    Returns the heights and an iterator over chunks of slabs, with (edge, slab, mean x) for each edge-slab intersection.
    """
    low, high, heights = _levels(edges, slack)
    if crossings := list(_find_crossing_heights(edges, low, high)):
        low, high, heights = _levels(edges, slack, *crossings)

    def intersect_slabs(
        chunk_start: int, chunk_end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first_slab = np.maximum(low, chunk_start)
        edge_idx, offsets = expand(
            np.maximum(np.minimum(high, chunk_end) - first_slab, 0)
        )
        slab = first_slab[edge_idx] + offsets
        line = edges.line.take(edge_idx, axis=0)
        return (
            edge_idx,
            slab,
            (x_at(line, heights.y[slab]) + x_at(line, heights.y[slab + 1])) / 2,
        )

    edge_counts = np.cumsum(
        np.bincount(low, minlength=len(heights.y))
        - np.bincount(high, minlength=len(heights.y))
    )
    return heights, (
        intersect_slabs(*slab_range) for slab_range in chunk_ranges(edge_counts, STEP)
    )


def _starts_at_junction(
    left: np.ndarray, right: np.ndarray, slab: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return whether more than two sides meet at a lower corner of each span, which requires an outline vertex."""
    lines = np.concatenate([left, right, left, right])
    levels = np.concatenate([slab, slab, slab + 1, slab + 1])
    corner_ids, _ = dense_rank(
        levels, x_at(lines, y[levels]), rounding_error_bound(lines, y[levels])
    )
    return (np.bincount(corner_ids)[corner_ids] > 2).reshape(4, -1)[:2].any(axis=0)


def _merge_vertical_spans(
    left: np.ndarray,
    right: np.ndarray,
    bottom: np.ndarray,
    top: np.ndarray,
    force_break: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Merge vertically adjacent spans that share both sides. Return the sides and the bottom and top levels."""
    order = np.lexsort((bottom, left))
    left = left[order]
    right = right[order]
    bottom = bottom[order]
    top = top[order]
    breaks = np.ones(len(order) + 1, bool)
    breaks[1:-1] = (
        (np.diff(left) != 0) | (np.diff(right) != 0) | (bottom[1:] != top[:-1])
    )
    if force_break is not None:
        breaks[:-1] |= force_break[order]
    is_start, is_end = breaks[:-1], breaks[1:]
    return left[is_start], right[is_start], bottom[is_start], top[is_end]
