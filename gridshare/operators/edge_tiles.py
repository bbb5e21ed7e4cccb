"""Split arbitrarily large shapes into tiles with a bounded edge count, using native joins, aggregations and windows.

Each shape is exploded to one row per edge. Every iteration splits oversized tiles into vertical or horizontal strips,
whichever splits fewer edges. The intersections of edges with a split line are sorted and paired into *closing edges*,
which close the tiles on both sides. Each tile is thus a standalone shape that preserves the interior under the even-odd
rule, and the tiles of one shape can be processed by different tasks. Tiles are keyed by ``_shape`` and ``_tile``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions.sweep import Edges, Trapezoids, decompose_edges
from gridshare.operators.groups import alias_exprs, summarize
from gridshare.session import get_parallelism
from gridshare.sources.tables import Scratch, union_all

TILE_KEYS = ["_shape", "_tile"]
EDGES_PER_TILE = 1024

# Stop splitting at this tile size in metres, since no split can separate edges that pass through the same point.
MIN_TILE_SIZE = 0.25

_ENDPOINT_COLUMNS = ("x0", "y0", "x1", "y1")


def with_shape_ids(layer: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a unique ``_shape`` ID and materialize the result so that IDs are stable across retries."""
    return scratch.store(layer.withColumn("_shape", F.monotonically_increasing_id()))


def build_edge_tiles(
    shapes: DataFrame, scratch: Scratch, max_edges: int = EDGES_PER_TILE
) -> DataFrame:
    """Return tile edges (``x0``, ``y0``, ``x1``, ``y1``). ``whole`` is the unclipped edge, null for closing edges."""
    if max_edges < 16:
        raise ValueError("A tile needs room for at least 16 edges")
    edges = scratch.store(_extract_ring_edges(shapes))
    completed_tiles = []
    while True:
        splits = scratch.store(_plan_tile_splits(edges, max_edges))
        if splits.isEmpty():
            return union_all([*completed_tiles, edges])
        completed_tiles.append(edges.join(splits, TILE_KEYS, "left_anti"))
        edges = scratch.store(_split_into_strips(edges.join(splits, TILE_KEYS)))


def sweep_tiles(
    edges: DataFrame, to_columns: Callable[[Trapezoids], dict], schema: str
) -> DataFrame:
    """Decompose each tile's interior into trapezoids and convert them to output columns with ``to_columns``."""

    def sweep_tile(tile: pa.Table) -> dict:
        lines = np.column_stack([tile[name].to_numpy() for name in _ENDPOINT_COLUMNS])
        lines = np.where(
            lines[:, [1]] > lines[:, [3]], np.roll(lines, 2, axis=1), lines
        )
        lines = lines[np.lexsort(lines.T)]
        return to_columns(
            decompose_edges(
                Edges(np.zeros(len(lines), np.int64), lines[:, 1], lines[:, 3], lines)
            )
        )

    return map_tiles(edges.select(*TILE_KEYS, *_ENDPOINT_COLUMNS), sweep_tile, schema)


def map_tiles(
    df: DataFrame, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Repartition by tile, apply ``func`` to each tile and prepend the tile keys to its output columns."""

    def apply_to_tile(key: tuple, tile: pa.Table) -> pa.Table:
        result = pa.table(func(tile))
        key_columns = (pa.repeat(value, len(result)) for value in key)
        return pa.table(
            [*key_columns, *result.columns], [*TILE_KEYS, *result.column_names]
        )

    tiles = df.repartition(get_parallelism(df.sparkSession), *TILE_KEYS).groupBy(
        *TILE_KEYS
    )
    return tiles.applyInArrow(apply_to_tile, f"_shape long, _tile long, {schema}")


def find_self_intersecting_shapes(edges: DataFrame) -> DataFrame:
    """Return each ``_shape`` with two edges that cross away from their endpoints. Such edges always share a tile."""

    def straddles_sql(line: str, other: str) -> str:
        dx = f"({line}.x1 - {line}.x0)"
        dy = f"({line}.y1 - {line}.y0)"
        sides = (
            f"sign({dx} * ({other}.y{end} - {line}.y0) - {dy} * ({other}.x{end} - {line}.x0))"
            for end in "01"
        )
        return f"{' * '.join(sides)} < 0"

    original_edges = edges.filter("whole IS NOT NULL").selectExpr(*TILE_KEYS, "whole.*")
    same_tile = (f"a.{name} = b.{name}" for name in TILE_KEYS)
    crosses = F.expr(
        " AND ".join([*same_tile, straddles_sql("a", "b"), straddles_sql("b", "a")])
    )
    by_tile = original_edges.repartition(
        get_parallelism(edges.sparkSession), *TILE_KEYS
    )
    return (
        by_tile.alias("a")
        .join(by_tile.hint("merge").alias("b"), crosses, "left_semi")
        .select("_shape")
        .distinct()
    )


def _extract_ring_edges(shapes: DataFrame) -> DataFrame:
    rings = shapes.selectExpr("_shape", "explode(flatten(shape)) AS ring")
    endpoints = {
        name: f"slice(ring.{name[0]}, {name[1]} + 1, size(ring) - 1)"
        for name in _ENDPOINT_COLUMNS
    }
    edges = rings.selectExpr("_shape", *alias_exprs(endpoints)).selectExpr(
        "_shape", f"inline(arrays_zip({', '.join(_ENDPOINT_COLUMNS)}))"
    )
    return _drop_zero_length_edges(edges).selectExpr(
        "_shape",
        "0L AS _tile",
        *_ENDPOINT_COLUMNS,
        f"struct({', '.join(_ENDPOINT_COLUMNS)}) AS whole",
    )


def _drop_zero_length_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("x0 != x1 OR y0 != y1")


def _plan_tile_splits(edges: DataFrame, max_edges: int) -> DataFrame:
    """Choose the split direction (``upright`` if vertical), strip ``width`` and ``last_strip`` of each oversized tile.

    Strips target half of ``max_edges`` each, but are never much narrower than the average edge, which limits row
    growth per iteration to a small factor. Widths are powers of two, so split positions are exact in floating point.
    """
    aggregates = {"edges": "count(*)"}
    for axis in "xy":
        low = f"min(least({axis}0, {axis}1))"
        high = f"max(greatest({axis}0, {axis}1))"
        # Use integer millimetres so that the sum does not depend on row order.
        mean_edge = f"avg(ceil(1000 * abs({axis}1 - {axis}0))) / 1000"
        aggregates |= {
            f"{axis}_high": high,
            f"{axis}_extent": f"{high} - {low}",
            f"{axis}_edge": mean_edge,
        }
    high, extent, edge_length = (
        f"if(upright, x_{name}, y_{name})" for name in ("high", "extent", "edge")
    )
    target_width = f"least(greatest({extent} * {max_edges} / (2 * edges), {edge_length}), 0.75D * {extent})"
    return (
        summarize(edges, TILE_KEYS, aggregates)
        .filter(
            f"edges > {max_edges} AND greatest(x_extent, y_extent) > {MIN_TILE_SIZE}D"
        )
        .selectExpr("*", "x_edge * y_extent <= y_edge * x_extent AS fewer_upright")
        .selectExpr(
            "*",
            f"y_extent <= {MIN_TILE_SIZE}D OR x_extent > {MIN_TILE_SIZE}D AND fewer_upright AS upright",
        )
        .selectExpr("*", f"pow(2, floor(log2({target_width}))) AS width")
        .selectExpr(
            *TILE_KEYS, "upright", "width", f"ceil({high} / width) - 1 AS last_strip"
        )
    )


def _split_into_strips(edges: DataFrame) -> DataFrame:
    """Clip edges to strips and add closing edges. ``u`` runs across the split lines, ``v`` along them, and u0 <= u1."""
    endpoints = [
        f"struct(if(upright, x{end}, y{end}) AS u, if(upright, y{end}, x{end}) AS v)"
        for end in "01"
    ]
    uv_edges = edges.selectExpr(
        "*",
        f"least({', '.join(endpoints)}) AS low",
        f"greatest({', '.join(endpoints)}) AS high",
    )
    first_strip, last_strip = (
        f"least(floor({end}.u / width), last_strip)" for end in ("low", "high")
    )

    def interpolate_v(u: str) -> str:
        v = f"low.v + ({u} - low.u) * (high.v - low.v) / (high.u - low.u)"
        return f"if({u} = high.u, high.v, least(greatest({v}, least(low.v, high.v)), greatest(low.v, high.v)))"

    clip_exprs = {
        "u0": "if(enters, strip * width, low.u)",
        "v0": f"if(enters, {interpolate_v('strip * width')}, low.v)",
        "u1": "if(leaves, (strip + 1) * width, high.u)",
        "v1": f"if(leaves, {interpolate_v('(strip + 1) * width')}, high.v)",
    }
    clipped_edges = (
        uv_edges.selectExpr(
            "*", f"explode(sequence({first_strip}, {last_strip})) AS strip"
        )
        .selectExpr(
            "*", f"strip > {first_strip} AS enters", f"strip < {last_strip} AS leaves"
        )
        .selectExpr(
            *TILE_KEYS, "upright", "strip", "enters", "whole", *alias_exprs(clip_exprs)
        )
    )
    window = f"OVER (PARTITION BY {', '.join(TILE_KEYS)}, strip ORDER BY v0)"
    closing_edges = (
        clipped_edges.filter("enters")
        .selectExpr(
            "*", f"row_number() {window} AS crossing", f"lead(v0) {window} AS next_v"
        )
        .filter("crossing % 2 = 1")
        .selectExpr(
            *TILE_KEYS,
            "upright",
            "explode(array(strip - 1, strip)) AS strip",
            "u0",
            "v0",
            "u0 u1",
            "next_v v1",
        )
    )
    xy_exprs = {f"x{end}": f"if(upright, u{end}, v{end})" for end in "01"}
    xy_exprs |= {f"y{end}": f"if(upright, v{end}, u{end})" for end in "01"}
    strips = union_all([clipped_edges, closing_edges]).selectExpr(
        "_shape", "xxhash64(_tile, strip) _tile", "whole", *alias_exprs(xy_exprs)
    )
    return _drop_zero_length_edges(strips)
