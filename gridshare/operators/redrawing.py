"""Rebuilds shapes from their edges to subdivide them or to repair self-intersections.

Spark splits each shape into tiles with a bounded edge count (see ``build_edge_tiles``) and groups their trapezoids into
pieces. Python sweeps or traces only one group at a time, so a shape of any size can be spread across all tasks.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions import trapezoids
from gridshare.functions.arrays import build_shape_array
from gridshare.functions.outline import outline
from gridshare.functions.shapes import SHAPE, VERTEX_COUNT, is_self_crossing
from gridshare.functions.sweep import Trapezoids, union
from gridshare.operators.edge_tiles import (
    EDGES_PER_TILE,
    TILE_KEYS,
    find_self_intersecting_shapes,
    build_edge_tiles,
    map_tiles,
    sweep_tiles,
    with_shape_ids,
)
from gridshare.operators.groups import alias_exprs, summarize
from gridshare.operators.tiling import one_polygon_per_row
from gridshare.sources.tables import Scratch, materialize, union_all

MAX_VERTICES = 256


def subdivide(
    layer: DataFrame, max_vertices: int = MAX_VERTICES, max_edges: int = EDGES_PER_TILE
) -> DataFrame:
    """Split shapes into polygons of at most ``max_vertices`` covering the same area, one per row, keeping attributes.

    Polygons within the limit pass through unchanged, with no shuffle or Python UDF. Null and empty shapes are dropped.
    """
    if max_vertices < 5:
        raise ValueError("A piece needs room for at least 5 vertices")
    polygons = one_polygon_per_row(layer)
    is_oversized = F.expr(f"{VERTEX_COUNT} > {max_vertices}")
    with Scratch() as scratch:
        oversized = with_shape_ids(polygons.filter(is_oversized), scratch)
        trapezoid_df = sweep_tiles(
            build_edge_tiles(oversized, scratch, max_edges),
            trapezoids.to_columns,
            trapezoids.SCHEMA,
        )
        pieces = _trace_within_vertex_limit(
            trapezoid_df.filter("_bottom < _top"), max_vertices, scratch
        )
        subdivided = materialize(
            oversized.drop("shape").join(pieces, "_shape").select(*layer.columns)
        )
    return polygons.filter(~is_oversized).unionByName(subdivided)


def self_crossing(layer: DataFrame, max_edges: int = EDGES_PER_TILE) -> DataFrame:
    """Return rows whose shape has crossing edges. Shapes that fit one tile are tested in the scan, with no shuffle."""
    fits_tile = F.expr(f"{VERTEX_COUNT} <= {max_edges}")
    candidates = layer.filter(
        ~fits_tile | is_self_crossing(F.when(fits_tile, F.col("shape")))
    )
    with Scratch() as scratch:
        candidates = with_shape_ids(candidates, scratch)
        invalid_ids = find_self_intersecting_shapes(
            build_edge_tiles(candidates.filter(~fits_tile), scratch, max_edges)
        )
        invalid_shapes = candidates.filter(fits_tile).unionByName(
            candidates.join(invalid_ids, "_shape", "left_semi")
        )
        return materialize(invalid_shapes.select(*layer.columns))


def make_valid(layer: DataFrame, max_edges: int = EDGES_PER_TILE) -> DataFrame:
    """Repair self-intersections while preserving each shape's interior; a bow tie becomes two touching polygons.

    A shape with more than ``max_edges`` edges is returned as polygons that meet along its tile boundaries. Null
    shapes stay null, and shapes with no interior become empty.
    """
    with Scratch() as scratch:
        shapes = with_shape_ids(layer, scratch)
        edges = build_edge_tiles(shapes, scratch, max_edges)
        tiles = sweep_tiles(
            edges, lambda pieces: _trace_outline(union(pieces)), f"shape {SHAPE}"
        )
        repaired = summarize(
            tiles, ["_shape"], {"_redrawn": "flatten(sort_array(collect_list(shape)))"}
        )
        shape_expr = F.expr("if(shape, coalesce(_redrawn, array()), NULL)")
        joined = shapes.withColumn("shape", F.isnotnull("shape")).join(
            repaired, "_shape", "left"
        )
        return materialize(
            joined.withColumn("shape", shape_expr).select(*layer.columns)
        )


def _trace_outline(pieces: Trapezoids) -> dict[str, pa.Array]:
    return {"shape": build_shape_array([outline(pieces)])}


def _trace_within_vertex_limit(
    trapezoid_df: DataFrame, max_vertices: int, scratch: Scratch
) -> DataFrame:
    """Trace trapezoid groups, halving any that yield a polygon over the limit. A single trapezoid always fits."""
    is_oversized = F.expr(
        f"exists(shape, polygon -> size(flatten(polygon)) > {max_vertices})"
    )
    # A trapezoid adds about one vertex to an outline, so most groups of this size are traced only once.
    num_parts = f"ceil(_count / {max_vertices * 3 // 4})"
    results = []
    while True:
        trapezoid_df = scratch.store(_split_groups(trapezoid_df, num_parts))
        traced = scratch.store(
            map_tiles(
                trapezoid_df,
                lambda table: _trace_outline(trapezoids.from_table(table)),
                f"shape {SHAPE}",
            )
        )
        results.append(traced.filter(~is_oversized))
        if traced.filter(is_oversized).isEmpty():
            return one_polygon_per_row(union_all(results).drop("_tile"))
        trapezoid_df = trapezoid_df.join(
            traced.filter(is_oversized), TILE_KEYS, "left_semi"
        )
        num_parts = "2"


def _split_groups(trapezoid_df: DataFrame, num_parts: str) -> DataFrame:
    """Split each tile's ``_count`` trapezoids into ``num_parts`` equal groups along the axis with less overlap."""
    sides = {f"_{side}": trapezoids.side_midpoint_x(side) for side in ("left", "right")}
    tile_window = f"PARTITION BY {', '.join(TILE_KEYS)}"

    def overlap_ratio_sql(low: str, high: str) -> str:
        extent = f"max({high}) OVER ({tile_window}) - min({low}) OVER ({tile_window})"
        return f"try_divide(sum(ceil(1000 * ({high} - {low}))) OVER ({tile_window}), {extent})"

    sort_key = f"if({overlap_ratio_sql('_left', '_right')} < {overlap_ratio_sql('_bottom', '_top')}, _left, _bottom)"
    rank = f"row_number() OVER ({tile_window} ORDER BY _place, {', '.join(trapezoids.COLUMNS)}) - 1"
    return (
        trapezoid_df.selectExpr("*", *alias_exprs(sides))
        .selectExpr(
            "*", f"count(*) OVER ({tile_window}) AS _count", f"{sort_key} AS _place"
        )
        .selectExpr(
            "_shape",
            f"xxhash64(_tile, ({rank}) * {num_parts} div _count) AS _tile",
            *trapezoids.COLUMNS,
        )
    )
