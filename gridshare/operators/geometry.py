"""Geometry operations on a single polygon layer: area, interior point and dissolve."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions import trapezoids
from gridshare.functions.arrays import (
    expand,
    build_shape_array,
    split_batches_by_vertices,
)
from gridshare.functions.outline import outline
from gridshare.functions.shapes import (
    IS_NON_EMPTY,
    SHAPE,
    area,
    area_and_interior_point,
)
from gridshare.functions.sweep import (
    Trapezoids,
    decompose,
    merge_dense_figures,
    take,
    union,
    x_at,
)
from gridshare.operators.tiling import one_polygon_per_row, distribute_shapes


def with_area(layer: DataFrame, area_column: str = "area_sqm") -> DataFrame:
    """Add each shape's planar area: shells minus holes, null for a null shape and 0 for an empty one."""
    return layer.withColumn(area_column, area("shape"))


def with_interior_point(layer: DataFrame, area_column: str = "area_sqm") -> DataFrame:
    """Add each shape's area and a point (``x``, ``y``) on its surface, even if it is concave, multipart or has holes.

    Each polygon is intersected with a horizontal scanline near its middle, and the midpoint of the widest interior
    segment is used. A rectangle yields its centre, a zero-area shape its first vertex, and a null or empty shape null.
    """
    measured = layer.withColumn("_measures", area_and_interior_point("shape"))
    return measured.selectExpr(
        *layer.columns, f"_measures.area AS {area_column}", "_measures.x", "_measures.y"
    )


def dissolve(layer: DataFrame, tile_size: float) -> DataFrame:
    """Return the union of all shapes in a layer, as one ``shape`` per non-empty tile (``tile_x``, ``tile_y``)."""
    pieces = _tile_pieces(layer.select(F.lit("").alias("zone"), "shape"), tile_size)

    def merge_tile(key: tuple, table: pa.Table) -> pa.Table:
        shape = outline(union(merge_dense_figures(trapezoids.from_table(table))))
        return pa.table(
            {
                "tile_x": [key[0]],
                "tile_y": [key[1]],
                "shape": build_shape_array([shape]),
            }
        )

    tiles = pieces.groupBy("tile_x", "tile_y").applyInArrow(
        merge_tile, f"tile_x long, tile_y long, shape {SHAPE}"
    )
    return tiles.filter(IS_NON_EMPTY)


def dissolve_by_zone(layer: DataFrame, tile_size: float) -> DataFrame:
    """Union the shapes for each value of the string column ``zone`` into one ``shape`` of valid polygons.

    Shapes are merged per tile first, so the task that assembles a zone's rings receives only its boundary and one
    rectangle per interior tile, regardless of how many shapes the zone has.
    """

    def merge_tile(key: tuple, table: pa.Table) -> pa.Table:
        merged = union(merge_dense_figures(trapezoids.from_table(table)))
        return pa.table(
            {"zone": pa.repeat(key[0], len(merged.figure))}
            | trapezoids.to_columns(merged)
        )

    def assemble_rings(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "zone": pa.repeat(key[0], 1),
                "shape": build_shape_array([outline(trapezoids.from_table(table))]),
            }
        )

    return (
        _tile_pieces(layer.select("zone", "shape"), tile_size)
        .groupBy("zone", "tile_x", "tile_y")
        .applyInArrow(merge_tile, f"zone string, {trapezoids.SCHEMA}")
        .groupBy("zone")
        .applyInArrow(assemble_rings, f"zone string, shape {SHAPE}")
    )


def _tile_pieces(layer: DataFrame, tile_size: float) -> DataFrame:
    """Decompose shapes into trapezoids clipped to tiles, merging those in dense tiles before the shuffle."""

    def clip_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_vertices(batches):
            zones = batch["zone"].dictionary_encode(null_encoding="encode")
            pieces, tile_x, tile_y = _clip_to_tiles(batch, tile_size)
            group_keys = np.column_stack(
                [zones.indices.to_numpy()[pieces.figure], tile_x, tile_y]
            )
            group_keys, group_idx = np.unique(group_keys, axis=0, return_inverse=True)
            pieces = merge_dense_figures(pieces._replace(figure=group_idx))
            zone_idx, tile_x, tile_y = group_keys[pieces.figure].T
            key_columns = {
                "zone": zones.dictionary.take(zone_idx),
                "tile_x": tile_x,
                "tile_y": tile_y,
            }
            yield pa.record_batch(key_columns | trapezoids.to_columns(pieces))

    schema = f"zone string, tile_x long, tile_y long, {trapezoids.SCHEMA}"
    return distribute_shapes(layer.filter(IS_NON_EMPTY), tile_size).mapInArrow(
        clip_to_tiles, schema
    )


def _clip_to_tiles(
    batch: pa.RecordBatch, tile_size: float
) -> tuple[Trapezoids, np.ndarray, np.ndarray]:
    """Return trapezoids clipped to single tiles and their tile coordinates, for the tile rows assigned to this task."""
    pieces = decompose(batch["shape"], tile_size)
    shard, num_shards = (
        batch[name].to_numpy()[pieces.figure] for name in ("_share", "_shares")
    )
    first_row = np.floor(pieces.bottom / tile_size).astype(np.int64)
    first_row += (shard - first_row) % num_shards
    piece_idx, offset = expand(
        np.ceil((pieces.top / tile_size - first_row) / num_shards).astype(np.int64)
    )
    pieces, tile_y = (
        take(pieces, piece_idx),
        first_row[piece_idx] + offset * num_shards[piece_idx],
    )
    bottom = np.maximum(pieces.bottom, tile_y * tile_size)
    top = np.minimum(pieces.top, (tile_y + 1) * tile_size)
    mid_x = (
        sum(
            x_at(side, y) for side in (pieces.left, pieces.right) for y in (bottom, top)
        )
        / 4
    )
    return (
        pieces._replace(bottom=bottom, top=top),
        np.floor(mid_x / tile_size).astype(np.int64),
        tile_y,
    )
