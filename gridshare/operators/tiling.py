"""Tiles a polygon layer on a square grid, which gives spatial joins an equi-join key.

Each shape is decomposed into trapezoids, and each trapezoid is exploded into one row per cell it touches. Row size is
therefore independent of vertex count, and an elongated or hollow shape is indexed only in the cells it intersects.

The planner estimates the size of these rows from their source file, although they are about 100 times larger. Joins
therefore add a hint to prevent a broadcast based on that underestimate.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions import trapezoids
from gridshare.functions.arrays import split_batches_by_vertices
from gridshare.functions.shapes import BOUNDS, IS_NON_EMPTY
from gridshare.functions.sweep import Trapezoids, concatenate, decompose, take, union
from gridshare.functions.trapezoids import side_x_at
from gridshare.operators.groups import alias_exprs
from gridshare.session import get_parallelism
from gridshare.sources.tables import materialize

# A shape whose bounding box spans more cells than this is tiled by multiple tasks.
CELLS_PER_TASK = 250_000

# A polygon whose bounding box is longer than this many cells is tiled by its exact geometry, even if a box would do.
COMPACT_CELLS = 8

# Padding in metres added to a trapezoid when enumerating its cells, so that rounding errors cannot drop a cell.
_MARGIN = 1e-6

_SHARE_COLUMNS = ("_shares", "_share")


def cell_index(coordinate: str, cell_size: float | str) -> str:
    """Return SQL for the grid column or row containing a coordinate. ``cell_size`` is a number or a column name."""
    return f"floor(({coordinate}) / double({cell_size}))"


def cell_key(column: str, row: str) -> str:
    """Return SQL that packs a cell's column and row into a single integer key."""
    return f"(shiftleft({column}, 32) ^ {row})"


def z_order(column: str, row: str) -> str:
    """Return SQL for a cell's Z-order value. Parsing binary digits as base 4 spaces the bits out for interleaving."""

    def spread_bits(index: str) -> str:
        return f"bigint(conv(bin(pmod({index} + {1 << 30}, {1 << 31})), 4, 10))"

    return f"(2 * {spread_bits(column)} + {spread_bits(row)})"


def with_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add ``_cell``, the key of the cell containing each row's point (``x``, ``y``)."""
    return points.selectExpr(
        "*",
        f"{cell_key(cell_index('x', cell_size), cell_index('y', cell_size))} AS _cell",
    )


def with_cells_around(
    points: DataFrame, distance: float, cell_size: float
) -> DataFrame:
    """Explode each point into one row per ``_cell`` within ``distance`` of it in both x and y."""
    radius = f"{distance + _MARGIN!r}D"
    x_bounds, y_bounds = ((f"{axis} - {radius}", f"{axis} + {radius}") for axis in "xy")
    return with_cells_of_box(points, x_bounds, y_bounds, cell_size).hint("merge")


def with_cells_of_box(
    df: DataFrame, x_bounds: Sequence[str], y_bounds: Sequence[str], cell_size: float
) -> DataFrame:
    """Explode each row into one row per ``_cell`` intersecting a box, given as (min, max) SQL expressions per axis."""
    for (low, high), index_col in ((x_bounds, "_column"), (y_bounds, "_row")):
        cells = f"sequence({cell_index(low, cell_size)}, {cell_index(high, cell_size)})"
        df = df.selectExpr("*", f"explode({cells}) AS {index_col}")
    return df.selectExpr("*", f"{cell_key('_column', '_row')} AS _cell")


def attributes(layer: DataFrame) -> list[str]:
    """Return the names of a layer's non-geometry columns."""
    return [
        name
        for name in layer.columns
        if name not in ("shape", *_SHARE_COLUMNS, *trapezoids.COLUMNS)
    ]


def with_attributes(layer: DataFrame, *expressions: str) -> DataFrame:
    """Replace the layer's attributes with the given SQL expressions, keeping its geometry."""
    return layer.selectExpr(
        *expressions, *(name for name in layer.columns if name not in attributes(layer))
    )


def one_polygon_per_row(layer: DataFrame) -> DataFrame:
    """Explode each shape into one row per polygon."""
    return layer.withColumn("shape", F.explode("shape")).withColumn(
        "shape", F.array("shape")
    )


def materialize_trapezoids(layer: DataFrame, cell_size: float) -> DataFrame:
    """Materialize the layer as trapezoids. Spatial joins accept these in place of the layer and skip decomposition."""
    return (
        materialize(_to_trapezoids(layer, cell_size))
        if "shape" in layer.columns
        else layer
    )


def disjoint_ground(layer: DataFrame, cell_size: float) -> DataFrame:
    """Like ``materialize_trapezoids``, but lazy, and with overlapping polygons within each shape dissolved."""
    return _decompose_shapes(layer.filter(IS_NON_EMPTY), cell_size, cut_and_merge)


def cut_and_merge(shapes: pa.Array) -> Trapezoids:
    """Decompose each shape in a batch into non-overlapping trapezoids for ``disjoint_ground``."""
    shape_idx = pc.list_parent_indices(shapes).to_numpy()
    pieces = decompose(
        pa.ListArray.from_arrays(np.arange(len(shape_idx) + 1), shapes.flatten()),
        by_ring=True,
    )
    pieces = pieces._replace(figure=shape_idx[pieces.figure])
    is_multipolygon = (np.bincount(shape_idx) > 1)[pieces.figure]
    return concatenate(
        take(pieces, ~is_multipolygon), union(take(pieces, is_multipolygon))
    )


def split_into_bands(layer: DataFrame, height: float) -> DataFrame:
    """Return one row per trapezoid and horizontal band (``_row``) of the given height, with the layer's attributes.

    ``_west``, ``_east``, ``_south`` and ``_north`` bound the part of the trapezoid in that band.
    """
    rows = f"sequence({cell_index('_bottom', height)}, {cell_index('_top', height)})"
    y_bounds = {
        "_south": f"greatest(_bottom, _row * double({height}))",
        "_north": f"least(_top, (_row + 1) * double({height}))",
    }
    x_bounds = {
        "_west": f"least({side_x_at('left', '_south')}, {side_x_at('left', '_north')}) - {_MARGIN}D",
        "_east": f"greatest({side_x_at('right', '_south')}, {side_x_at('right', '_north')}) + {_MARGIN}D",
    }
    return (
        (_to_trapezoids(layer, height) if "shape" in layer.columns else layer)
        .selectExpr("*", f"explode({rows}) AS _row")
        .filter("pmod(_row, _shares) = _share")
        .selectExpr("* EXCEPT (_shares, _share)", *alias_exprs(y_bounds | x_bounds))
    )


def tile(layer: DataFrame, cell_size: float) -> DataFrame:
    """Explode the output of ``split_into_bands`` into one row per intersected ``_cell``, with its ``_column``."""
    columns = (
        f"sequence({cell_index('_west', cell_size)}, {cell_index('_east', cell_size)})"
    )
    return (
        split_into_bands(layer, cell_size)
        .selectExpr("*", f"explode({columns}) AS _column")
        .selectExpr("*", f"{cell_key('_column', '_row')} AS _cell")
    )


def tile_boxes(layer: DataFrame, cell_size: float) -> DataFrame:
    """Like ``tile``, but compact polygons are tiled by bounding box: a cheap prefilter that stays in the JVM."""
    bounds = dict(zip(("_west", "_south", "_east", "_north"), BOUNDS.values()))
    polygons = one_polygon_per_row(layer).selectExpr("*", *alias_exprs(bounds))
    is_compact = F.expr(
        f"greatest(_east - _west, _north - _south) <= double({COMPACT_CELLS * cell_size})"
    )
    boxes = polygons.filter(is_compact).selectExpr(
        *attributes(layer), *bounds, *alias_exprs(trapezoids.rectangle_columns(*bounds))
    )
    exact_tiles = tile(
        materialize_trapezoids(
            polygons.filter(~is_compact).select(*layer.columns), cell_size
        ),
        cell_size,
    )
    bbox_tiles = with_cells_of_box(
        boxes, ("_west", "_east"), ("_south", "_north"), cell_size
    )
    return bbox_tiles.unionByName(exact_tiles)


def first_common_cell(cell_size: float) -> str:
    """Return a SQL predicate that keeps only the first cell shared by tiles ``a`` and ``b`` in each grid row."""
    return f"a._column = {cell_index('greatest(a._west, b._west)', cell_size)}"


def distribute_shapes(layer: DataFrame, cell_size: float) -> DataFrame:
    """Repartition shapes evenly, replicating very large ones into n shards that each process every n-th grid row.

    ``_shares`` is the shard count n, and ``_share`` is the shard's grid row index modulo n.
    """
    num_partitions = get_parallelism(layer.sparkSession)
    bbox_area = " * ".join(
        f"({BOUNDS['max_' + axis]} - {BOUNDS['min_' + axis]})" for axis in "xy"
    )
    num_shards = f"int(least(floor({bbox_area} / {float(cell_size) ** 2 * CELLS_PER_TASK!r}D) + 1, {num_partitions}))"
    return (
        layer.selectExpr("*", f"{num_shards} AS _shares")
        .selectExpr("*", "explode(sequence(0, _shares - 1)) AS _share")
        .repartition(num_partitions)
    )


def _to_trapezoids(layer: DataFrame, cell_size: float) -> DataFrame:
    """Decompose each polygon separately, so that overlaps between polygons of one shape are not treated as holes."""
    return _decompose_shapes(
        one_polygon_per_row(layer),
        cell_size,
        lambda shapes: decompose(shapes, by_ring=True),
    )


def _decompose_shapes(
    layer: DataFrame, cell_size: float, decompose_fn: Callable[[pa.Array], Trapezoids]
) -> DataFrame:
    layer = distribute_shapes(layer, cell_size)
    passthrough_cols = [*attributes(layer), *_SHARE_COLUMNS]

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_vertices(batches):
            pieces = decompose_fn(batch["shape"])
            repeated = {
                name: batch[name].take(pieces.figure) for name in passthrough_cols
            }
            yield pa.record_batch(repeated | trapezoids.to_columns(pieces))

    return layer.mapInArrow(
        decompose_batches,
        f"{layer.select(*passthrough_cols).schema.toDDL()}, {trapezoids.SCHEMA}",
    )
