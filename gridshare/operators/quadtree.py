"""Split dense grid cells into quadtrees so that spatial join comparisons scale linearly with row count.

Each pass counts the tiles in the subcells from the previous pass and splits the dense ones, descending enough levels
at once to make the new subcells one to two times as wide as their average tile. The tile count therefore grows by a
factor of at most four, and identical geometries, which no split could separate, are left unsplit. There is no limit on
the number of dense cells or passes. The splits are materialized, so Spark knows their size and broadcasts them only
when they are small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridshare.operators.groups import alias_exprs, summarize
from gridshare.operators.tiling import cell_index, with_cell
from gridshare.sources.tables import materialize, union_with_label

# Tile count above which a cell or subcell is split.
CROWDED_CELL = 100

# Bit width of the quantized coordinates within a cell, which is also the maximum quadtree depth.
DEPTH = 24

# SQL predicates: tiles a and b are in the same subcell, and that subcell is the first one they share.
SAME_SUBCELL = "a._subcell = b._subcell"
FIRST_COMMON_SUBCELL = (
    "least(a._x_step, b._x_step) = 0 AND least(a._y_step, b._y_step) = 0"
)

# SQL expression for a single numeric key identifying a tile's subcell. An unsplit cell keeps its own key.
SQUARE_KEY = "if(_subcell = 1, _cell, xxhash64(_cell, _subcell))"

_WHOLE_CELL = {"_depth": "0", "_x": "0L", "_y": "0L"}
_OLD_SQUARE = ("_levels", "_x_old", "_y_old")
_SUBCELL = "shiftleft(shiftleft(1L, _depth) | _x, _depth) | _y"
_BOUND_COLUMNS = {
    "_x_low": "_west",
    "_x_high": "_east",
    "_y_low": "_south",
    "_y_high": "_north",
}


@dataclass(frozen=True)
class Quadtree:
    """Quadtree stored as the subcells (``_cell``, ``_subcell``) split in each pass and their new depth (``_finer``)."""

    cuts: Sequence[DataFrame]
    cell_size: float

    @classmethod
    def grow(
        cls, tiles: DataFrame, cell_size: float, pieces: str = "count(*)"
    ) -> "Quadtree":
        """Build a quadtree by splitting subcells where the SQL aggregate ``pieces`` exceeds ``CROWDED_CELL``.

        ``tiles`` is scanned once per pass.
        """
        df = _init_root_cells(tiles, cell_size)
        splits = []
        while not (
            split_df := materialize(_find_crowded_subcells(df, pieces))
        ).isEmpty():
            splits.append(split_df)
            df = _explode_subcells(_with_split_depth(df, split_df, "inner"))
        return cls(splits, cell_size)

    def place_tiles(self, tiles: DataFrame) -> DataFrame:
        """Explode each tile into one row per ``_subcell`` that its bounding box intersects.

        ``_x_step`` and ``_y_step`` hold the offset from the tile's first subcell.
        """
        df = _init_root_cells(tiles, self.cell_size)
        for split_df in self.cuts:
            df = _explode_subcells(_with_split_depth(df, split_df, "left"))
        offset_exprs = {
            f"_{axis}_step": (
                f"_{axis} - {_index(f'_{axis}_low')}" if self.cuts else "0L"
            )
            for axis in "xy"
        }
        return df.selectExpr(
            *tiles.columns, f"{_SUBCELL} AS _subcell", *alias_exprs(offset_exprs)
        ).hint("merge")

    def place_points(self, points: DataFrame) -> DataFrame:
        """Add a ``_cell`` column with the ``SQUARE_KEY`` of the single subcell containing each point."""
        coord_exprs = {
            f"_{axis}_low": _quantize_coordinate_sql(
                axis, cell_index(axis, self.cell_size), self.cell_size
            )
            for axis in "xy"
        }
        df = with_cell(points, self.cell_size).selectExpr(
            "*", *alias_exprs(coord_exprs | _WHOLE_CELL)
        )
        for split_df in self.cuts:
            index_exprs = (f"{_index(f'_{axis}_low')} AS _{axis}" for axis in "xy")
            df = (
                _with_split_depth(df, split_df, "left")
                .selectExpr("*", *index_exprs)
                .drop(*_OLD_SQUARE)
            )
        return df.selectExpr("*", f"{_SUBCELL} AS _subcell").selectExpr(
            *points.columns, f"{SQUARE_KEY} AS _cell"
        )


def split_crowded_cells(tiles: DataFrame, cell_size: float) -> DataFrame:
    """Build a quadtree from one layer's tiles and assign them to its subcells for a self-join."""
    tiles = materialize(tiles)
    return Quadtree.grow(tiles, cell_size).place_tiles(tiles)


def split_for_layers(
    left: DataFrame, right: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Assign the tiles of two layers to a shared quadtree, split only where both layers are dense."""
    spatial_columns = ("_cell", "_column", "_row", *_BOUND_COLUMNS.values())
    combined_df = union_with_label(
        {
            "left": left.select(*spatial_columns),
            "right": right.select(*spatial_columns),
        },
        "layer",
    )
    tree = Quadtree.grow(
        combined_df,
        cell_size,
        "least(count_if(layer = 'left'), count_if(layer = 'right'))",
    )
    return tree.place_tiles(left), tree.place_tiles(right)


def _quantize_coordinate_sql(coordinate: str, index: str, cell_size: float) -> str:
    return f"least(greatest(floor(({coordinate} / double({cell_size}) - {index}) * {1 << DEPTH}), 0), {2**DEPTH - 1})"


def _index(place: str) -> str:
    return f"shiftright({place}, {DEPTH} - _depth)"


def _init_root_cells(tiles: DataFrame, cell_size: float) -> DataFrame:
    bbox_exprs = {
        name: _quantize_coordinate_sql(
            bound, "_column" if "x" in name else "_row", cell_size
        )
        for name, bound in _BOUND_COLUMNS.items()
    }
    return tiles.selectExpr("*", *alias_exprs(bbox_exprs | _WHOLE_CELL))


def _with_split_depth(df: DataFrame, split_df: DataFrame, how: str) -> DataFrame:
    """Join one pass's splits to get each row's new ``_depth``, depth increase (``_levels``) and parent subcell."""
    joined_df = df.selectExpr("*", f"{_SUBCELL} AS _subcell").join(
        split_df, ["_cell", "_subcell"], how
    )
    return joined_df.selectExpr(
        "* EXCEPT (_subcell, _finer, _depth, _x, _y)",
        "coalesce(_finer - _depth, 0) AS _levels",
        "coalesce(_finer, _depth) AS _depth",
        "_x AS _x_old",
        "_y AS _y_old",
    )


def _explode_subcells(df: DataFrame) -> DataFrame:
    """Explode each row into the children of its parent subcell that intersect its bounding box."""
    for axis in "xy":
        first_index = (
            f"greatest({_index(f'_{axis}_low')}, shiftleft(_{axis}_old, _levels))"
        )
        last_index = (
            f"least({_index(f'_{axis}_high')}, shiftleft(_{axis}_old + 1, _levels) - 1)"
        )
        df = df.selectExpr(
            "*", f"explode(sequence({first_index}, {last_index})) AS _{axis}"
        )
    return df.drop(*_OLD_SQUARE)


def _find_crowded_subcells(df: DataFrame, pieces: str) -> DataFrame:
    def clipped_length_sql(axis: str) -> str:
        start, end = (
            f"shiftleft(_{axis} + {offset}, {DEPTH} - _depth)" for offset in (0, 1)
        )
        return (
            f"double(least(_{axis}_high + 1, {end}) - greatest(_{axis}_low, {start}))"
        )

    width, height = map(clipped_length_sql, "xy")
    target_size = (
        f"greatest(2 * sqrt(avg({width} * {height})), avg({width} + {height}))"
    )
    agg_exprs = {
        "_pieces": pieces,
        "_finer": f"int({DEPTH} - floor(log2({target_size})))",
    }
    subcell_stats_df = summarize(
        df, ["_cell", "_depth", f"{_SUBCELL} AS _subcell"], agg_exprs
    )
    return subcell_stats_df.filter(
        f"_pieces > {CROWDED_CELL} AND _finer > _depth"
    ).select("_cell", "_subcell", "_finer")
