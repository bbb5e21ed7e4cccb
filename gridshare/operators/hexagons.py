"""A regular grid of flat-topped hexagons, with odd columns offset half a cell to the north."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridshare.functions import trapezoids
from gridshare.operators.groups import alias_exprs
from gridshare.operators.tiling import split_into_bands, with_attributes


def generate_covering_hexagons(
    layer: DataFrame, width: float, height: float
) -> DataFrame:
    """Return ``grid_id``, ``cell_column``, ``cell_row`` and ``shape`` for every hexagon that intersects the layer.

    Nearby candidate hexagons are generated and tested for each trapezoid of the layer. No join is needed, and the cost
    scales with the area the layer covers rather than its bounding box.
    """
    if min(width, height) <= 0:
        raise ValueError(
            f"Hexagons need a positive width and height, not {width} and {height}"
        )
    x_step = f"double({0.75 * width})"
    half_height = f"double({height / 2})"
    column_parity = "pmod(cell_column, 2)"

    def vertex_sql(quarters_east: int, halves_north: int) -> tuple[str, str]:
        # Use integer multiples of a fixed length so that adjacent hexagons share identical vertices.
        x = f"(3 * cell_column + {quarters_east}) * double({width / 4})"
        return x, f"(2 * cell_row + {column_parity} + {halves_north}) * {half_height}"

    ring = [
        vertex_sql(*offset)
        for offset in ((2, 0), (1, 1), (-1, 1), (-2, 0), (-1, -1), (1, -1))
    ]
    east, north_east, north_west, west, south_west, south_east = ring
    halves = _trapezoid_sql((south_west, west), (south_east, east)), _trapezoid_sql(
        (west, north_west), (east, north_east)
    )
    column_range = f"ceil((_west - double({width / 2})) / {x_step}), floor((_east + double({width / 2})) / {x_step})"
    cells = (
        split_into_bands(with_attributes(layer), height)
        .selectExpr("*", f"explode(sequence({column_range})) AS cell_column")
        .selectExpr(
            "*", f"explode(sequence(_row - {column_parity}, _row + 1)) AS cell_row"
        )
        .selectExpr("*", f"{halves[0]} AS _lower", f"{halves[1]} AS _upper")
        .filter(
            f"({trapezoids.intersects('', '_lower.')}) OR ({trapezoids.intersects('', '_upper.')})"
        )
        .select("cell_column", "cell_row")
        .distinct()
    )
    vertices = ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in [*ring, east])
    return cells.selectExpr(
        "concat_ws('_', cell_column, cell_row) AS grid_id",
        "*",
        f"array(array(array({vertices}))) AS shape",
    )


def _trapezoid_sql(
    left: Sequence[tuple[str, str]], right: Sequence[tuple[str, str]]
) -> str:
    """Build the SQL struct for a trapezoid from the lower and upper vertex of each side."""
    (_, bottom), (_, top) = left
    values = (
        bottom,
        top,
        *(coordinate for vertex in (*left, *right) for coordinate in vertex),
    )
    return f"struct({', '.join(alias_exprs(dict(zip(trapezoids.COLUMNS, values))))})"
