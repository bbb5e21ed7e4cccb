"""The column schema for trapezoids, and SQL expressions for their spatial predicates.

The predicates are plain arithmetic on ten doubles, so joins evaluate them inside whole-stage code generation.
``prefix``, ``a`` and ``b`` are column qualifiers such as ``"a."``.
"""

import numpy as np
import pyarrow as pa

from gridshare.functions.sweep import Trapezoids

_LINE = ("x0", "y0", "x1", "y1")
COLUMNS = (
    "_bottom",
    "_top",
    *(f"_{side}_{coord}" for side in ("left", "right") for coord in _LINE),
)
SCHEMA = ", ".join(f"{name} double NOT NULL" for name in COLUMNS)


def to_columns(pieces: Trapezoids) -> dict[str, np.ndarray]:
    """Return the trapezoids' coordinate arrays, keyed by column name."""
    return dict(
        zip(COLUMNS, (pieces.bottom, pieces.top, *pieces.left.T, *pieces.right.T))
    )


def from_table(table: pa.Table) -> Trapezoids:
    """Read a table's trapezoids as one figure, sorted so that the result is independent of input row order."""
    values = np.column_stack([table[name].to_numpy() for name in COLUMNS])
    values = values[np.lexsort(values.T[::-1])]
    return Trapezoids(
        np.zeros(len(values), np.int64),
        values[:, 0],
        values[:, 1],
        values[:, 2:6],
        values[:, 6:],
    )


def rectangle_columns(min_x: str, min_y: str, max_x: str, max_y: str) -> dict[str, str]:
    """Return SQL for the trapezoid columns of an axis-aligned rectangle."""
    return dict(
        zip(COLUMNS, (min_y, max_y, min_x, "0D", min_x, "1D", max_x, "0D", max_x, "1D"))
    )


def side_x_at(side: str, y: str, prefix: str = "") -> str:
    """Return SQL for the x coordinate of the ``left`` or ``right`` side at ``y``."""
    x0, y0, x1, y1 = (f"{prefix}_{side}_{coord}" for coord in _LINE)
    return f"if({y} = {y1}, {x1}, {x0} + ({y} - {y0}) * ({x1} - {x0}) / ({y1} - {y0}))"


def side_midpoint_x(side: str) -> str:
    """Return SQL for the x coordinate of the midpoint of the ``left`` or ``right`` side."""
    return f"({side_x_at(side, '_bottom')} + {side_x_at(side, '_top')}) / 2"


def area() -> str:
    """Return SQL for the trapezoid's area."""
    return (
        f"({side_midpoint_x('right')} - {side_midpoint_x('left')}) * (_top - _bottom)"
    )


def covers(x: str, y: str) -> str:
    """Return a SQL predicate for a point in or on the trapezoid. It avoids division to stay exact on the boundary."""

    def cross_product(side: str) -> str:
        x0, y0, x1, y1 = (f"_{side}_{coord}" for coord in _LINE)
        return f"({x} - {x0}) * ({y1} - {y0}) - ({y} - {y0}) * ({x1} - {x0})"

    return f"{y} >= _bottom AND {y} <= _top AND {cross_product('left')} >= 0 AND {cross_product('right')} <= 0"


def intersects(a: str, b: str) -> str:
    """Return a SQL predicate for whether two trapezoids intersect.

    They do if their y ranges overlap and neither lies entirely to the left of the other within that overlap.
    """
    y_bounds = f"greatest({a}_bottom, {b}_bottom)", f"least({a}_top, {b}_top)"

    def not_left_of(first: str, second: str) -> str:
        return " OR ".join(
            f"{side_x_at('right', y, first)} >= {side_x_at('left', y, second)}"
            for y in y_bounds
        )

    return f"{a}_bottom <= {b}_top AND {b}_bottom <= {a}_top AND ({not_left_of(a, b)}) AND ({not_left_of(b, a)})"


def mean_positive_part(start: str, end: str) -> str:
    """Return SQL for the mean of max(0, v) as v varies linearly from ``start`` to ``end``."""
    return (
        f"CASE WHEN {start} <= 0 AND {end} <= 0 THEN 0D WHEN {start} >= 0 AND {end} >= 0 THEN ({start} + {end}) / 2 "
        f"ELSE pow(greatest({start}, {end}), 2) / (2 * abs({start} - {end})) END"
    )


def squared_distance_to_segment(x0: str, y0: str, x1: str, y1: str) -> str:
    """Return SQL for the squared distance from the origin to a segment, which may have zero length."""
    dx, dy = f"({x1} - {x0})", f"({y1} - {y0})"
    return (
        f"CASE WHEN {x0} * {dx} + {y0} * {dy} >= 0 THEN {x0} * {x0} + {y0} * {y0} "
        f"WHEN {x1} * {dx} + {y1} * {dy} <= 0 THEN {x1} * {x1} + {y1} * {y1} "
        f"ELSE pow({x0} * {dy} - {y0} * {dx}, 2) / ({dx} * {dx} + {dy} * {dy}) END"
    )
