"""Spatial clustering of shapes and points by connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.operators.graph import with_component
from gridshare.operators.groups import alias_exprs, summarize
from gridshare.operators.spatial import (
    find_pairs_within_distance,
    find_touching_pairs,
    with_canonical_key,
    within_distance_sql,
)
from gridshare.operators.tiling import cell_index, with_cell
from gridshare.settings import CELL_SIZE
from gridshare.sources.tables import Scratch, materialize, union_all

# Projections onto the eight compass directions. A patch's extreme points (``outposts``) maximize these.
_EXTREME_POINT_PROJECTIONS = ("x", "x + y", "y", "y - x", "-x", "-x - y", "-y", "x - y")
_BOX_CENTRE = {axis: f"(box.min_{axis} + box.max_{axis}) / 2" for axis in "xy"}

# Number of subdivisions along each axis when a patch is refined.
_SPLITS_PER_AXIS = 8


def group_touching_shapes(
    layer: DataFrame,
    key: str,
    output_col: str,
    same: Sequence[str] = (),
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the attributes of non-empty shapes, with the minimum key of their connected component as ``output_col``.

    Shapes are connected only if they touch and have equal values in the ``same`` columns.
    """
    shapes = with_canonical_key(layer, key, same)
    edges = find_touching_pairs(
        shapes.filter(f"{key} = original"), key, same, cell_size
    ).toDF("a", "b")
    return with_component(shapes.drop("shape"), "original", edges, output_col).drop(
        "original"
    )


def cluster_points(points: DataFrame, distance: float) -> DataFrame:
    """Add a ``cluster`` id using single-linkage clustering, connecting points at most ``distance`` apart.

    Points are binned into squares small enough that each lies within one cluster. Connecting squares instead of points
    avoids a quadratic self-join in dense areas. If bounding boxes and extreme points cannot determine whether two
    squares are connected, both are recursively subdivided into patches, which are compared in the same way.
    """
    cell_size = 0.7 * distance
    binned = materialize(
        with_cell(points, cell_size).withColumnRenamed("_cell", "_square")
    )
    squares = _summarize_patches(binned, ["_square"]).selectExpr(
        "*", *alias_exprs(_BOX_CENTRE), "string(_square) AS patch"
    )
    candidates = find_pairs_within_distance(
        squares, 2 * distance, 8 * cell_size
    ).filter("a._square < b._square")
    evaluated = [
        materialize(
            _evaluate_patch_pairs(
                candidates, distance, "a._square AS a", "b._square AS b"
            )
        )
    ]
    patch_points = binned.selectExpr("string(_square) AS patch", "x", "y")
    with Scratch() as scratch:
        while not (
            unresolved_pairs := _filter_unresolved_pairs(evaluated[-1])
        ).isEmpty():
            cell_size /= _SPLITS_PER_AXIS
            to_split = unresolved_pairs.selectExpr(
                "explode(array(patch_a, patch_b)) AS patch"
            )
            patch_points = scratch.replace(
                _subdivide_patches(
                    patch_points.join(to_split, "patch", "left_semi"), cell_size
                )
            )
            subpatches = _summarize_patches(patch_points, ["parent", "patch"])
            candidates = unresolved_pairs.selectExpr(
                "a AS square_a", "b AS square_b", "patch_a", "patch_b"
            )
            for end in "ab":
                candidates = candidates.join(
                    subpatches.alias(end), F.expr(f"patch_{end} = {end}.parent")
                )
            evaluated.append(
                materialize(
                    _evaluate_patch_pairs(
                        candidates, distance, "square_a AS a", "square_b AS b"
                    )
                )
            )
    edges = union_all(evaluated).filter("linked").select("a", "b")
    return with_component(binned, "_square", edges, "cluster").drop("_square")


def _summarize_patches(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's bounding ``box``, its extreme points (``outposts``), and whether those are all its points."""
    bbox = ", ".join(
        f"{bound}({axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    extremes = ", ".join(
        f"struct(max_by(x, {proj}) AS x, max_by(y, {proj}) AS y)"
        for proj in _EXTREME_POINT_PROJECTIONS
    )
    aggs = {
        "box": f"struct({bbox})",
        "outposts": f"array_distinct(array({extremes}))",
        "points": "count(*)",
    }
    return summarize(points, keys, aggs).selectExpr(
        *keys, "box", "outposts", "size(outposts) = points AS complete"
    )


def _evaluate_patch_pairs(
    pairs: DataFrame, distance: float, *square_exprs: str
) -> DataFrame:
    """Return the patch pairs (``a``, ``b``) that are either ``linked`` by their extreme points or still unresolved."""
    gaps = (
        f"greatest(a.box.min_{axis} - b.box.max_{axis}, b.box.min_{axis} - a.box.max_{axis}, 0D)"
        for axis in "xy"
    )
    within_distance = within_distance_sql("p.x - q.x", "p.y - q.y", distance)
    evaluated = pairs.filter(within_distance_sql(*gaps, distance)).selectExpr(
        "a.patch AS patch_a",
        "b.patch AS patch_b",
        f"exists(a.outposts, p -> exists(b.outposts, q -> {within_distance})) AS linked",
        "a.complete AND b.complete AS complete",
        *square_exprs,
    )
    return evaluated.filter("linked OR NOT complete").drop("complete")


def _filter_unresolved_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("NOT linked").join(
        pairs.filter("linked"), ["a", "b"], "left_anti"
    )


def _subdivide_patches(points: DataFrame, cell_size: float) -> DataFrame:
    """Deduplicate points and assign each to a ``patch`` of side ``cell_size`` within its ``parent`` patch."""
    digits = (
        f"pmod({cell_index(axis, cell_size)}, {_SPLITS_PER_AXIS})" for axis in "xy"
    )
    distinct_points = points.selectExpr("patch AS parent", "x", "y").distinct()
    return distinct_points.selectExpr(
        "*", f"concat(parent, '/', {', '.join(digits)}) AS patch"
    )
