"""Match the shapes of two layers one-to-one by intersection over union (IoU).

Outlines are deduplicated across both layers, so each distinct outline is measured and paired only once.
The result equals a sequential greedy matching that takes the best pair first. It needs only a few iterations,
because all mutual best matches can be accepted in parallel.

Most shapes are unchanged between deliveries. Those that cannot have a competing match take a fast path that uses one
narrow row each. Only the remaining shapes have their trapezoids materialized and joined.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions import trapezoids
from gridshare.functions.arrays import (
    group_max,
    group_min,
    split_shapes_by_vertices,
    flatten_shapes,
)
from gridshare.functions.shapes import BOUNDS, IS_NON_EMPTY, apply_arrow_udf
from gridshare.functions.sweep import x_at
from gridshare.operators.groups import summarize
from gridshare.operators.ordering import first_per_group, running_totals
from gridshare.operators.spatial import compute_self_overlap_areas
from gridshare.operators.tiling import cut_and_merge, disjoint_ground, with_cells_of_box
from gridshare.sources.tables import Scratch, materialize, union_with_label, union_all

SIDES = ("old", "new")

# Overlaps are rounded to this many decimal places for comparison.
OVERLAP_DECIMALS = 6

# Areas up to this many square metres are treated as rounding error.
AREA_EPSILON_SQM = 1e-7

_EDGES_SQL = "transform(slice(ring, 2, size(ring)), (to, i) -> array(least(ring[i], to), greatest(ring[i], to)))"
_RING_HASHES_SQL = f"transform(shape, rings -> xxhash64(transform(rings, ring -> xxhash64(sort_array({_EDGES_SQL})))))"

# Deduplication key that ignores each ring's start vertex and winding order.
_OUTLINE_KEY_SQL = f"struct(xxhash64({_RING_HASHES_SQL}) AS edges, {BOUNDS['min_x']} AS x, {BOUNDS['min_y']} AS y)"

# Hash that is sensitive to every vertex and to how vertices are grouped into rings and polygons.
_SHAPE_HASH_SQL = "xxhash64(shape, transform(shape, rings -> struct(size(rings), transform(rings, ring -> size(ring)))))"

# Cell size in metres for bucketing centroids. The irregular value keeps round coordinates off cell boundaries.
_CENTROID_CELL_SIZE = 0.9137215

# Centroid tolerance as a fraction of the shape's extent: eight times the shift possible when overlap rounds to 1.
_CENTROID_TOLERANCE = 4 * 10.0**-OVERLAP_DECIMALS

# At or below this average width in metres, rounding error could move a shape's centroid beyond the tolerance.
_SLIVER_WIDTH_METRES = 0.01


def match_by_overlap(
    old: DataFrame, new: DataFrame, key: str, min_overlap: float, cell_size: float
) -> DataFrame:
    """Return ``old_id``, ``new_id``, ``change`` and ``overlap`` (intersection over union) for every shape.

    Pairs with at least ``min_overlap`` are matched greedily by descending overlap, then ascending old and new ``key``,
    and labelled 'same' or 'redrawn'. Unmatched shapes are 'no_area' if they have no area, else 'removed' or 'added'.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    layers = union_with_label(
        {
            side: df.selectExpr(f"{key} AS id", "shape")
            for side, df in zip(SIDES, (old, new))
        },
        "side",
    )
    with Scratch() as scratch:
        unchanged = scratch.store(_match_unambiguous_duplicates(layers))
        unchanged_ids = unchanged.selectExpr(
            "stack(2, 'old', old_id, 'new', new_id) AS (side, id)"
        )
        remaining = layers.join(unchanged_ids, ["side", "id"], "left_anti")
        shapes = scratch.store(
            remaining.selectExpr("*", f"{_OUTLINE_KEY_SQL} AS digest")
        )
        deduplicated = first_per_group(
            shapes.filter(IS_NON_EMPTY).select("digest", "shape"),
            ["digest"],
            ["digest"],
        )
        outlines = scratch.store(
            deduplicated.withColumn("outline", F.monotonically_increasing_id())
        )
        pieces = scratch.store(disjoint_ground(outlines.drop("digest"), cell_size))
        areas = summarize(
            pieces.filter("_share = 0"),
            ["outline"],
            {"area": f"sum({trapezoids.area()})"},
        )
        areas = scratch.store(areas.filter(f"area > {AREA_EPSILON_SQM}D"))
        matchable = shapes.drop("shape").join(
            outlines.join(areas, "outline").select("digest", "outline"), "digest"
        )
        members = scratch.store(
            running_totals(
                scratch.store(matchable.drop("digest")), ["side", "outline"], ["id"]
            )
        )

        matches = _match_mutual_best(
            members,
            _find_overlapping_pairs(pieces, areas, min_overlap, cell_size),
            scratch,
        )
        results = [
            matches.selectExpr(
                "old_id",
                "new_id",
                "if(level = 1, 'same', 'redrawn') AS change",
                "overlap",
            )
        ]
        results.append(unchanged.selectExpr("*", "'same' AS change", "1D AS overlap"))
        for side, change in zip(SIDES, ("removed", "added")):
            all_ids, ids_with_area = (
                _select_side_ids(df, side) for df in (shapes, members)
            )
            results.append(
                ids_with_area.join(matches, f"{side}_id", "left_anti").withColumn(
                    "change", F.lit(change)
                )
            )
            results.append(
                all_ids.join(ids_with_area, f"{side}_id", "left_anti").withColumn(
                    "change", F.lit("no_area")
                )
            )
        return materialize(union_all(results))


def _match_unambiguous_duplicates(layers: DataFrame) -> DataFrame:
    """Return ``old_id`` and ``new_id`` of shapes that occur once per side and have no other overlap that rounds to 1.

    Removing a small fraction of a shape's area moves its centroid by at most that fraction of its extent. The tolerance
    boxes around the centroids of two competing shapes therefore both contain the centroid of their intersection.
    If a shape and its duplicate are alone in the one grid cell containing their box, they are a unique best match.
    """

    def compute_batch_centroids(shapes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(_compute_centroids, split_shapes_by_vertices(shapes)))
        )

    centroid = apply_arrow_udf(
        compute_batch_centroids,
        "struct<x: double, y: double, extent: double, area: double>",
        "shape",
    )
    centroids = layers.filter(IS_NON_EMPTY).select(
        "side", "id", F.expr(f"{_SHAPE_HASH_SQL} AS drawing"), centroid.alias("centre")
    )
    xs, ys = (
        [
            f"centre.{axis} {sign} {_CENTROID_TOLERANCE!r}D * centre.extent"
            for sign in "-+"
        ]
        for axis in "xy"
    )
    in_one_cell = [
        f"floor(({low}) / {_CENTROID_CELL_SIZE}D) = floor(({high}) / {_CENTROID_CELL_SIZE}D)"
        for low, high in (xs, ys)
    ]
    is_reliable = " AND ".join(
        [f"centre.area > {_SLIVER_WIDTH_METRES}D * centre.extent", *in_one_cell]
    )
    id_exprs = {
        f"{side}_id": f"max(if(side = '{side}' AND {is_reliable}, id, NULL))"
        for side in SIDES
    }
    is_unique_pair = {"alone": "count(*) = 2 AND bit_xor(drawing) = 0"}
    cells = summarize(
        with_cells_of_box(centroids, xs, ys, _CENTROID_CELL_SIZE),
        ["_cell"],
        id_exprs | is_unique_pair,
    )
    return cells.filter("alone").select(*id_exprs).dropna()


def _compute_centroids(shapes: pa.Array) -> pa.Array:
    """Return each shape's centroid, extent (bounding box width plus height) and area."""
    vertices = flatten_shapes(shapes)
    pieces = cut_and_merge(shapes)
    min_x, min_y = (
        group_min(vertices.shape, values, len(shapes))
        for values in (vertices.x, vertices.y)
    )
    max_x, max_y = (
        group_max(vertices.shape, values, len(shapes))
        for values in (vertices.x, vertices.y)
    )
    y_bounds = np.stack([pieces.bottom, pieces.top])
    left, right = (
        x_at(side, y_bounds) - min_x[pieces.figure]
        for side in (pieces.left, pieces.right)
    )
    weights = (
        (right - left + (right - left).sum(axis=0)) * (pieces.top - pieces.bottom) / 6
    )
    area, moment_x, moment_y = (
        np.bincount(pieces.figure, (weights * values).sum(axis=0), len(shapes)).astype(
            float
        )
        for values in (1, (left + right) / 2, y_bounds - min_y[pieces.figure])
    )
    divisor = np.maximum(area, AREA_EPSILON_SQM)
    columns = [
        min_x + moment_x / divisor,
        min_y + moment_y / divisor,
        max_x - min_x + max_y - min_y,
        area,
    ]
    return pa.StructArray.from_arrays(columns, ["x", "y", "extent", "area"])


def _select_side_ids(df: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    return df.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id", *extra_exprs)


def _find_overlapping_pairs(
    pieces: DataFrame, areas: DataFrame, min_overlap: float, cell_size: float
) -> DataFrame:
    """Return outline pairs (``old``, ``new``) with a rounded IoU ``level`` >= ``min_overlap``, including self-pairs."""
    intersections = compute_self_overlap_areas(pieces, "outline", cell_size)
    for suffix in "ab":
        intersections = intersections.join(
            areas.toDF(f"outline_{suffix}", f"area_{suffix}"), f"outline_{suffix}"
        )
    non_self_pairs = intersections.selectExpr(
        "stack(2, outline_a, outline_b, outline_b, outline_a) AS (old, new)",
        "least(overlap_sqm / (area_a + area_b - overlap_sqm), 1D) AS overlap",
    )
    pairs = non_self_pairs.union(areas.selectExpr("outline", "outline", "1D"))
    return pairs.withColumn("level", F.round("overlap", OVERLAP_DECIMALS)).filter(
        F.col("level") >= min_overlap
    )


def _match_mutual_best(
    members: DataFrame, pairs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Iteratively pair the unmatched shapes of outlines that are mutual best matches, until no candidates remain.

    Shapes that share an outline are matched in batches, in ID order, up to the first ID of a competing outline
    with the same overlap.
    """
    unmatched = {
        side: _select_side_ids(
            members, side, f"outline AS {side}", f"weight_before AS {side}_rank"
        )
        for side in SIDES
    }
    matches = []
    while True:
        for side in SIDES:
            head_exprs = {
                f"{side}_head": f"min({side}_id)",
                f"{side}_taken": f"min({side}_rank)",
            }
            pairs = pairs.drop(*head_exprs).join(
                summarize(unmatched[side], [side], head_exprs), side
            )
        pairs = candidates = scratch.store(pairs)
        if matches and pairs.isEmpty():
            return union_all(matches)
        for side, other in (SIDES, SIDES[::-1]):
            window = f"OVER (PARTITION BY {side} ORDER BY level DESC, {other}_head)"
            tied_id = (
                f"if(lead(level) {window} = level, lead({other}_head) {window}, NULL)"
            )
            candidates = candidates.selectExpr(
                "*",
                f"row_number() {window} = 1 AS {side}_agrees",
                f"{tied_id} {other}_rival",
            )
        matched = (
            candidates.filter("old_agrees AND new_agrees")
            .join(unmatched["old"], "old")
            .withColumn("new_rank", F.expr("old_rank - old_taken + new_taken"))
            .join(unmatched["new"], ["new", "new_rank"])
            .filter(
                " AND ".join(
                    f"({side}_rival IS NULL OR {side}_id < {side}_rival)"
                    for side in SIDES
                )
            )
        )
        matches.append(
            scratch.store(matched.select("old_id", "new_id", "level", "overlap"))
        )
        unmatched = {
            side: scratch.store(
                unmatched[side].join(matches[-1], f"{side}_id", "left_anti")
            )
            for side in SIDES
        }
