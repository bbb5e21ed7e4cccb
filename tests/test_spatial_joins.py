"""Test grid-based spatial joins against brute force, with cell sizes both smaller and larger than the shapes."""

import math
import random
from itertools import combinations, product

import pytest

from gridshare.functions.shapes import SHAPE
from gridshare.operators import quadtree, spatial, tiling
from gridshare.plans import footprints
from tests import plain_geometry as plain
from tests import towns
from tests.compare import assert_same_rows
from tests.towns import EDGE_CASE_SHAPES

CELL_SIZES = [3.7, 16.0, 1000.0]
VALID_SHAPES = EDGE_CASE_SHAPES[:8]


def scatter_shapes(seed, count, choices=EDGE_CASE_SHAPES):
    rng = random.Random(seed)
    offsets = range(-24, 25, 2)
    return {
        n: plain.translate(
            rng.choice(choices), rng.choice(offsets), rng.choice(offsets)
        )
        for n in range(count)
    }


def layer(spark, shapes, key_col):
    return spark.createDataFrame(list(shapes.items()), f"{key_col} long, shape {SHAPE}")


def point_table(spark, points):
    return spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        "point long, x double, y double",
    )


@pytest.mark.parametrize("cell_size", CELL_SIZES)
def test_points_match_every_covering_polygon_once(spark, cell_size):
    shapes = scatter_shapes(1, 25)
    points = [(float(x), float(y)) for x, y in product(range(-24, 25, 2), repeat=2)]
    expected = [(len(points), None)]
    for n, point in enumerate(points):
        expected += [
            (n, key) for key, shape in shapes.items() if plain.covers(shape, point)
        ] or [(n, None)]
    points_df = point_table(spark, [*points, (None, None)])
    joined_df = spatial.point_in_polygon_join(
        points_df, layer(spark, shapes, "id"), "left", cell_size
    )
    assert_same_rows(joined_df.select("point", "id").collect(), expected)


def test_right_join_keeps_unmatched_polygons(spark):
    shapes = {1: plain.box(0, 0, 900, 900), 2: plain.box(0, 0, 1, 1), 3: None}
    joined_df = spatial.point_in_polygon_join(
        point_table(spark, [(5.0, 5.0)]), layer(spark, shapes, "id"), "right"
    )
    assert_same_rows(
        joined_df.select("point", "id").collect(), [(0, 1), (None, 2), (None, 3)]
    )


def test_greatest_tag_is_selected_with_null_ranked_highest(spark):
    rows = [
        (label, plain.box(x, 0, x + 10, 10))
        for x, label in ((-10, None), (0, "Office"), (10, "Multifamily"))
    ]
    land_use_df = spark.createDataFrame(rows, f"label string, shape {SHAPE}")
    index = spatial.TagIndex.of(
        {
            "top": (land_use_df, "label", spatial.GREATEST),
            "every": (land_use_df, "label", spatial.ALL),
        }
    )
    tagged_df = index.tag(
        point_table(spark, [(10.0, 5.0), (0.0, 5.0), (50.0, 5.0)])
    ).select("point", "top", "every")
    assert sorted(tagged_df.collect()) == [
        (0, "Office", ["Multifamily", "Office"]),
        (1, None, ["Office"]),
        (2, None, []),
    ]


@pytest.mark.parametrize("cell_size", CELL_SIZES)
def test_intersection_joins_match_brute_force(spark, cell_size):
    left = scatter_shapes(2, 40)
    right = scatter_shapes(3, 12)
    expected = [
        (a, b) for a, b in product(left, right) if plain.intersects(left[a], right[b])
    ]
    left_df = layer(spark, left, "one")
    right_df = layer(spark, right, "other")
    assert_same_rows(
        spatial.find_intersecting_pairs(left_df, right_df, cell_size).collect(),
        expected,
    )
    filtered_df = spatial.filter_intersecting(
        left_df, "one", right_df, cell_size
    ).select("one")
    assert_same_rows(filtered_df.collect(), {(a,) for a, _ in expected})

    touching_pairs = [
        (a, b) for a, b in combinations(left, 2) if plain.intersects(left[a], left[b])
    ]
    assert_same_rows(
        spatial.find_touching_pairs(left_df, "one", cell_size=cell_size).collect(),
        touching_pairs,
    )
    assert_same_rows(
        spatial.find_touching_pairs_by_bbox(left_df, "one", cell_size).collect(),
        touching_pairs,
    )


def test_splitting_dense_cell_preserves_all_pairs(spark):
    boxes = {
        40 * x + y: plain.box(x / 4, y / 8, x / 4 + 0.125, y / 8 + 0.125)
        for x in range(30)
        for y in range(40)
    }
    large_triangle = plain.polygon((-500, -500), (0, 0), (-500, 500))
    shapes_df = layer(spark, boxes | {9999: large_triangle}, "id")
    subcells_df = quadtree.split_crowded_cells(
        tiling.tile_boxes(shapes_df, 100.0), 100.0
    )
    assert (
        max(
            count
            for *_, count in subcells_df.groupBy("_cell", "_subcell").count().collect()
        )
        < 10
    )
    expected = [(n, n + 1) for n in boxes if n % 40 < 39] + [(0, 9999)]
    assert_same_rows(
        spatial.find_touching_pairs_by_bbox(shapes_df, "id", 100.0).collect(), expected
    )


def test_touching_pairs_include_crossings_and_shared_corners_but_not_shapes_in_holes(
    spark,
):
    shapes = {
        0: plain.box(0, 4, 10, 6),
        1: plain.box(4, 0, 6, 10),
        2: plain.box(10, 6, 12, 8),
        3: [[plain.box_ring(20, 0, 30, 10), plain.box_ring(22, 2, 28, 8)]],
        4: plain.box(24, 4, 26, 6),
    }
    assert sorted(
        spatial.find_touching_pairs(layer(spark, shapes, "id"), "id").collect()
    ) == [(0, 1), (0, 2)]


@pytest.mark.parametrize("cell_size", CELL_SIZES)
def test_overlap_areas_are_exact(spark, cell_size):
    left = scatter_shapes(4, 20, VALID_SHAPES)
    right = scatter_shapes(5, 15, VALID_SHAPES)
    areas = [
        (a, b, plain.area_inside([left[a], right[b]], all))
        for a, b in product(left, right)
    ]
    overlaps_df = spatial.compute_overlap_areas(
        layer(spark, left, "one"), layer(spark, right, "other"), cell_size
    )
    assert_same_rows(
        overlaps_df.filter("overlap_sqm > 1e-9").collect(),
        [row for row in areas if row[2] > 0],
    )


def test_self_joins_count_each_pair_once_across_subcells(spark, monkeypatch):
    monkeypatch.setattr(quadtree, "CROWDED_CELL", 3)
    shapes = scatter_shapes(6, 24, VALID_SHAPES)
    shapes_df = layer(spark, shapes, "id")
    areas = [
        (a, b, plain.area_inside([shapes[a], shapes[b]], all))
        for a, b in combinations(shapes, 2)
    ]
    overlaps_df = spatial.compute_self_overlap_areas(shapes_df, "id", 30.0).filter(
        "overlap_sqm > 1e-9"
    )
    assert_same_rows(overlaps_df.collect(), [row for row in areas if row[2] > 0])
    touching_pairs = [
        (a, b)
        for a, b in combinations(shapes, 2)
        if plain.intersects(shapes[a], shapes[b])
    ]
    assert_same_rows(
        spatial.find_touching_pairs(shapes_df, "id", cell_size=30.0).collect(),
        touching_pairs,
    )


def test_large_shape_is_tiled_across_tasks_without_changing_results(spark, monkeypatch):
    shape_df = layer(spark, {0: plain.star(0, 0, 60, 100, 12)}, "id")
    single_task_rows = tiling.tile(shape_df, 10.0).collect()
    monkeypatch.setattr(tiling, "CELLS_PER_TASK", 50)
    multi_task_rows = (
        tiling.tile(shape_df, 10.0)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:-1] for row in multi_task_rows) == sorted(single_task_rows)
    assert len({row.task for row in multi_task_rows}) > 1


def test_nearest_polygon_handles_hole_edges_ties_and_max_distance(spark):
    shapes = {
        1: [[plain.box_ring(0, 0, 100, 100), plain.box_ring(20, 20, 80, 80)]],
        2: plain.box(120, 0, 200, 100),
        3: plain.polygon((500, 0), (600, 0), (600, 100)),
        4: None,
    }
    points_df = point_table(
        spark,
        [(50.0, 25.0), (110.0, 50.0), (500.0, 100.0), (-300.0, 0.0), (-300.5, 0.0)],
    )
    nearest_df = spatial.with_nearest_polygon(
        points_df, layer(spark, shapes, "id"), "id", 300
    ).select("point", "id", "distance_m")
    expected = [
        (0, 1, 5.0),
        (1, 2, 10.0),
        (2, 3, 100 / math.sqrt(2)),
        (3, 1, 300.0),
        (4, None, None),
    ]
    assert_same_rows(nearest_df.collect(), expected)


def test_overlap_between_footprint_parts_counts_as_interior(spark, tmp_path):
    multipolygon = plain.box(0, 0, 20, 20) + plain.box(10, 10, 30, 30)
    tables = {
        "footprints": [(1, multipolygon, None), (2, plain.box(14, 14, 16, 16), None)],
        "block_shapes": [
            ("middle", plain.box(13, 13, 17, 17)),
            ("corner", plain.box(0, 0, 5, 5)),
        ],
    }
    town = towns.write(tmp_path, tables)
    assert footprints.touching_footprints(spark, town).collect() == [(1, 2)]
    assert footprints.straddling_footprints(spark, town).collect() == [
        (1, 2, ["corner", "middle"])
    ]


def test_overlapping_or_protruding_holes_match_only_on_their_boundaries(spark):
    shell = plain.box_ring(0, 0, 30, 30)
    holes = [plain.box_ring(5, 5, 20, 20), plain.box_ring(10, 10, 50, 25)]
    shapes = {
        0: [[shell, *holes]],
        1: plain.box(12, 12, 14, 14),
        2: plain.box(40, 12, 42, 14),
        3: plain.box(44, 24, 46, 26),
        4: plain.box(1, 1, 2, 2),
    }
    assert sorted(
        spatial.find_touching_pairs_by_bbox(
            layer(spark, shapes, "id"), "id", 128.0
        ).collect()
    ) == [(0, 3), (0, 4)]


def test_shapes_with_outlier_parts_or_vertices_are_tiled_only_in_occupied_cells(spark):
    shapes = {
        0: plain.box(0, 0, 10, 10) + plain.box(3e6, 4e6, 3e6 + 10, 4e6 + 10),
        1: plain.polygon((5, 5), (30_000, 40_000), (30_010, 40_000)),
        2: plain.box(15_000, 20_000, 15_010, 20_010),
        3: plain.box(20_000, 20_000, 20_010, 20_010),
    }
    cell_counts = dict(
        tiling.tile_boxes(layer(spark, shapes, "id"), 128.0)
        .groupBy("id")
        .count()
        .collect()
    )
    assert cell_counts[0] == 2 and cell_counts[1] < 2000
    assert sorted(
        spatial.find_touching_pairs_by_bbox(
            layer(spark, shapes, "id"), "id", 128.0
        ).collect()
    ) == [(0, 1), (1, 2)]


def test_cell_dense_in_both_layers_is_split_automatically(spark):
    corners = {40 * x + y: (1 + x / 4, 1 + y / 4) for x in range(40) for y in range(40)}
    left_df = layer(
        spark,
        {n: plain.box(x, y, x + 0.125, y + 0.125) for n, (x, y) in corners.items()},
        "stall",
    )
    right_df = left_df.withColumnRenamed("stall", "awning")
    points_df = point_table(spark, corners.values())
    tiles_df = tiling.tile(tiling.materialize_trapezoids(left_df, 256.0), 256.0)
    split_tiles_df, _ = quadtree.split_for_layers(tiles_df, tiles_df, 256)
    indexed_points_df = quadtree.Quadtree.grow(tiles_df, 256).place_points(points_df)
    assert (
        split_tiles_df.groupBy("_cell", "_subcell")
        .count()
        .filter("count > 9")
        .isEmpty()
    )
    assert indexed_points_df.groupBy("_cell").count().filter("count > 9").isEmpty()
    assert_same_rows(
        spatial.point_in_polygon_join(points_df, left_df).drop("x", "y").collect(),
        zip(corners, corners),
    )
    assert_same_rows(
        spatial.compute_overlap_areas(left_df, right_df).collect(),
        [(n, n, 1 / 64) for n in corners],
    )


def test_two_layer_joins_are_exact_across_subcells(spark, monkeypatch):
    monkeypatch.setattr(quadtree, "CROWDED_CELL", 3)
    test_points_match_every_covering_polygon_once(spark, 40.0)
    test_overlap_areas_are_exact(spark, 40.0)


def make_nested_shape_clusters():
    """Return three progressively finer grids of boxes in one cell, each nested in a gap of the previous grid."""
    levels = [(-250, 16), (-241, 1 / 4), (-241 + 9 / 64, 1 / 256)]
    corners = [
        (start + x * step, start + y * step, step / 2)
        for start, step in levels
        for x in range(14)
        for y in range(14)
    ]
    return dict(
        enumerate(plain.box(x, y, x + side, y + side) for x, y, side in corners)
    )


def test_dense_subcells_are_split_recursively(spark):
    shapes = make_nested_shape_clusters()
    left_df = tiling.materialize_trapezoids(layer(spark, shapes, "stall"), 256.0)
    tiles_df = tiling.tile(left_df, 256.0)
    tree = quadtree.Quadtree.grow(tiles_df, 256.0)
    sizes = [
        count
        for *_, count in tree.place_tiles(tiles_df)
        .groupBy("_cell", "_subcell")
        .count()
        .collect()
    ]
    assert (
        len(tree.cuts) >= 3
        and max(sizes) <= quadtree.CROWDED_CELL
        and sum(sizes) < 4 * len(shapes)
    )

    points_df = point_table(spark, [shape[0][0][2] for shape in shapes.values()])
    assert_same_rows(
        spatial.point_in_polygon_join(points_df, left_df).drop("x", "y").collect(),
        zip(shapes, shapes),
    )
    right_df = left_df.filter("stall % 7 > 0").withColumnRenamed("stall", "awning")
    expected = [(n, n, plain.area(shape)) for n, shape in shapes.items() if n % 7]
    assert_same_rows(
        spatial.find_intersecting_keys(left_df, "stall", right_df).collect(),
        [row[:1] for row in expected],
    )
    assert (
        sorted(spatial.compute_overlap_areas(left_df, right_df).collect()) == expected
    )


def test_many_dense_cells_are_split_with_auto_broadcast_disabled(
    spark, monkeypatch, with_conf
):
    monkeypatch.setattr(quadtree, "CROWDED_CELL", 1)
    with_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tiles_df = spark.range(120_000).selectExpr(
        "id div 2 AS _cell",
        "_cell AS _column",
        "0 AS _row",
        "id * 5D _west",
        "_west + 1 _east",
        "0D _south",
        "1D _north",
    )
    split_tiles_df = quadtree.Quadtree.grow(tiles_df, 10.0).place_tiles(tiles_df)
    assert (
        split_tiles_df.groupBy("_cell", "_subcell")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
