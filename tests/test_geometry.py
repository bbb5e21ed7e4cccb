"""Test geometry measurement, repair, subdivision and dissolve operations."""

import math
import random

import pytest

from gridshare.functions.shapes import SHAPE
from gridshare.operators import tiling
from gridshare.operators.geometry import dissolve, with_interior_point
from gridshare.operators.placement import enrich_buildings, build_location_index
from gridshare.operators.redrawing import subdivide
from gridshare.plans.footprints import repair_footprints
from gridshare.plans.land_use import dissolve_study_area, subdivide_land_use
from gridshare.sources.inputs import Inputs
from tests import plain_geometry as plain
from tests import towns
from tests.compare import assert_same_rows, assert_same_table, run_sql


def layer(spark, shapes):
    return spark.createDataFrame(list(enumerate(shapes)), f"id long, shape {SHAPE}")


def test_areas_and_interior_points_handle_reversed_winding_and_large_coordinates(spark):
    near_origin = [
        *towns.EDGE_CASE_SHAPES,
        plain.box(0, 0, 10.1, 10.2),
        plain.star(0, 0, 3, 9, 14),
    ]
    translated = [plain.translate(shape, 512_345, 4_987_654) for shape in near_origin]
    reversed_winding = [
        shape and [[ring[::-1] for ring in polygon] for polygon in shape]
        for shape in translated
    ]
    shapes = near_origin + translated + reversed_winding
    expected = [
        (n, None if s is None else plain.area(s), *plain.interior_point(s))
        for n, s in enumerate(shapes)
    ]
    rows = with_interior_point(layer(spark, shapes)).drop("shape").collect()
    assert_same_rows(rows, expected)
    assert all(
        plain.covers(shapes[row.id], (row.x, row.y)) for row in rows if shapes[row.id]
    )


def test_interior_point_uses_leftmost_span_when_widths_tie(spark):
    row = with_interior_point(layer(spark, [towns.EDGE_CASE_SHAPES[5]])).first()
    assert (row.x, row.y) == (-6.5, 1.5)


def test_repair_preserves_interior_area_and_skips_valid_footprints(spark, tmp_path):
    bow_tie = plain.polygon((0, 0), (4, 4), (4, 0), (0, 4))
    pentagram = plain.polygon((0, 10), (6, -8), (-10, 3), (10, 3), (-6, -8))
    overlapping_parts = plain.box(0, 0, 4, 4) + plain.box(2, 2, 6, 6)
    shapes = [bow_tie, pentagram, overlapping_parts, plain.box(0, 0, 1, 1)]
    shapes = [plain.translate(shape, 400_000, 4_400_000) for shape in shapes]
    data_dir = towns.write(
        tmp_path, {"footprints": list(enumerate([*shapes, None, []]))}
    )

    rows = sorted(repair_footprints(spark, data_dir).collect())
    assert [(row.objectid, len(row.shape)) for row in rows] == [(0, 2), (1, 5), (2, 2)]
    for row in rows:
        assert not plain.crosses_itself(plain.as_lists(row.shape))
        assert row.original_area_sqm == pytest.approx(plain.area(shapes[row.objectid]))
        assert row.repaired_area_sqm == pytest.approx(
            plain.area_inside([shapes[row.objectid]], any)
        )


@pytest.mark.parametrize("limit", [5, 24])
def test_subdivide_respects_vertex_limit_without_gaps_or_overlaps(spark, limit):
    shape_with_hole = [
        plain.star(0, 0, 40, 50, 40)[0] + plain.star(5, 0, 10, 25, 20)[0]
    ]
    shapes = [
        plain.star(0, 0, 15, 50, 60),
        shape_with_hole + plain.box(60, 0, 70, 10),
        plain.box(0, 0, 5, 5),
        None,
        [],
    ]
    pieces_by_id = {n: [] for n in range(3)}
    for row in subdivide(layer(spark, shapes), limit).collect():
        pieces_by_id[row.id].append(plain.as_lists(row.shape))

    assert pieces_by_id[2] == [shapes[2]]
    rng = random.Random(1)
    for n, pieces in pieces_by_id.items():
        assert all(
            sum(map(len, piece[0])) <= limit and plain.area(piece) > 0
            for piece in pieces
        )
        assert not any(map(plain.crosses_itself, pieces))
        assert sum(map(plain.area, pieces)) == pytest.approx(plain.area(shapes[n]))
        for probe in ((rng.uniform(-55, 70), rng.uniform(-55, 55)) for _ in range(40)):
            assert sum(plain.covers(piece, probe) for piece in pieces) == plain.covers(
                shapes[n], probe
            )


def test_subdivide_land_use_preserves_areas_and_registers_session_table(
    spark, small_region
):
    originals = dict(
        towns.read(f"{small_region}/land_use.parquet", "objectid", "shape")
    )
    rows = subdivide_land_use(spark, small_region).collect()
    assert_same_rows(
        [(r.objectid, r.area_sqm) for r in rows],
        [(n, plain.area(s)) for n, s in originals.items() if s],
    )
    assert (
        max(row.max_vertices for row in rows) <= 256
        and max(row.piece_count for row in rows) > 1
    )
    assert spark.table("landuse_subdivided").count() == sum(
        len(row.pieces) for row in rows
    )


def test_subdividing_land_use_preserves_building_labels(spark, small_region):
    read_table = Inputs(spark, small_region).table
    index = build_location_index(
        subdivide(read_table("land_use"), 8), read_table("block_shapes")
    )
    enriched_df = enrich_buildings(read_table("footprints").drop("blockgroupid"), index)
    assert_same_table(enriched_df.toArrow(), run_sql("enrich_footprints", small_region))


@pytest.mark.parametrize("tile_size", [3.0, 100.0])
def test_dissolve_returns_union_clipped_to_tiles(spark, monkeypatch, tile_size):
    monkeypatch.setattr(tiling, "CELLS_PER_TASK", 4)
    shape_with_hole = [[plain.box_ring(-5, -5, 5, 5), plain.box_ring(-4, -4, 4, 4)]]
    shapes = [
        plain.box(0, 0, 2, 2),
        plain.box(1, 1, 3, 3),
        shape_with_hole,
        plain.polygon((3, -7), (8, 0), (2, -1)),
    ]
    tiles = dissolve(layer(spark, [*shapes, *shapes, None, []]), tile_size).collect()
    tiled_area = sum(plain.area(plain.as_lists(tile.shape)) for tile in tiles)
    assert tiled_area == pytest.approx(plain.area_inside(shapes, any))
    for tile in tiles:
        for x, y in (start for start, _ in plain.edges(plain.as_lists(tile.shape))):
            assert (
                tile.tile_x <= x / tile_size <= tile.tile_x + 1
                and tile.tile_y <= y / tile_size <= tile.tile_y + 1
            )


def test_study_area_does_not_double_count_overlaps(spark, odd_town):
    shapes = [shape for (shape,) in towns.read(f"{odd_town}/land_use.parquet", "shape")]
    tiles = dissolve_study_area(spark, odd_town).collect()
    assert {(tile.tile_x, tile.tile_y) for tile in tiles} == {
        (-1, -1),
        (-1, 0),
        (0, -1),
        (0, 0),
    }
    assert sum(tile.area_sqm for tile in tiles) == pytest.approx(
        plain.area_inside(shapes, any)
    )
