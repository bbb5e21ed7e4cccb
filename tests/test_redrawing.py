"""Test operations that partition shapes into tiles across tasks, using exact arithmetic as the reference."""

import math
import random
from collections import Counter, defaultdict

import pytest

from gridshare.operators.edge_tiles import (
    EDGES_PER_TILE,
    TILE_KEYS,
    build_edge_tiles,
    map_tiles,
    with_shape_ids,
)
from gridshare.operators.geometry import with_area
from gridshare.operators.redrawing import make_valid, self_crossing, subdivide
from gridshare.sources.tables import Scratch
from tests import plain_geometry as plain
from tests.test_geometry import layer

EAST, NORTH = 400_000, 4_400_000


def river(num_vertices):
    bank = [
        (EAST + 3.0 * n, NORTH + 900 * math.sin(n / 700) + math.sin(n * n))
        for n in range(num_vertices // 2)
    ]
    return plain.polygon(*bank, *((x, y + 20) for x, y in reversed(bank)))


def random_lattice_shapes(count, num_vertices):
    """Generate random polygons on a coarse lattice so that edges cross, touch, overlap and lie on tile boundaries."""
    rng = random.Random(0)
    rings = (
        [
            (EAST + rng.randint(0, 16), NORTH + rng.randint(0, 16))
            for _ in range(num_vertices)
        ]
        for _ in range(count)
    )
    return [plain.polygon(*ring) for ring in rings]


def random_probe_points(count, max_offset):
    rng = random.Random(1)
    return [
        (
            EAST + rng.uniform(-max_offset, max_offset),
            NORTH + rng.uniform(-max_offset, max_offset),
        )
        for _ in range(count)
    ]


def test_long_polygon_is_distributed_across_partitions_in_bounded_closed_tiles(spark):
    with Scratch() as scratch:
        edges_df = build_edge_tiles(
            with_shape_ids(layer(spark, [river(20_000)]), scratch), scratch
        )
        edge_counts_df = map_tiles(
            edges_df.select(*TILE_KEYS),
            lambda tile: {"edges": [len(tile)]},
            "edges long",
        )
        edge_counts, partition_ids = zip(
            *edge_counts_df.selectExpr("edges", "spark_partition_id()").collect()
        )
        vertex_degrees = Counter(
            vertex
            for e in edges_df.collect()
            for vertex in ((e["_tile"], e.x0, e.y0), (e["_tile"], e.x1, e.y1))
        )
    assert (
        max(edge_counts) <= EDGES_PER_TILE
        and sum(edge_counts) < 21_000
        and len(set(partition_ids)) == 4
    )
    assert set(vertex_degrees.values()) == {2}


@pytest.mark.parametrize(
    ("shape", "most_pieces"),
    [(river(20_000), 400), (plain.star(EAST, NORTH, 999, 1000, 20_000), 2000)],
    ids=["river", "lake"],
)
def test_subdividing_large_shape_preserves_area_with_bounded_piece_count(
    spark, shape, most_pieces
):
    pieces = (
        with_area(subdivide(layer(spark, [shape])))
        .selectExpr("area_sqm", "size(flatten(shape[0]))")
        .collect()
    )
    assert sum(area for area, _ in pieces) == pytest.approx(plain.area(shape), rel=1e-9)
    assert (
        all(area > 0 and num_vertices <= 256 for area, num_vertices in pieces)
        and len(pieces) < most_pieces
    )


def test_subdivide_across_small_tiles_leaves_no_gaps_or_overlaps(spark):
    staircase = plain.polygon(*((n // 2, (n + 1) // 2) for n in range(60)), (30, 0))
    shape_with_many_holes = [
        [
            plain.box_ring(-32, -32, 32, 32),
            *(plain.box_ring(x, x, x + 4, x + 4) for x in range(-28, 28, 4)),
        ]
    ]
    shape_with_hole = [plain.star(0, 0, 25, 30, 40)[0] + plain.star(2, 0, 5, 15, 20)[0]]
    shapes = [
        plain.translate(shape, EAST, NORTH)
        for shape in (staircase, shape_with_many_holes, shape_with_hole)
    ]
    pieces_by_id = defaultdict(list)
    for row in subdivide(layer(spark, shapes), max_vertices=12, max_edges=16).collect():
        pieces_by_id[row.id].append(plain.as_lists(row.shape))
    for n, shape in enumerate(shapes):
        assert all(
            sum(map(len, piece[0])) <= 12 and plain.area(piece) > 0
            for piece in pieces_by_id[n]
        )
        assert not any(map(plain.crosses_itself, pieces_by_id[n]))
        assert sum(map(plain.area, pieces_by_id[n])) == pytest.approx(plain.area(shape))
        for probe in random_probe_points(40, 33):
            assert sum(
                plain.covers(piece, probe) for piece in pieces_by_id[n]
            ) == plain.covers(shape, probe)


@pytest.mark.parametrize("max_edges", [20, EDGES_PER_TILE])
def test_make_valid_preserves_interior_regardless_of_tile_count(spark, max_edges):
    shapes = [
        *random_lattice_shapes(6, 22),
        plain.polygon((0, 0), (1, 1), (2, 2)),
        [],
        None,
    ]
    repaired = {
        row.id: plain.as_lists(row.shape)
        for row in make_valid(layer(spark, shapes), max_edges).collect()
    }
    assert [repaired[n] for n in (6, 7, 8)] == [[], [], None]
    for n, shape in enumerate(shapes[:6]):
        assert plain.area(repaired[n]) == pytest.approx(
            plain.area_inside([shape], any), abs=1e-6
        )
        assert not any(plain.crosses_itself([polygon]) for polygon in repaired[n])
        assert all(
            plain.covers(repaired[n], probe) == plain.covers_by_parity(shape, probe)
            for probe in random_probe_points(30, 16)
        )


def test_self_crossing_distinguishes_crossings_from_touches_across_tiles(spark):
    def make_sawtooth_polygon(tip):
        vertices = [(x + dx, 6 if dx else 8) for x in range(0, 32, 2) for dx in (0, 1)]
        return plain.polygon(*vertices[:16], tip, *vertices[17:], (32, 4), (0, 0))

    shapes = [
        make_sawtooth_polygon((16, 3)),
        make_sawtooth_polygon((16, 2)),
        make_sawtooth_polygon((16, 1.999)),
        *random_lattice_shapes(12, 4),
        *random_lattice_shapes(2, 20),
        [],
        None,
    ]
    rows = self_crossing(layer(spark, shapes), max_edges=16).collect()
    assert sorted(row.id for row in rows) == [
        n for n, shape in enumerate(shapes) if plain.crosses_itself(shape)
    ]
    assert min(row.id for row in rows) == 2 and all(
        plain.as_lists(row.shape) == shapes[row.id] for row in rows
    )
