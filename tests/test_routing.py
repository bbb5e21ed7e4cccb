"""Test hex grids, routing points, walking times and site selection against brute-force and hand-computed results."""

import heapq
import math
from collections import defaultdict
from itertools import pairwise, product

import pytest
from gridshare.operators import routing
from gridshare.operators.coverage import greedy_cover
from gridshare.plans.routing import (
    build_hex_grid,
    export_router_points,
    route_walking_matrix,
)
from gridshare.plans.siting import choose_service_sites
from gridshare.sources.inputs import Inputs
from gridshare.sources.schemas import MATRIX
from gridshare.sources.tables import load_table
from tests import plain_geometry as plain
from tests import towns
from tests.compare import assert_same_rows


def hexagon(column, row):
    base_hexagon = plain.polygon(
        (120, 0), (60, 104), (-60, 104), (-120, 0), (-60, -104), (60, -104)
    )
    return plain.translate(base_hexagon, 180 * column, 208 * row + 104 * (column % 2))


def middle(shape):
    xs, ys = zip(*(vertex for polygon in shape for ring in polygon for vertex in ring))
    return (min(xs) + max(xs)) / 2, (min(ys) + max(ys)) / 2


LAND_USE_CASES = {
    "one_cell_exactly": [hexagon(-1, 0), hexagon(-1, 0)],
    "corners_on_edges": [
        plain.polygon((90, 52), (0, 0), (0, -104)),
        plain.box(350, 520, 370, 600),
    ],
    "lake": [
        [[plain.box_ring(-700, -700, 700, 700), plain.box_ring(-500, -520, 480, 500)]]
    ],
    "river": [plain.polygon((-800, -790), (810, 700), (811, 703))],
    "nothing": [None, []],
}


@pytest.mark.parametrize("name", LAND_USE_CASES)
def test_hex_grid_contains_cells_intersecting_land_use(spark, tmp_path, name):
    town = towns.write(
        tmp_path,
        {
            "land_use": [
                (n, shape, None) for n, shape in enumerate(LAND_USE_CASES[name])
            ]
        },
    )
    build_hex_grid(spark, town, town)
    expected = [
        (f"{column}_{row}", column, row, hexagon(column, row))
        for column, row in product(range(-6, 7), repeat=2)
        if any(
            shape and plain.intersects(shape, hexagon(column, row))
            for shape in LAND_USE_CASES[name]
        )
    ]
    assert_same_rows(towns.read(f"{town}/hex_grid.parquet"), expected)
    Inputs(spark, town).check(["hex_grid"])


def reference_walk_times(town, max_minutes):
    neighbours = defaultdict(set)
    for (shape,) in towns.read(f"{town}/block_shapes.parquet", "shape"):
        for a, b in (
            edge
            for polygon in shape or []
            for ring in polygon
            for edge in pairwise(ring)
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    centres = {
        grid_id: middle(shape)
        for grid_id, shape in towns.read(f"{town}/hex_grid.parquet")
        if shape
    }
    entrances = {
        grid_id: min((math.dist(centre, v), v) for v in neighbours)
        for grid_id, centre in centres.items()
    }
    for origin in centres:
        queue, settled = [entrances[origin]], {}
        while queue:
            cost, vertex = heapq.heappop(queue)
            if vertex not in settled:
                settled[vertex] = cost
                for neighbour in neighbours[vertex]:
                    heapq.heappush(
                        queue, (cost + math.dist(vertex, neighbour), neighbour)
                    )
        for destination, (snap_distance, vertex) in entrances.items():
            distance = (
                0.0
                if destination == origin
                else settled.get(vertex, math.inf) + snap_distance
            )
            if distance <= 60 * max_minutes + 1e-6:
                yield origin, destination, math.ceil((distance - 1e-6) / 60), distance


@pytest.mark.parametrize(
    "region, max_minutes, tile_size",
    [("odd_town", 7, 130.0), ("small_region", 30, 3600.0)],
)
def test_walking_matrix_matches_full_network_dijkstra(
    spark, request, region, max_minutes, tile_size
):
    town = request.getfixturevalue(region)
    walks = route_walking_matrix(
        spark, town, max_minutes=max_minutes, tile_size=tile_size
    ).collect()
    assert_same_rows(walks, reference_walk_times(town, max_minutes))
    assert {(b, a, *rest) for a, b, *rest in walks} == set(walks)


def test_walk_limit_is_inclusive_and_crossing_streets_are_not_connected(
    spark, tmp_path
):
    blocks = [
        ("long", plain.box(0, 0, 1800, 5000)),
        ("bridge", plain.box(900, -50, 910, 50)),
    ]
    centres = {
        "A": (0, 0),
        "B": (1800, 0),
        "C": (-30, -40),
        "D": (900, 50),
        "Far": (9000, 0),
    }
    cells = [
        (name, plain.translate(plain.box(-1, -1, 1, 1), *centre))
        for name, centre in centres.items()
    ]
    town = towns.write(
        tmp_path,
        {"block_shapes": blocks, "hex_grid": [*cells, ("Null", None), ("Empty", [])]},
    )
    route_walking_matrix(spark, town, town)
    expected = [(name, name, 0) for name in centres] + [
        ("A", "B", 30),
        ("B", "A", 30),
        ("A", "C", 1),
        ("C", "A", 1),
    ]
    assert_same_rows(
        load_table(spark, f"{town}/matrix_walk.parquet", MATRIX).collect(), expected
    )


def test_hex_reaches_only_itself_without_streets(spark, tmp_path):
    town = towns.write(
        tmp_path,
        {
            "block_shapes": [],
            "hex_grid": [(name, plain.box(0, 0, 1, 1)) for name in "AB"],
        },
    )
    assert_same_rows(
        route_walking_matrix(spark, town).collect(),
        [("A", "A", 0, 0.0), ("B", "B", 0, 0.0)],
    )


def project(lon, lat):
    """Project to UTM zone 15 using the classical longitude power series, independent of the library's formula."""
    flattening = 1 / 298.257222101
    e2 = flattening * (2 - flattening)
    phi = math.radians(lat)
    second_e2 = e2 / (1 - e2)
    radius = 6378137 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = second_e2 * math.cos(phi) ** 2
    a = math.radians(lon + 93) * math.cos(phi)
    curvature = (
        sum(
            (1 - e2 * math.sin(phi * (n + 0.5) / 5000) ** 2) ** -1.5
            for n in range(5000)
        )
        / 5000
    )
    east = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * second_e2) * a**5 / 120
    )
    north = (
        a * a / 2
        + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
        + (61 - 58 * t + t * t) * a**6 / 720
    )
    meridian_arc = 6378137 * (1 - e2) * phi * curvature
    return 500_000 + 0.9996 * radius * east, 0.9996 * (
        meridian_arc + radius * math.tan(phi) * north
    )


def test_greedy_cover_breaks_near_ties_by_lowest_site_id_and_skips_negligible_demand(
    spark,
):
    rows = [
        ("one", "b", "p", 5.0000005),
        ("one", "a", "q", 2.0),
        ("one", "a", "r", 3.0),
        ("one", "c", "r", 3.0),
        ("one", "c", "s", 1.0),
        ("one", "d", "t", 0.001),
        ("two", "it's", "r", 3.0),
        ("two", "it's", "u", -9.0),
    ]
    coverage_df = spark.createDataFrame(
        rows, "scenario string, site string, client string, demand double"
    )
    expected = [
        ("one", 1, "a", 5, 5),
        ("one", 2, "b", 5, 10),
        ("one", 3, "c", 1, 11),
        ("two", 1, "it's", 3, 3),
    ]
    assert_same_rows(greedy_cover(coverage_df, 20).collect(), expected)
    assert_same_rows(greedy_cover(coverage_df, 1).collect(), [expected[0], expected[3]])
    assert greedy_cover(coverage_df.limit(0), 20).isEmpty()


def reference_site_selection(scenario, clients_by_site, demand, max_sites):
    uncovered, total = dict(demand), 0.0
    for rank in range(1, max_sites + 1):
        gains = {
            site: sum(uncovered.get(client, 0) for client in clients)
            for site, clients in clients_by_site.items()
        }
        if max(gains.values()) <= 0.001:
            return
        site = min(
            site for site, gain in gains.items() if gain >= max(gains.values()) - 1e-6
        )
        uncovered = {
            client: amount
            for client, amount in uncovered.items()
            if client not in clients_by_site[site]
        }
        total += gains[site]
        yield scenario, rank, site, gains[site], total


def test_skewed_tile_is_partitioned_evenly_without_changing_results(spark, monkeypatch):
    nodes = [(10.0 * x, 10.0 * y) for x in range(20, 36) for y in range(20, 36)]
    streets = [(x, y, x + dx, y + 10 - dx) for x, y in nodes for dx in (0, 10)]
    streets = spark.createDataFrame(streets, "x double, y double, x1 double, y1 double")
    points_df = spark.createDataFrame(
        [(str(node), *node) for node in nodes], "id string, x double, y double"
    )
    monkeypatch.setattr(routing, "PAIRS_PER_SEARCH", 16 * 3 * len(nodes))

    endpoints_df, network_df = routing.partition_searches(
        routing.with_entrance(points_df, streets, 20.0), streets, 20.0, 1000.0
    )
    assert [
        row["count"]
        for row in endpoints_df.filter("is_start")
        .groupBy("_cell", "_part")
        .count()
        .collect()
    ] == [16] * 16
    assert network_df.count() < 16 * streets.count() / 2
    distances = (
        (a, b, abs(a[0] - b[0]) + abs(a[1] - b[1])) for a, b in product(nodes, repeat=2)
    )
    expected = [
        (str(a), str(b), distance) for a, b, distance in distances if distance <= 20
    ]
    assert_same_rows(
        routing.find_shortest_walks(points_df, streets, 20.0, 1000.0).collect(),
        expected,
    )
