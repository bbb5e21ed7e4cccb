"""Test connected components, clustering, shortest paths, flows and districting against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import pytest

from gridshare.operators import balancing
from gridshare.operators import districts as districting
from gridshare.operators.balancing import balance_flows
from gridshare.operators.clusters import cluster_points
from gridshare.operators.districts import rebalance_districts, form_districts
from gridshare.operators.graph import find_connected_components
from gridshare.plans import access, districts, footprints, land_use
from gridshare.settings import SCENARIOS
from gridshare.sources.tables import Scratch
from tests import plain_geometry as plain
from tests import towns
from tests.compare import assert_same_rows


def hexes(study_dir, column):
    return dict(towns.read(f"{study_dir}/hex_apportioned", "grid_id", column))


def find_intersecting_pairs(shapes):
    return [
        (a, b)
        for a, b in combinations(shapes, 2)
        if plain.intersects(shapes[a], shapes[b])
    ]


def min_travel_times(data_dir, scenario):
    times = {}
    for origin, destination, minutes in towns.read(
        f"{data_dir}/matrix_{scenario}.parquet"
    ):
        if minutes is not None and minutes >= 0:
            times[origin, destination] = min(
                minutes, times.get((origin, destination), minutes)
            )
    return times


def iterative_proportional_fit(flows, from_totals, to_totals, iterations):
    for axis, totals in [(1, to_totals), (0, from_totals)] * iterations:
        sums = Counter()
        for pair, flow in flows.items():
            sums[pair[axis]] += flow
        flows = {
            pair: flow and flow / sums[pair[axis]] * totals[pair[axis]]
            for pair, flow in flows.items()
        }
    return [(*pair, flow) for pair, flow in flows.items()]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_paths_stars_and_self_loops(
    spark, many_partitions, links_per_task
):
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 600), 300)),
        *((999, leaf) for leaf in range(600, 900)),
        *((rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(100)),
        (5000, 5000),
    ]
    rng.shuffle(edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    assert_same_rows(
        components_df.collect(),
        plain.components({node for edge in edges for node in edge}, edges).items(),
    )


def test_clustering_connects_dense_cells_through_non_extreme_points(spark):
    rng = random.Random(6)
    non_extreme_link = [(20.0, 0.0), (20.0, 20.0), (19.0, 10.0), (48.9, 10.0)]
    near_miss = [(20.0, 210.0), (20.0, 230.0), (18.0, 220.0), (48.9, 220.0)]
    centres = [(rng.uniform(200, 600), rng.uniform(-200, 200)) for _ in range(40)]
    dense_points = [
        (x + rng.uniform(-12, 12), y + rng.uniform(-12, 12))
        for x, y in centres
        for _ in range(20)
    ]
    points = dict(
        enumerate(non_extreme_link + near_miss + dense_points + dense_points[:1] * 300)
    )
    neighbour_pairs = [
        (a, b)
        for a, b in combinations(points, 2)
        if math.dist(points[a], points[b]) <= 30
    ]
    expected = plain.components(points, neighbour_pairs)
    assert expected[3] == 0 and expected[7] == 7

    points_df = spark.createDataFrame(
        [(n, *point) for n, point in points.items()], "id long, x double, y double"
    )
    clusters_df = cluster_points(points_df, 30.0).selectExpr(
        "id", "min(id) OVER (PARTITION BY cluster)"
    )
    assert_same_rows(clusters_df.collect(), expected.items())


@pytest.mark.parametrize(("bulge", "clusters"), [(0.0, 2), (0.02, 1)])
def test_clustering_avoids_pairwise_comparison_of_dense_lines_near_distance_threshold(
    spark, bulge, clusters
):
    along_expr = "(id div 2) / 1e4"
    across_expr = f"(id % 2) * (30.01 - if(id = 77777, {bulge}, 0)) / sqrt(2)"
    points_df = spark.range(200_000).selectExpr(
        f"{along_expr} + {across_expr} AS x", f"{along_expr} - {across_expr} + 1 AS y"
    )
    assert (
        cluster_points(points_df, 30.0).select("cluster").distinct().count() == clusters
    )


def test_settlement_clusters_match_brute_force(spark, odd_town):
    shapes = towns.read(f"{odd_town}/footprints.parquet", "objectid", "shape")
    points = {n: plain.interior_point(shape) for n, shape in shapes if shape}
    neighbour_pairs = [
        (a, b)
        for a, b in combinations(points, 2)
        if math.dist(points[a], points[b]) <= 30.000001
    ]
    labels = plain.components(points, neighbour_pairs)
    sizes = Counter(labels.values())
    expected = [(n, label, sizes[label]) for n, label in labels.items()]
    assert_same_rows(
        footprints.settlement_clusters(spark, odd_town).collect(), expected
    )


def test_land_use_patches_handle_duplicate_geometries(spark, tmp_path):
    plots = towns.odd_town()["land_use"]
    plots += [
        (100 + n, plain.box(-300, -200, 0, -190), "Homes" if n else "Works")
        for n in range(15)
    ]
    shapes = {n: shape for n, shape, label in plots if shape and label is not None}
    land_uses = {n: label for n, _, label in plots}
    labels = plain.components(
        shapes,
        [
            (a, b)
            for a, b in find_intersecting_pairs(shapes)
            if land_uses[a] == land_uses[b]
        ],
    )
    sizes = Counter(labels.values())
    patches_df = land_use.land_use_patches(
        spark, towns.write(tmp_path, {"land_use": plots})
    )
    assert_same_rows(
        patches_df.collect(),
        [(n, land_uses[n], label, sizes[label]) for n, label in labels.items()],
    )


@pytest.mark.parametrize("passes", [1, 7])
def test_balance_flows_handles_zero_and_near_zero_seeds(spark, passes):
    seeds = {("a", "x"): 1.0, ("a", "y"): 0.25, ("b", "y"): 0.5}
    seeds |= {("c", "z"): 0.0, ("d", "x"): 1e-305, ("b", "w"): 1e-305}
    workers = dict(zip("abcd", (10.0, 20.0, 5.0, 3.0)))
    jobs = dict(zip("xyzw", (4e4, 8e4, 2.0, 6e4)))
    rows = [(a, b, seed, workers[a], jobs[b]) for (a, b), seed in seeds.items()]
    pairs_df = spark.createDataFrame(
        rows,
        "from_id string, to_id string, seed double, from_total double, to_total double",
    )
    assert_same_rows(
        balance_flows(pairs_df, passes).collect(),
        iterative_proportional_fit(seeds, workers, jobs, passes),
    )


def test_districts_around_grid_hole_are_contiguous_compact_and_balanced(spark):
    rng = random.Random(8)
    coords = {
        f"{x:02d}/{y:02d}": (x, y)
        for x in range(30)
        for y in range(30)
        if not (8 < x < 22 and 13 < y < 17)
    }
    rows = [
        (grid_id, 400.0 * x, 400.0 * y, 0.0, rng.uniform(0, 20 + 2 * x))
        for grid_id, (x, y) in coords.items()
    ]
    edges = [
        (a, b)
        for a, b in combinations(coords, 2)
        if math.dist(coords[a], coords[b]) == 1
    ]
    cells_df = spark.createDataFrame(
        rows, "grid_id string, x double, y double, trait double, population double"
    )
    edges_df = spark.createDataFrame(edges, "a string, b string")
    assignments = form_districts(cells_df, edges_df, 2000).collect()

    district_ids = {row.grid_id: row.district_id for row in assignments}
    assert district_ids == plain.components(
        coords, [(a, b) for a, b in edges if district_ids[a] == district_ids[b]]
    )
    cells_by_district = defaultdict(list)
    for row in assignments:
        cells_by_district[row.district_id].append(row)
    for cells in cells_by_district.values():
        assert sum(row.population for row in cells) == pytest.approx(2000, rel=0.25)
        diameter = max(
            math.dist(coords[a.grid_id], coords[b.grid_id])
            for a in cells
            for b in cells
        )
        assert diameter < 2.5 * math.sqrt(len(cells))


def test_rebalance_districts_iterates_until_convergence(spark):
    cells_df = spark.range(20).selectExpr(
        "id AS grid_id", "10D AS population", "if(id < 18, 0L, 18L) AS district_id"
    )
    edges_df = spark.range(19).selectExpr("stack(2, id, id + 1, id + 1, id) AS (a, b)")
    with Scratch() as scratch:
        assert dict(
            rebalance_districts(cells_df, edges_df, 100, scratch)
            .groupBy("district_id")
            .count()
            .collect()
        ) == {0: 12, 18: 8}


def test_districts_are_split_where_job_access_differs(spark):
    coords = {f"{x}{y}": (x, y) for x in range(6) for y in range(2)}
    rows = [
        (grid_id, 100.0 * x, 200.0 * y, 5000.0 * y, 10.0)
        for grid_id, (x, y) in coords.items()
    ]
    edges = [
        (a, b)
        for a, b in combinations(coords, 2)
        if math.dist(coords[a], coords[b]) == 1
    ]
    cells_df = spark.createDataFrame(
        rows, "grid_id string, x double, y double, trait double, population double"
    )
    assignments_df = form_districts(
        cells_df, spark.createDataFrame(edges, "a string, b string"), 60
    )
    assert {(row.district_id, row.trait) for row in assignments_df.collect()} == {
        ("00", 0),
        ("01", 5000),
    }


def test_single_task_bisection_matches_distributed_bisection(spark, monkeypatch):
    rng, results = random.Random(9), []
    rows = [
        (
            n,
            400.0 * (n % 15),
            350.0 * (n // 15),
            rng.uniform(0, 900),
            rng.uniform(0, 40),
        )
        for n in range(200)
    ]
    cells_df = spark.createDataFrame(
        rows, "grid_id long, x double, y double, trait double, population double"
    )
    for limit in (200, 60):
        monkeypatch.setattr(districting, "CELLS_PER_TASK", limit)
        with (
            Scratch() as scratch,
            mock.patch.object(
                districting, "_best_cuts", wraps=districting._best_cuts
            ) as best_cuts_spy,
        ):
            results.append(
                (
                    sorted(
                        districting._bisect_regions(cells_df, 300, scratch).collect()
                    ),
                    best_cuts_spy.call_count,
                )
            )
    assert results[0][0] == results[1][0] and results[0][1] == 0 < results[1][1]
    assert len({row.region for row in results[0][0]}) > 10


def test_shortest_path_to_job_centre_does_not_materialize_every_hop(spark, tmp_path):
    chain_matrices = {
        f"matrix_{name}": [(str(n + 1), str(n), 3) for n in range(29)]
        for name in SCENARIOS
    }
    data_dir = towns.write(tmp_path, chain_matrices)
    cells_df = spark.range(30).selectExpr(
        "string(id) AS grid_id", "id = 0 AS rich", "id * 400D AS x", "0D AS y"
    )
    with (
        mock.patch.object(access.Study, "hexes", return_value=cells_df),
        mock.patch.object(
            Scratch, "store", autospec=True, side_effect=Scratch.store
        ) as store_spy,
    ):
        rows = access.minutes_to_job_centre(spark, data_dir).collect()
    assert_same_rows(
        rows, [(str(n), name, 3 * n) for n in range(30) for name in SCENARIOS]
    )
    assert store_spy.call_count < 5


def test_balance_flows_joins_packed_rows_and_splits_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(balancing, "FLOWS_PER_ROW", 20)
    seeds = {
        (f"home {a}", f"work {b}"): 1 / (1 + a * b % 7)
        for a in range(40)
        for b in range(5)
    }
    workers = {a: 5.0 for a, _ in seeds}
    jobs = {b: 40.0 for _, b in seeds}
    rows = [(a, b, seed, workers[a], jobs[b]) for (a, b), seed in seeds.items()]
    pairs_df = spark.createDataFrame(
        rows,
        "from_id string, to_id string, seed double, from_total double, to_total double",
    )
    joined_row_counts = {}
    original_rescale = balancing._rescale

    def rescale_spy(packed, sums, side):
        joined_row_counts[side] = packed[side].count()
        return original_rescale(packed, sums, side)

    monkeypatch.setattr(balancing, "_rescale", rescale_spy)
    assert_same_rows(
        balance_flows(pairs_df, 3).collect(),
        iterative_proportional_fit(seeds, workers, jobs, 3),
    )
    assert joined_row_counts == {"from": 40, "to": 10}
