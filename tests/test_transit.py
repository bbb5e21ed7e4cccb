"""Test timetable routing and candidate link scoring against brute-force reference implementations."""

import heapq
import math
import random
from collections import defaultdict
from itertools import permutations
from unittest import mock

import pytest

from gridshare.operators import new_links
from gridshare.operators.new_links import score_new_links
from gridshare.operators.regional_walks import find_shortest_paths_by_region
from gridshare.operators.timetable import TravelRules, compute_median_travel_times
from gridshare.plans.transit import route_transit_timetable
from gridshare.sources.schemas import MATRIX
from gridshare.sources.tables import Scratch, load_table, materialize
from tests import towns
from tests.compare import assert_same_rows
from tests.test_routing import middle


def shortest_path_costs(source, cost, get_successors):
    queue, settled = [(cost, source)], {}
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost
            for successor in get_successors(node, cost):
                heapq.heappush(queue, successor)
    return settled


def reference_median_times(stops, stop_times, rules):
    trips = defaultdict(list)
    rides = defaultdict(list)
    for trip, stop, minute in stop_times:
        trips[trip] += [(minute, stop)] * (stop in stops)
    for (departure, stop), (arrival, to_stop) in (
        pair for schedule in trips.values() for pair in permutations(schedule, 2)
    ):
        rides[stop] += [(departure, arrival, to_stop)] * (departure < arrival)
    distances = {a: {b: math.dist(stops[a], stops[b]) for b in stops} for a in stops}
    walks = {
        a: [
            (math.ceil(distance / 60), b)
            for b, distance in distances[a].items()
            if distance <= 500
        ]
        for a in stops
    }
    for origin in stops:
        times_by_stop = defaultdict(list)
        for start in range(rules.first_start, rules.first_start + rules.window_minutes):

            def get_successors(stop, now, cutoff=start + rules.max_minutes):
                ride_steps = [ride[1:] for ride in rides[stop] if ride[0] >= now]
                return [
                    step
                    for step in ride_steps
                    + [(now + minutes, to_stop) for minutes, to_stop in walks[stop]]
                    if step[0] <= cutoff
                ]

            for stop, earliest_arrival in shortest_path_costs(
                origin, start, get_successors
            ).items():
                times_by_stop[stop].append(earliest_arrival - start)
        median_index = (rules.window_minutes - 1) // 2
        yield from (
            (origin, stop, sorted(times)[median_index])
            for stop, times in times_by_stop.items()
            if len(times) > median_index
        )


def test_irregular_timetable_matches_per_minute_reference_search(spark):
    rng = random.Random(0)
    rules = TravelRules(first_start=100, window_minutes=25, max_minutes=18)
    stops = {
        f"S{n}": (rng.randint(-9, 9) * 100.0, rng.randint(-9, 9) * 200.0)
        for n in range(30)
    }
    stops |= {"twin": stops["S0"], "airport": (9e5, 9e5)}
    stop_times = []
    for trip in range(70):
        minute = rng.randint(85, 140)
        for stop in rng.sample([*stops, "unknown"], 5):
            stop_times.append(
                (str(trip), stop, minute := minute + rng.choice([0, 1, 2, 5]))
            )
    actual = compute_median_travel_times(
        spark.createDataFrame(
            [(name, *point) for name, point in stops.items()],
            "stop_id string, x double, y double",
        ),
        spark.createDataFrame(
            stop_times + stop_times[:9], "trip_id string, stop_id string, minute int"
        ),
        rules,
        origins_per_group=5,
    ).collect()
    assert_same_rows(actual, reference_median_times(stops, stop_times, rules))
    assert ("S0", "twin", 0) in actual and sum(
        row.to_id == "airport" for row in actual
    ) > 1


def test_transit_routing_writes_lattice_timetable_and_travel_matrix(
    spark, small_region, tmp_path
):
    stops = {
        name: middle(shape)
        for name, shape in towns.read(f"{small_region}/hex_grid.parquet")
        if shape
    }
    stop_times = [
        (
            (axis, point[axis], sign, minute - sign * (point[1 - axis] // 200)),
            stop,
            minute,
        )
        for stop, point in stops.items()
        for axis, headway in enumerate((30, 21))
        for sign in (1, -1)
        for minute in range(420, 630)
        if (minute - sign * (point[1 - axis] // 200)) % headway == 0
    ]
    route_transit_timetable(spark, small_region, str(tmp_path))
    assert_same_rows(
        towns.read(f"{tmp_path}/timetable/calls", "stop_id", "minute"),
        [row[1:] for row in stop_times],
    )
    matrix_df = load_table(spark, f"{tmp_path}/matrix_timetable.parquet", MATRIX)
    assert_same_rows(
        matrix_df.collect(), reference_median_times(stops, stop_times, TravelRules())
    )


@pytest.mark.parametrize("origins_per_task", [2, 256])
def test_link_scores_match_rerouting_with_each_link_added(spark, origins_per_task):
    rng = random.Random(1)
    cells = {
        name: (float(rng.randint(0, 50)), float(rng.randint(0, 9)))
        for name in "ABCDEFGHIJ"
    }
    pairs = list(permutations([*cells, "depot"], 2))
    legs = [(*pair, rng.randint(0, 30)) for pair in rng.sample(pairs, 18)]
    links = [(*pair, rng.choice([0, 4, 20, 55, 60, 61])) for pair in pairs]

    def compute_journey_times(network):
        def get_successors(node, cost):
            return [
                (cost + 5 + minutes, b)
                for a, b, minutes in network
                if a == node and cost + 5 + minutes <= 60
            ]

        return {
            (a, b): cost
            for a in cells
            for b, cost in shortest_path_costs(a, -5, get_successors).items()
            if a != b
        }

    baseline = compute_journey_times(legs)
    expected = []
    for link in (link for link in links if "depot" not in link):
        new_pairs = [
            (a, b)
            for a, b in compute_journey_times([*legs, link]).keys() - baseline.keys()
            if b in cells
        ]
        residents = sum(cells[a][0] for a in {a for a, _ in new_pairs})
        expected.append(
            (
                *link,
                len(new_pairs),
                residents,
                sum(cells[a][0] * cells[b][1] for a, b in new_pairs),
            )
        )

    schema = "from_id string, to_id string, minutes int"
    input_dfs = (
        spark.createDataFrame(rows, schema)
        for rows in (links, [(*pair, cost) for pair, cost in baseline.items()])
    )
    cells_df = spark.createDataFrame(
        [(name, *totals) for name, totals in cells.items()],
        ["grid_id", "pop_total", "jobs_total"],
    )
    assert_same_rows(
        score_new_links(*input_dfs, cells_df, 60, 5, origins_per_task).collect(),
        expected,
    )


def test_long_trip_does_not_require_one_iteration_per_stop(spark):
    stops_df = spark.range(25).selectExpr(
        "string(id) AS stop_id", "id * 1000D AS x", "0D AS y"
    )
    stop_times_df = spark.range(25).selectExpr(
        "'tram' AS trip_id", "string(id) AS stop_id", "int(id) AS minute"
    )
    with mock.patch.object(
        Scratch, "store", autospec=True, side_effect=Scratch.store
    ) as store_spy:
        travel_times_df = compute_median_travel_times(
            stops_df, stop_times_df, TravelRules(first_start=0, window_minutes=1)
        )
    assert_same_rows(
        travel_times_df.filter("from_id = '0'").collect(),
        [("0", str(n), n) for n in range(25)],
    )
    assert store_spy.call_count < 6


def test_shortest_paths_across_regions_and_partitions_match_dijkstra(spark):
    rng = random.Random(2)
    edges = [
        (rng.randrange(16), rng.randrange(16), rng.randrange(6)) for _ in range(45)
    ]

    def get_successors(node, cost):
        return [
            (cost + weight, b)
            for a, b, weight in edges
            if a == node and cost + weight <= 7
        ]

    sources_df = spark.createDataFrame(
        [(n, n, n % 3) for n in range(0, 16, 2)], "walk long, node long, cost int"
    )
    network_df = materialize(
        spark.createDataFrame(edges, "node long, next_node long, step_cost int")
    )
    actual = find_shortest_paths_by_region(
        sources_df, network_df, 7, nodes_per_region=11, steps_per_task=20
    ).collect()
    expected = [
        (n, *node_cost)
        for n in range(0, 16, 2)
        for node_cost in shortest_path_costs(n, n % 3, get_successors).items()
    ]
    assert_same_rows(actual, expected)


def test_hub_journeys_are_not_replicated_for_each_inbound_link(spark):
    cells_df = spark.range(70).selectExpr(
        "string(id) grid_id", "2D pop_total", "3D jobs_total", "id * 400D x", "0D y"
    )
    links_df = spark.range(2, 70).selectExpr(
        "string(id) AS from_id", "'0' AS to_id", "10 AS minutes"
    )
    journeys_df = spark.createDataFrame([("0", "1", 10)], links_df.schema)
    onward_row_count = spark.sparkContext.accumulator(0)
    original_score = new_links._score

    def count_and_score(origins, onward_journeys):
        onward_row_count.add(len(onward_journeys))
        return original_score(origins, onward_journeys)

    with mock.patch.object(new_links, "_score", count_and_score):
        scores = score_new_links(links_df, journeys_df, cells_df, 60, 5).collect()
    assert_same_rows(scores, [(str(n), "0", 10, 2, 2.0, 12.0) for n in range(2, 70)])
    assert 0 < onward_row_count.value < 10
