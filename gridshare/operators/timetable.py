"""Timetable-based travel times over a departure window, including waiting, riding, transfers and walking.

Stops are numbered in Z-order and partitioned into small origin groups. A shortest-path search on minimum edge times,
ignoring waits, bounds the stops reachable from each group without assumptions about the routes. Each group receives
only the edges between those stops, and one chronological scan covers all of its origins and departure minutes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.functions.arrays import expand, find_run_starts
from gridshare.operators.groups import summarize
from gridshare.operators.ordering import assign_row_ids
from gridshare.operators.regional_walks import find_shortest_paths_by_region
from gridshare.operators.spatial import find_pairs_within_distance
from gridshare.operators.tiling import z_order
from gridshare.session import get_parallelism
from gridshare.settings import MATRIX_CUTOFF_MINUTES
from gridshare.sources.tables import Scratch, materialize, union_all

ORIGINS_PER_GROUP = 64

# Maximum number of elapsed-time entries (minutes x stops x origins) that a task holds in memory at once.
TIMES_PER_SEARCH = 32_000_000

_TRIP_SCHEMA = pa.schema(
    {"from_id": pa.string(), "to_id": pa.string(), "travel_time": pa.int32()}
)


@dataclass(frozen=True)
class TravelRules:
    """Journeys depart every minute for ``window_minutes`` from ``first_start`` and last at most ``max_minutes``."""

    first_start: int = 420
    window_minutes: int = 180
    max_minutes: int = MATRIX_CUTOFF_MINUTES
    max_walk_metres: float = 500.0
    metres_per_minute: float = 60.0

    def __post_init__(self) -> None:
        if (
            min(self.window_minutes, self.max_walk_metres, self.metres_per_minute) <= 0
            or self.max_minutes < 0
        ):
            raise ValueError(
                f"Window, walking distance and speed must be positive, and the cutoff not negative: {self}"
            )

    @property
    def last_minute(self) -> int:
        """The latest arrival minute of any journey within the cutoff."""
        return self.first_start + self.window_minutes - 1 + self.max_minutes


def compute_median_travel_times(
    stops: DataFrame,
    stop_times: DataFrame,
    rules: TravelRules,
    origins_per_group: int = ORIGINS_PER_GROUP,
) -> DataFrame:
    """Return ``from_id``, ``to_id`` and the lower median ``travel_time`` over all departures, if within the cutoff.

    ``stops`` has ``stop_id``, ``x`` and ``y``; ``stop_times`` has ``trip_id``, ``stop_id`` and ``minute``. Riders can
    alight at any strictly later stop time of a trip and transfer at no cost. Straight-line walks round up to minutes.
    """
    with Scratch() as scratch:
        nodes = assign_row_ids(
            stops, "node", [z_order("floor(x)", "floor(y)"), "stop_id"]
        )
        nodes = nodes.selectExpr("*", f"(node - 1) div {origins_per_group} AS home")
        edges = union_all(
            [
                _build_ride_edges(nodes, stop_times, rules),
                _build_walk_edges(nodes, rules),
            ]
        )
        edges = edges.filter(f"minutes <= {rules.max_minutes}")
        edges = scratch.store(
            summarize(
                edges,
                ["node", "next_node", "minutes"],
                {"arrivals": "collect_set(arrival)"},
            )
        )
        origins = nodes.selectExpr("home AS walk", "node", "0 AS cost")
        edge_costs = edges.selectExpr("node", "next_node", "minutes AS step_cost")
        reachable = find_shortest_paths_by_region(
            origins, edge_costs, rules.max_minutes
        ).withColumnRenamed("walk", "group")

        def search_group(node_table: pa.Table, edge_table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _compute_group_travel_times(
                    node_table.sort_by("node"), edge_table, rules
                ),
                _TRIP_SCHEMA,
            )

        group_nodes = reachable.join(nodes, "node").selectExpr(
            "group", "node", "stop_id", "home = group AS is_origin"
        )
        group_edges = (
            reachable.join(edges, "node")
            .filter(f"cost + minutes <= {rules.max_minutes}")
            .drop("cost")
        )
        # Both sides share a lineage, so re-alias one side's columns to avoid ambiguous column references.
        group_edges = group_edges.toDF(*group_edges.columns)
        num_partitions = get_parallelism(stops.sparkSession)
        group_nodes, group_edges = (
            df.repartition(num_partitions, "group").groupBy("group")
            for df in (group_nodes, group_edges)
        )
        schema = "from_id string, to_id string, travel_time int"
        return materialize(
            group_nodes.cogroup(group_edges).applyInArrow(search_group, schema)
        )


def _build_ride_edges(
    stops: DataFrame, stop_times: DataFrame, rules: TravelRules
) -> DataFrame:
    """Link each stop time to those at the trip's next scheduled minute. Staying aboard is equivalent to reboarding."""
    in_window = stop_times.filter(
        f"minute BETWEEN {rules.first_start} AND {rules.last_minute}"
    ).join(stops, "stop_id")
    trip_window = "OVER (PARTITION BY trip_id ORDER BY minute)"
    return (
        summarize(in_window, ["trip_id", "minute"], {"nodes": "collect_set(node)"})
        .selectExpr(
            "*",
            f"lead(nodes) {trip_window} AS next_nodes",
            f"lead(minute) {trip_window} AS next_minute",
        )
        .selectExpr("*", "explode(nodes) AS node")
        .selectExpr(
            "node",
            "explode(next_nodes) AS next_node",
            "int(next_minute - minute) AS minutes",
            f"int(next_minute - {rules.first_start}) AS arrival",
        )
    )


def _build_walk_edges(stops: DataFrame, rules: TravelRules) -> DataFrame:
    """Build walking edges between nearby stops. An ``arrival`` of -1 marks an edge as available at any minute."""
    pairs = find_pairs_within_distance(
        stops.select("node", "x", "y"), rules.max_walk_metres, rules.max_walk_metres
    )
    minutes = f"int(ceil(sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) / double({rules.metres_per_minute})))"
    return pairs.filter("a.node != b.node").selectExpr(
        "a.node", "b.node next_node", f"{minutes} minutes", "-1 arrival"
    )


def _compute_group_travel_times(
    nodes: pa.Table, edges: pa.Table, rules: TravelRules
) -> Iterator[pa.RecordBatch]:
    ids = nodes["stop_id"].combine_chunks()
    arrivals = edges["arrivals"].combine_chunks()
    edges = edges.select(["node", "next_node", "minutes"]).take(
        arrivals.value_parent_indices()
    )
    edges = edges.append_column("arrival", arrivals.flatten())
    edges = edges.sort_by([("arrival", "ascending"), ("next_node", "ascending")])
    src, dst = (
        np.searchsorted(nodes["node"].to_numpy(), edges[column].to_numpy())
        for column in ("node", "next_node")
    )
    horizon = rules.window_minutes + rules.max_minutes
    window = rules.window_minutes
    edges_by_arrival = np.split(
        np.arange(len(edges)),
        np.searchsorted(edges["arrival"].to_numpy(), np.arange(horizon)),
    )
    origins = np.flatnonzero(nodes["is_origin"].to_numpy())
    minutes = edges["minutes"].to_numpy().astype(np.int16)
    batch_size = max(1, TIMES_PER_SEARCH // max(horizon * len(nodes), len(edges)))
    for batch in np.split(origins, range(batch_size, len(origins), batch_size)):
        elapsed = _compute_elapsed_times(
            src, dst, minutes, edges_by_arrival, batch, len(nodes), rules.max_minutes
        )

        def is_median_within(times: np.ndarray, limit: int) -> np.ndarray:
            within_limit = (times[limit : limit + window] <= limit).view(np.uint8)
            return (
                within_limit.sum(axis=0, dtype=np.min_scalar_type(window))
                >= (window + 1) // 2
            )

        stop, origin = np.nonzero(is_median_within(elapsed, rules.max_minutes))
        pair_times = elapsed.reshape(horizon, -1).take(
            stop * len(batch) + origin, axis=1
        )
        median = np.argmax(
            [
                is_median_within(pair_times, limit)
                for limit in range(rules.max_minutes + 1)
            ],
            axis=0,
        )
        yield pa.record_batch(
            [ids.take(batch[origin]), ids.take(stop), median.astype(np.int32)],
            schema=_TRIP_SCHEMA,
        )


def _compute_elapsed_times(
    src: np.ndarray,
    dst: np.ndarray,
    minutes: np.ndarray,
    edges_by_arrival: list[np.ndarray],
    origins: np.ndarray,
    num_stops: int,
    cutoff: int,
) -> np.ndarray:
    """Return the time since the latest feasible departure by minute, stop and origin, capped at ``cutoff + 1``."""
    walks, *rides = edges_by_arrival
    padding = cutoff + 1
    elapsed = np.full(
        (padding + len(rides), num_stops, len(origins)),
        cutoff + 1,
        np.min_scalar_type(2 * cutoff + 2),
    )

    def prepare_edges(*edge_sets: np.ndarray) -> Iterator[tuple]:
        for edges, layer_offsets in (
            _arrange_hops_in_layers(edges, dst) for edges in edge_sets if len(edges)
        ):
            durations = (
                minutes[edges, None].astype(elapsed.dtype).repeat(len(origins), axis=1)
            )
            yield src[edges] - minutes[edges].astype(
                np.int64
            ) * num_stops, durations, dst[edges[: layer_offsets[1]]], layer_offsets

    walks = list(prepare_edges(walks[minutes[walks] > 0], walks[minutes[walks] == 0]))
    for minute, arriving_rides in enumerate(rides, padding):
        np.minimum(elapsed[minute - 1] + 1, elapsed[minute], out=elapsed[minute])
        elapsed[minute, origins, np.arange(len(origins))] = 0
        for src_offsets, durations, dst_nodes, layer_offsets in [
            *prepare_edges(arriving_rides),
            *walks,
        ]:
            candidates = elapsed.reshape(-1, len(origins)).take(
                minute * num_stops + src_offsets, axis=0
            )
            candidates += durations
            best = elapsed[minute].take(dst_nodes, axis=0)
            for start, end in pairwise(layer_offsets):
                np.minimum(
                    best[: end - start], candidates[start:end], out=best[: end - start]
                )
            elapsed[minute, dst_nodes] = best
    return elapsed[padding:]


def _arrange_hops_in_layers(
    edges: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return destination-sorted edges regrouped so layer k holds each destination's k-th edge, plus layer offsets.

    Destinations are ordered by descending in-degree, so each layer aligns with a prefix of the previous one.
    """
    run_starts = find_run_starts(dst[edges])
    in_degrees = np.diff(run_starts, append=len(edges))
    degree_order = np.argsort(-in_degrees, kind="stable")
    run_idx, layer = expand(in_degrees[degree_order])
    ordered = edges[run_starts[degree_order][run_idx] + layer][
        np.argsort(layer, kind="stable")
    ]
    return ordered, [0, *np.cumsum(np.bincount(layer)).tolist()]
