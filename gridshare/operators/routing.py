"""Distance-bounded shortest walks between places, over an undirected network of straight street segments.

A walk stays within the distance limit of its origin. The map is therefore tiled, each tile gets the streets and places
within that buffer, and all tiles are searched in parallel after one shuffle, regardless of hop count. Origins in a
dense tile are partitioned along a Z-order curve into several searches, each with only the data within its range.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.functions.arrays import expand
from gridshare.operators.groups import summarize
from gridshare.operators.ordering import running_totals
from gridshare.operators.tiling import with_cell, with_cells_around, z_order
from gridshare.session import get_parallelism
from gridshare.sources.tables import materialize, union_all

# Maximum number of origin-to-node distances that a task holds in memory at once.
DISTANCES_PER_SEARCH = 4_000_000

# A tile is split into partitions when its origin count times the streets and places in range exceeds this.
PAIRS_PER_SEARCH = 20_000_000

# Successive radii for the nearest-vertex search, as fractions of the maximum distance.
SEARCH_WIDTHS = (1 / 16, 1 / 4, 1)

_WALK_SCHEMA = pa.schema(
    {"from_id": pa.string(), "to_id": pa.string(), "distance_m": pa.float64()}
)


def extract_ring_edges(layer: DataFrame) -> DataFrame:
    """Return ring edges as streets from (``x``, ``y``) to (``x1``, ``y1``), deduplicated regardless of direction."""
    edges = "transform(slice(ring, 2, size(ring)), (to, i) -> array(least(ring[i], to), greatest(ring[i], to)))"
    endpoints = layer.selectExpr("explode(flatten(shape)) AS ring").selectExpr(
        f"explode({edges}) AS ends"
    )
    return endpoints.selectExpr(
        "ends[0].x AS x", "ends[0].y AS y", "ends[1].x AS x1", "ends[1].y AS y1"
    ).distinct()


def with_entrance(
    places: DataFrame, streets: DataFrame, max_distance: float
) -> DataFrame:
    """Add the nearest street endpoint as (``entrance_x``, ``entrance_y``), breaking ties by lowest x, then lowest y.

    Places with no endpoint within ``max_distance`` are dropped. The search radius widens only for unmatched places,
    which limits comparisons where streets are dense.
    """
    vertices = streets.selectExpr("stack(2, x, y, x1, y1) AS (x, y)")
    vertices = materialize(vertices.distinct())
    unmatched = places
    matches = []
    distance_sq = "(_x - x) * (_x - x) + (_y - y) * (_y - y)"
    for radius in (max_distance * fraction for fraction in SEARCH_WIDTHS):
        indexed_vertices = with_cell(vertices, radius).selectExpr(
            "_cell", "x AS _x", "y AS _y"
        )
        candidates = with_cells_around(unmatched, radius, radius).join(
            indexed_vertices, "_cell", "left"
        )
        nearest_expr = f"min(struct({distance_sq} AS squared, _x, _y)) FILTER (WHERE sqrt({distance_sq}) <= double({radius}))"
        nearest = materialize(
            summarize(candidates, places.columns, {"_nearest": nearest_expr})
        )
        matches.append(nearest.filter("_nearest IS NOT NULL"))
        unmatched = nearest.filter("_nearest IS NULL").drop("_nearest")
    return union_all(matches).selectExpr(
        *places.columns, "_nearest._x AS entrance_x", "_nearest._y AS entrance_y"
    )


def find_shortest_walks(
    places: DataFrame, streets: DataFrame, max_distance: float, tile_size: float
) -> DataFrame:
    """Return ``from_id``, ``to_id`` and ``distance_m`` for pairs of places (``id``, ``x``, ``y``) in walking range.

    A walk follows streets, with a straight segment between each place and its entrance. Every place is at distance 0
    from itself. Each pair is measured once and mirrored, so distances are exactly symmetric. A task holds the streets
    within ``max_distance`` of its origins; ``tile_size`` never affects results. Both inputs are read several times.
    """

    def search_tile(tile_places: pa.Table, tile_streets: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compute_tile_walks(tile_places, tile_streets, max_distance), _WALK_SCHEMA
        )

    snapped_places = with_entrance(places, streets, max_distance)
    num_partitions = get_parallelism(places.sparkSession)
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    place_groups, street_groups = (
        df.toDF(*df.columns)
        .repartition(num_partitions, "_cell", "_part")
        .groupBy("_cell", "_part")
        for df in partition_searches(snapped_places, streets, max_distance, tile_size)
    )
    walks = place_groups.cogroup(street_groups).applyInArrow(
        search_tile, "from_id string, to_id string, distance_m double"
    )
    symmetric_walks = walks.filter("from_id < to_id").selectExpr(
        "stack(2, from_id, to_id, to_id, from_id) AS (from_id, to_id)", "distance_m"
    )
    return symmetric_walks.unionByName(
        places.selectExpr("id AS from_id", "id AS to_id", "0D AS distance_m")
    )


def partition_searches(
    places: DataFrame, streets: DataFrame, max_distance: float, tile_size: float
) -> tuple[DataFrame, DataFrame]:
    """Assign places and streets to search partitions (``_cell``, ``_part``). Each place ``is_start`` in exactly one."""
    points = with_cells_around(
        places.select("x", "y").union(streets.select("x", "y")), max_distance, tile_size
    )
    partition_sizes = summarize(
        points, ["_cell"], {"_starts_per_part": f"ceil({PAIRS_PER_SEARCH} / count(*))"}
    )
    ranked = running_totals(
        with_cell(places, tile_size), ["_cell"], [z_order("floor(x)", "floor(y)"), "id"]
    )
    origin_partition = (
        "struct(_cell, weight_before div _starts_per_part AS _part) AS _home"
    )
    origins = materialize(
        ranked.join(partition_sizes, "_cell").selectExpr(
            *places.columns, origin_partition
        )
    )
    bounds_exprs = {
        f"_{agg}_{axis}": f"{agg}({axis})" for axis in "xy" for agg in ("min", "max")
    }
    partition_bounds = materialize(
        summarize(origins, ["_home._cell", "_home._part"], bounds_exprs)
    )
    # Pad by one metre so that rounding errors don't drop rows exactly at the limit.
    buffer = f"double({max_distance + 1})"
    in_range = " AND ".join(
        f"{axis} BETWEEN _min_{axis} - {buffer} AND _max_{axis} + {buffer}"
        for axis in "xy"
    )

    def replicate_to_partitions(df: DataFrame, *columns: str) -> DataFrame:
        nearby = (
            with_cells_around(df, max_distance, tile_size)
            .join(partition_bounds, "_cell")
            .filter(in_range)
        )
        return nearby.selectExpr("_cell", "_part", "x", "y", *columns)

    is_start = "_home = (_cell, _part) AS is_start"
    return replicate_to_partitions(
        origins, "id", "entrance_x", "entrance_y", is_start
    ), replicate_to_partitions(streets, "x1", "y1")


def _compute_tile_walks(
    places: pa.Table, streets: pa.Table, max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Yield the shortest walks from one tile's origins, processing the origins in batches."""

    def to_complex(table: pa.Table, x: str, y: str) -> np.ndarray:
        return table[x].to_numpy() + 1j * table[y].to_numpy()

    origins = np.flatnonzero(places["is_start"].to_numpy())
    if not len(origins):
        return
    entrances = to_complex(places, "entrance_x", "entrance_y")
    ids = places["id"].combine_chunks()
    snap_distance = np.abs(entrances - to_complex(places, "x", "y"))
    all_points = np.concatenate(
        [to_complex(streets, "x", "y"), to_complex(streets, "x1", "y1"), entrances]
    )
    nodes, node_indices = np.unique(all_points, return_inverse=True)
    tail, entrance_node = np.split(node_indices, [2 * len(streets)])
    order = np.argsort(tail, kind="stable")
    tail, head = tail[order], np.roll(tail, len(streets))[order]
    edge_offsets = np.searchsorted(tail, np.arange(len(nodes) + 1))
    length = np.abs(nodes[head] - nodes[tail])

    batch_size = max(1, DISTANCES_PER_SEARCH // max(len(nodes), len(places), len(tail)))
    for batch in np.split(origins, range(batch_size, len(origins), batch_size)):
        distance = (
            _compute_shortest_distances(
                edge_offsets,
                head,
                length,
                entrance_node[batch],
                snap_distance[batch],
                max_distance,
            )[:, entrance_node]
            + snap_distance
        )
        origin, destination = np.nonzero(distance <= max_distance)
        yield pa.record_batch(
            [
                ids.take(batch[origin]),
                ids.take(destination),
                distance[origin, destination],
            ],
            schema=_WALK_SCHEMA,
        )


def _compute_shortest_distances(
    edge_offsets: np.ndarray,
    head: np.ndarray,
    length: np.ndarray,
    node: np.ndarray,
    initial_distance: np.ndarray,
    max_distance: float,
) -> np.ndarray:
    """Return origin-to-node distances, infinite beyond ``max_distance``. Only edges from improved nodes are relaxed."""
    best = np.full((len(node), len(edge_offsets) - 1), np.inf)
    origin = np.arange(len(node))
    best[origin, node] = initial_distance
    while len(origin):
        frontier_idx, neighbour_idx = expand(
            edge_offsets[node + 1] - edge_offsets[node]
        )
        edge = edge_offsets[node[frontier_idx]] + neighbour_idx
        new_distance = best[origin, node][frontier_idx] + length[edge]
        origin = origin[frontier_idx]
        node = head[edge]
        is_shorter = (new_distance <= max_distance) & (
            new_distance < best[origin, node]
        )
        improved = np.ravel_multi_index(
            (origin[is_shorter], node[is_shorter]), best.shape
        )
        np.minimum.at(best.reshape(-1), improved, new_distance[is_shorter])
        origin, node = np.unravel_index(np.unique(improved), best.shape)
    return best
