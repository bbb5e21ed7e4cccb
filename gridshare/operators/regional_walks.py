"""Shortest paths with many hops, over a graph whose adjacent nodes mostly have nearby IDs.

Nodes are range-partitioned by ID into regions. In each pass a task relaxes one region's edges until convergence, so the
pass count depends on the region boundaries a path crosses, not its hop count. Node numbering does not affect results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.functions.arrays import expand
from gridshare.operators.groups import summarize
from gridshare.session import freeing_shuffles, get_parallelism
from gridshare.sources.tables import Scratch, materialize

NODES_PER_REGION = 8192

# Regions with more edges than this are split into partitions, which see each other's cost updates in the next pass.
STEPS_PER_TASK = 2_000_000

# Maximum number of costs (walks times nodes or edges) that a task holds in memory at once.
COSTS_PER_SEARCH = 4_000_000

_UNREACHED_COST = 1 << 61
_COST_UPDATE_SCHEMA = pa.schema(
    {"walk": pa.int64(), "node": pa.int64(), "cost": pa.int64(), "open": pa.bool_()}
)


def find_shortest_paths_by_region(
    sources: DataFrame,
    edges: DataFrame,
    max_cost: int | None = None,
    nodes_per_region: int = NODES_PER_REGION,
    steps_per_task: int = STEPS_PER_TASK,
) -> DataFrame:
    """Return the minimum ``cost`` for each ``walk`` to reach each ``node``, given the initial costs in ``sources``.

    The materialized ``edges`` link ``node`` to ``next_node`` with a non-negative ``step_cost``. All are integers.
    """
    spark = sources.sparkSession
    region_expr = f"node div {nodes_per_region} AS region"
    cost_cutoff = _UNREACHED_COST if max_cost is None else max_cost + 1

    def search_region(costs: pa.Table, region_edges: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _relax_edges(costs, region_edges, cost_cutoff), _COST_UPDATE_SCHEMA
        )

    with freeing_shuffles(spark), Scratch() as scratch, Scratch() as pass_scratch:
        regions = scratch.store(
            summarize(
                edges, [region_expr], {"parts": f"ceil(count(*) / {steps_per_task})"}
            )
        )
        # A cost stays open until its node's outgoing edges have been relaxed with it.
        best_costs = sources.selectExpr(
            "bigint(walk)", "bigint(node)", "bigint(cost)", "true AS open"
        )
        best_costs = best_costs.filter(f"cost < {cost_cutoff}")
        while not best_costs.filter("open").isEmpty():
            active_regions = regions.join(
                best_costs.filter("open").selectExpr(region_expr).distinct(),
                "region",
                "left_semi",
            )
            costs, out_edges = (
                df.selectExpr("*", region_expr).join(active_regions, "region")
                for df in (best_costs, edges)
            )
            costs = costs.selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")
            out_edges = out_edges.selectExpr(
                "* EXCEPT (parts)", "pmod(xxhash64(node, next_node), parts) AS part"
            )
            # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
            costs, out_edges = (
                df.toDF(*df.columns)
                .repartition(get_parallelism(spark), "region", "part")
                .groupBy("region", "part")
                for df in (costs, out_edges)
            )
            updates = costs.cogroup(out_edges).applyInArrow(
                search_region, "walk long, node long, cost long, open boolean"
            )
            candidates = updates.union(
                best_costs.selectExpr("walk", "node", "cost", "false")
            )
            aggregations = {
                "cost": "min(cost)",
                "open": "min(2 * cost + int(open)) % 2 != 0",
            }
            best_costs = pass_scratch.replace(
                summarize(candidates, ["walk", "node"], aggregations)
            )
        return materialize(best_costs.drop("open"))


def _relax_edges(
    costs: pa.Table, edges: pa.Table, cost_cutoff: int
) -> Iterator[pa.RecordBatch]:
    """Relax one partition's edges and yield improved costs, marked open unless it has all their node's out-edges."""
    if not len(costs) or not len(edges):
        return
    edges = edges.sort_by("node")
    node_arrays = [
        edges["node"].to_numpy(),
        edges["next_node"].to_numpy(),
        costs["node"].to_numpy(),
    ]
    nodes, node_indices = np.unique_inverse(np.concatenate(node_arrays))
    tail, head, cost_node_idx = np.split(node_indices, [len(edges), 2 * len(edges)])
    edge_offsets = np.searchsorted(tail, np.arange(len(nodes) + 1))
    edge_cost = edges["step_cost"].to_numpy()
    stays_open = (np.diff(edge_offsets) == 0) | (costs["parts"][0].as_py() > 1)
    walk, cost, is_open = (costs[name].to_numpy() for name in ("walk", "cost", "open"))

    active_walks = np.unique(walk[is_open])
    batch_size = max(1, COSTS_PER_SEARCH // max(len(nodes), len(edges)))
    for batch in np.split(
        active_walks, range(batch_size, len(active_walks), batch_size)
    ):
        batch_rows = np.flatnonzero(np.isin(walk, batch))
        flat_idx = (
            np.searchsorted(batch, walk[batch_rows]) * len(nodes)
            + cost_node_idx[batch_rows]
        )
        initial = np.full(len(batch) * len(nodes), cost_cutoff)
        np.minimum.at(initial, flat_idx, cost[batch_rows])
        best = initial.copy()
        frontier = np.unique(flat_idx[is_open[batch_rows]])
        while len(frontier):
            node = frontier % len(nodes)
            frontier_idx, neighbour_idx = expand(
                edge_offsets[node + 1] - edge_offsets[node]
            )
            edge = edge_offsets[node][frontier_idx] + neighbour_idx
            new_cost = best[frontier][frontier_idx] + edge_cost[edge]
            flat_idx = (frontier - node)[frontier_idx] + head[edge]
            is_cheaper = new_cost < best[flat_idx]
            np.minimum.at(best, flat_idx[is_cheaper], new_cost[is_cheaper])
            frontier = np.unique(flat_idx[is_cheaper])
        improved = np.flatnonzero(best < initial)
        walk_idx, node = np.divmod(improved, len(nodes))
        yield pa.record_batch(
            [batch[walk_idx], nodes[node], best[improved], stays_open[node]],
            schema=_COST_UPDATE_SCHEMA,
        )
