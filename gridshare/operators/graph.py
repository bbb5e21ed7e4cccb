"""Connected components and shortest paths. Each pass is materialized to truncate lineage and limit recomputation."""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridshare.operators.groups import skew_aware_lookup, summarize
from gridshare.sources.tables import Scratch, materialize, union_all

# Maximum number of edges that a task buffers in memory.
LINKS_PER_TASK = 1_000_000

# Number of search passes between compactions of the accumulated cost updates into one table.
PASSES_PER_MERGE = 6


def with_component(
    df: DataFrame, node_expr: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add each row's component ID: the smallest node connected to the SQL ``node_expr`` by edges (``a``, ``b``)."""
    components = find_connected_components(edges).selectExpr(
        "node AS _node", "component AS _component"
    )
    labelled = df.selectExpr("*", f"{node_expr} AS _node").join(
        components, "_node", "left"
    )
    return labelled.selectExpr(
        *df.columns, f"coalesce(_component, _node) AS {output_column}"
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its ``component``, identified by its smallest node.

    Each task contracts its edges into local components. Local components that share a node form the next, smaller
    graph. Its edges are range-partitioned evenly, so a high-degree node is split across tasks and causes no skew.
    """
    levels = []
    with Scratch() as scratch:
        while True:
            local_labels = scratch.store(_contract(edges, edges_per_task))
            local_labels = local_labels.selectExpr(
                "*", "min(component) OVER (PARTITION BY node) AS least"
            )
            levels.append(
                local_labels.selectExpr("node", "least AS component").distinct()
            )
            component_edges = local_labels.filter("component != least").selectExpr(
                "component AS a", "least AS b"
            )
            edges = scratch.store(component_edges.distinct())
            edge_count = edges.count()
            if not edge_count:
                break
            symmetric_edges = edges.union(edges.select("b", "a"))
            edges = symmetric_edges.repartitionByRange(
                math.ceil(2 * edge_count / edges_per_task), "a", "b"
            )

        labels = levels.pop()
        for level in reversed(levels):
            merged = skew_aware_lookup(
                scratch.store(level),
                scratch.store(labels).toDF("component", "merged"),
                "component",
            )
            labels = merged.selectExpr(
                "node", "coalesce(merged, component) AS component"
            )
        return materialize(labels)


def _contract(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_task:
                yield _find_local_components(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_components(pa.concat_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.select("a", "b").mapInArrow(
        contract_partition, f"node {node_type}, component {node_type}"
    )


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    a, b = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.record_batch({"node": nodes, "component": nodes.take(root)})


def find_shortest_paths(
    sources: DataFrame,
    edges: DataFrame,
    network_keys: Sequence[str] = (),
    max_cost: int | None = None,
) -> DataFrame:
    """Return the minimum ``cost`` to reach each ``node``, grouped by the remaining columns of ``sources``.

    ``edges`` run from ``node`` to ``next_node`` with a non-negative ``step_cost``. ``network_keys`` are additional join
    keys present in both tables. Each pass expands the paths improved by the previous pass and stores only its own
    improvements. Once this frontier is small, Spark broadcasts it and stops shuffling the edges and known paths.
    """
    path_keys = [name for name in sources.columns if name not in ("node", "cost")]
    cost_filter = "true" if max_cost is None else f"cost <= {max_cost}"

    def aggregate_min_cost(df: DataFrame, **extra_aggregates: str) -> DataFrame:
        return summarize(
            df, [*path_keys, "node"], {"cost": "min(cost)"} | extra_aggregates
        )

    known_paths = frontier = sources.filter(cost_filter)
    with Scratch() as scratch:
        for iteration in count(1):
            expanded = frontier.join(edges, [*network_keys, "node"])
            candidates = expanded.selectExpr(
                *path_keys, "next_node AS node", "cost + step_cost AS cost"
            ).filter(cost_filter)
            candidates = scratch.store(aggregate_min_cost(candidates))
            previous = known_paths.join(
                candidates, [*path_keys, "node"], "left_semi"
            ).selectExpr("*", "cost AS before")
            compared = aggregate_min_cost(
                union_all([previous, candidates]), before="min(before)"
            )
            improved = compared.filter("before IS NULL OR cost < before").drop("before")
            if iteration % PASSES_PER_MERGE:
                frontier = scratch.store(improved)
                known_paths = known_paths.unionByName(frontier)
            else:
                flagged = union_all([known_paths, improved.selectExpr("*", "1 AS new")])
                merged = scratch.replace(aggregate_min_cost(flagged, new="max(new)"))
                known_paths, frontier = merged.drop("new"), merged.filter(
                    "new = 1"
                ).drop("new")
            if frontier.isEmpty():
                return materialize(aggregate_min_cost(known_paths))
