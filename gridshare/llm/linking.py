"""Helpers for fingerprint self-joins: tiling to bound skewed buckets, and linking without enumerating all pairs."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from gridshare.functions.arrays import expand, chunk_ranges, find_run_starts
from gridshare.operators.groups import summarize
from gridshare.sources.tables import materialize

_FIRST_STEPS = 8
_PAIRS_PER_BATCH = 1 << 14


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, max_rows: int
) -> DataFrame:
    """Add a ``tile`` column so that any two rows in a bucket share a tile of at most roughly ``max_rows`` rows.

    Oversized buckets are hash-partitioned on ``id_col``, and each pair of partitions forms a tile. ``df`` is read twice.
    """
    partition_counts = summarize(
        df, bucket_cols, {"_parts": f"bigint(ceil(2 * count(*) / {max_rows}))"}
    )
    with_counts = df.join(
        materialize(partition_counts.filter("_parts > 2")), list(bucket_cols), "left"
    ).fillna(1, ["_parts"])
    paired = with_counts.selectExpr(
        "*",
        f"pmod(xxhash64({id_col}), _parts) AS _own",
        "explode(sequence(0L, _parts - 1)) AS _other",
    )
    return paired.filter("_own != _other OR _parts = 1").selectExpr(
        *df.columns, "least(_own, _other) * _parts + greatest(_own, _other) AS tile"
    )


class SpanningForest:
    """Union-find over integer node ids that retains only the edges needed to preserve connectivity."""

    def __init__(self, num_nodes: int) -> None:
        self._parent = np.arange(num_nodes)
        self._kept = [np.empty((2, 0), np.int64)]

    @classmethod
    def of_groups(cls, groups: np.ndarray) -> "SpanningForest":
        """Create a forest with no edges that treats the nodes in each group as already connected."""
        forest = cls(len(groups))
        unique_groups = np.unique_all(groups)
        forest._parent = unique_groups.indices[unique_groups.inverse_indices]
        return forest

    @property
    def links(self) -> np.ndarray:
        """The retained edges as a (2, n) array of endpoints. There are fewer edges than nodes."""
        return np.concatenate(self._kept, axis=1)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's current component, applying path compression."""
        roots = self._parent[nodes]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[roots] = self._parent[parents]
            roots = self._parent[roots]
        self._parent[nodes] = roots
        return roots

    def offer(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect each node in ``a`` to the corresponding node in ``b``, discarding redundant edges."""
        edges = np.stack([a, b])
        while edges.size:
            roots = self.roots(edges)
            disconnected = roots[0] != roots[1]
            edges = edges[:, disconnected]
            roots = roots[:, disconnected]
            larger_roots, first_indices = np.unique(
                roots.max(axis=0), return_index=True
            )
            self._parent[larger_roots] = roots.min(axis=0)[first_indices]
            self._kept.append(edges[:, first_indices])

    def link_buckets(
        self,
        buckets: np.ndarray,
        window_ends: np.ndarray,
        is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
        costly: bool = False,
        may_link: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> None:
        """Connect every pair of nodes ``a < b`` in a bucket where ``b < window_ends[a]`` and ``is_match`` holds.

        Each node is first compared with its next few neighbours. This connects most of a large bucket into one main
        component, whose internal pairs can then be skipped. Set ``costly`` to skip ``is_match`` for every pair that is
        already connected. ``may_link`` is a cheap prefilter that must accept all matching pairs. The pairs it accepts
        are buffered into full batches.
        """

        def link_matching_pairs(a: np.ndarray, b: np.ndarray) -> None:
            if costly:
                disconnected = self.roots(a) != self.roots(b)
                a, b = a[disconnected], b[disconnected]
            matches = np.flatnonzero(is_match(a, b))
            self.offer(a[matches], b[matches])

        keys = np.sort(buckets << 32 | np.arange(len(buckets)))
        nodes = keys & 0xFFFFFFFF
        key_limits = keys - nodes + window_ends.take(nodes)
        keys, active = np.pad(
            keys, (0, _FIRST_STEPS + 1), constant_values=np.iinfo(np.int64).max
        ), np.arange(len(keys))
        for offset in range(1, _FIRST_STEPS + 1):
            active = active.compress(
                keys[offset:].take(active) < key_limits.take(active)
            )
            if not len(active):
                return
            link_matching_pairs(nodes.take(active), nodes[offset:].take(active))

        starts = find_run_starts(buckets.take(nodes))
        unfinished = np.zeros(len(starts), bool)
        unfinished[np.searchsorted(starts, active, "right") - 1] = True
        nodes = nodes.compress(
            np.repeat(unfinished, np.diff(starts, append=len(nodes)))
        )
        starts = find_run_starts(buckets[nodes])
        sizes = np.diff(starts, append=len(nodes))
        roots = self.roots(nodes)
        in_main_component = roots == np.repeat(roots[starts + sizes // 2], sizes)
        keys = np.sort((2 * buckets[nodes] + in_main_component) << 32 | nodes)
        nodes = keys & 0xFFFFFFFF
        active = np.flatnonzero(keys >> 32 & 1 == 0)
        # Pair each node outside the main component with later outside nodes, then the component, up to its window end.
        bucket_prefixes = keys[active] - nodes[active]
        upper_bounds = np.maximum(window_ends[nodes[active]], nodes[active] + 1)
        range_starts = np.concatenate(
            [active + 1, np.searchsorted(keys, bucket_prefixes + (1 << 32))]
        )
        pair_counts = (
            np.searchsorted(
                keys,
                np.concatenate(
                    [
                        bucket_prefixes + upper_bounds,
                        bucket_prefixes + (1 << 32) + upper_bounds,
                    ]
                ),
            )
            - range_starts
        )
        active = np.tile(active, 2)
        pending_pairs = np.empty((2, 0), np.int64)
        for start, end in chunk_ranges(pair_counts, _PAIRS_PER_BATCH):
            range_indices, offset = expand(pair_counts[start:end])
            src = nodes[active[start + range_indices]]
            dst = nodes[range_starts[start + range_indices] + offset]
            a, b = np.minimum(src, dst), np.maximum(src, dst)
            pairs = np.stack([a, b]).compress(b < window_ends[a], axis=1)
            pending_pairs = np.hstack(
                [
                    pending_pairs,
                    pairs.compress(may_link(*pairs), axis=1) if may_link else pairs,
                ]
            )
            if 2 * pending_pairs.shape[1] >= _PAIRS_PER_BATCH or end == len(
                pair_counts
            ):
                link_matching_pairs(*pending_pairs)
                pending_pairs = pending_pairs[:, :0]
