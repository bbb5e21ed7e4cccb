"""Score candidate links independently, as if each alone were added to a network, without recomputing shortest paths.

A shortest path uses a new link at most once. A link therefore connects a previously unreachable origin-destination pair
if the time to its start, its own time and the time from its end add up to no more than the limit. There are far too
many such triples to shuffle, so each task aggregates them locally for a bundle of start cells, all their links and a
bounded number of the origins that reach them. Neighbouring start cells share most origins and end cells, so those
journeys are shuffled only once per bundle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridshare.functions.arrays import expand, find_run_starts
from gridshare.operators.access import attach_destinations, attach_origins
from gridshare.operators.groups import summarize, sum_exprs
from gridshare.operators.ordering import assign_row_ids
from gridshare.operators.tiling import z_order
from gridshare.session import get_parallelism, sparing_disk
from gridshare.sources.tables import Scratch, materialize

ORIGINS_PER_TASK = 256
STARTS_PER_BUNDLE = 32

SCORE_TYPES = {
    "pairs_opened": "bigint",
    "residents_helped": "double",
    "access_gain": "double",
}


def score_new_links(
    links: DataFrame,
    journeys: DataFrame,
    cells: DataFrame,
    max_minutes: int,
    transfer_minutes: int,
    origins_per_task: int = ORIGINS_PER_TASK,
) -> DataFrame:
    """Return the ``links`` between ``cells``, scored with ``pairs_opened``, ``residents_helped`` and ``access_gain``.

    ``links`` and the known ``journeys`` have ``from_id``, ``to_id`` and ``minutes``, with no duplicate pairs or self-loops.
    ``cells`` has ``grid_id``, ``pop_total`` and ``jobs_total``, and only pairs of these cells count. Residents are summed
    over the distinct origins of newly reachable pairs, and the gain is the sum of residents times jobs over those pairs.
    If ``cells`` also has ``x`` and ``y``, nearby cells are bundled, which reduces the shuffle without changing scores.
    """
    spatial_order = (
        [z_order("floor(x)", "floor(y)")] if {"x", "y"} <= set(cells.columns) else []
    )
    with sparing_disk(cells.sparkSession), Scratch() as scratch:
        cells = assign_row_ids(cells, "number", [*spatial_order, "grid_id"])

        def join_cells(pairs: DataFrame) -> DataFrame:
            with_origins = attach_origins(
                pairs, cells, ["number AS start", "pop_total"]
            )
            return attach_destinations(
                with_origins, cells, ["number AS end", "jobs_total"]
            )

        self_legs = cells.selectExpr(
            "grid_id AS from_id", "grid_id AS to_id", "0 AS minutes"
        )
        transfer_legs = journeys.selectExpr(
            "from_id", "to_id", f"minutes + {transfer_minutes} AS minutes"
        )
        legs = scratch.store(join_cells(self_legs.union(transfer_legs)))
        reachable = scratch.store(
            summarize(
                legs,
                ["start"],
                {"reach": "collect_list(struct(end, minutes, jobs_total))"},
            )
        )
        links = scratch.store(
            join_cells(links).select("from_id", "to_id", "minutes", "start", "end")
        )

        usable_links = links.filter(f"minutes <= {max_minutes}").selectExpr(
            "*", f"{max_minutes} - minutes AS spare"
        )
        inbound = scratch.store(
            _bundle_pairs(legs, "end", ["start", "pop_total"], "minutes")
        )
        salt_counts = scratch.store(
            summarize(
                inbound, ["bundle"], {"lanes": f"ceil(count(*) / {origins_per_task})"}
            )
        )
        origins = (
            inbound.join(salt_counts, "bundle")
            .join(reachable.selectExpr("start", "reach.end AS reached"), "start")
            .selectExpr(
                "bundle",
                "pmod(xxhash64(start), lanes) AS lane",
                "vias",
                "pop_total",
                "reached",
            )
        )
        outbound = (
            _bundle_pairs(usable_links, "start", ["end"], "spare")
            .join(salt_counts, "bundle")
            .join(reachable.withColumnRenamed("start", "end"), "end")
            .selectExpr(
                "bundle",
                "explode(sequence(0L, lanes - 1)) AS lane",
                "vias",
                "end",
                "reach",
            )
        )
        num_partitions = get_parallelism(cells.sparkSession)
        keys = ("bundle", "lane")
        origins, outbound = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (origins, outbound)
        )
        schema = ", ".join(
            ["start bigint", "end bigint", *map(" ".join, SCORE_TYPES.items())]
        )
        scores = summarize(
            origins.cogroup(outbound).applyInArrow(_score, schema),
            ["start", "end"],
            sum_exprs(SCORE_TYPES),
        )
        return materialize(
            links.join(scores, ["start", "end"], "left").drop("start", "end").fillna(0)
        )


def _bundle_pairs(
    pairs: DataFrame, via_column: str, keys: list[str], time_column: str
) -> DataFrame:
    """Group by the ``bundle`` of ``via_column`` and by ``keys``, collecting each via cell and its time in ``vias``."""
    bundle_expr = f"{via_column} div {STARTS_PER_BUNDLE} AS bundle"
    return summarize(
        pairs,
        [bundle_expr, *keys],
        {"vias": f"collect_list(struct({via_column}, {time_column}))"},
    )


def _flatten_struct_lists(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into an array of parent row indices, followed by one array per field."""
    lists = lists.combine_chunks()
    return [
        pc.list_parent_indices(lists).to_numpy(),
        *map(np.asarray, lists.flatten().flatten()),
    ]


def _score(origins: pa.Table, links: pa.Table) -> pa.Table:
    """Compute partial scores of one bundle's links for a subset of origins. Every link reaches at least its own end."""
    (origin_rows, via, inbound_minutes), (end_rows, start, time_budget) = (
        _flatten_struct_lists(origins["vias"]),
        _flatten_struct_lists(links["vias"]),
    )
    parent_rows, end, minutes, jobs = _flatten_struct_lists(links["reach"])
    leg_offsets, (destinations, dest_idx) = np.searchsorted(
        parent_rows, np.arange(len(links) + 1)
    ), np.unique_inverse(end)
    unreached = [
        np.isin(destinations, reached, assume_unique=True, invert=True)
        for reached in origins["reached"].to_numpy()
    ]
    population = origins["pop_total"].to_numpy()
    pair_counts = np.zeros(len(start), np.int64)
    residents = np.zeros(len(start))
    gain = np.zeros(len(start))
    for cell in np.intersect1d(via, start):
        cell_links = np.flatnonzero(start == cell)
        link_idx, offset = expand(np.diff(leg_offsets)[end_rows[cell_links]])
        leg_idx = leg_offsets[end_rows[cell_links]][link_idx] + offset
        slack = time_budget[cell_links][link_idx] - minutes[leg_idx]
        link_idx, leg_idx, slack = (
            values[slack >= 0] for values in (link_idx, leg_idx, slack)
        )
        run_starts = find_run_starts(link_idx)
        leg_dest_idx = dest_idx[leg_idx]
        leg_jobs = jobs[leg_idx]
        for row, minutes_to_start in zip(
            origin_rows[via == cell], inbound_minutes[via == cell]
        ):
            newly_reachable = (minutes_to_start <= slack) & unreached[row].take(
                leg_dest_idx
            )
            counts = np.add.reduceat(newly_reachable, run_starts, dtype=np.int64)
            pair_counts[cell_links] += counts
            residents[cell_links] += population[row] * (counts > 0)
            gain[cell_links] += population[row] * np.add.reduceat(
                newly_reachable * leg_jobs, run_starts
            )
    return pa.table(
        {"start": start, "end": links["end"].take(end_rows)}
        | dict(zip(SCORE_TYPES, (pair_counts, residents, gain)))
    )
