"""Divides grid cells into contiguous, compact districts of similar population."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.operators.graph import with_component
from gridshare.operators.groups import join_groups, summarize, sum_exprs
from gridshare.operators.ordering import first_per_group
from gridshare.session import get_parallelism
from gridshare.sources.tables import Scratch, materialize

# Candidate cut angles in degrees. They avoid the axes of square and hexagonal grids, along which many cells would
# have to change sides at once.
CUT_ANGLES = (7, 37, 67, 97, 127, 157)

# Spacing of candidate cuts in metres, so their number scales with a region's width rather than its cell count.
CUT_SPACING = 25

# A district that deviates from the target by more than this fraction is rebalanced with its neighbours.
POPULATION_TOLERANCE = 0.2

# Regions with at most this many cells are recursively bisected within a single task.
CELLS_PER_TASK = 20_000

_CUT_POSITION_SQL = f"floor((x * cos(radians(direction)) + y * sin(radians(direction))) / {CUT_SPACING})"
_FEATURE_COLUMNS = ("x", "y", "trait")
_TOTAL_POPULATION_SQL = "round(sum(population), 3)"


def form_districts(cells: DataFrame, edges: DataFrame, target: float) -> DataFrame:
    """Add ``district_id``, the minimum ``grid_id`` of a contiguous district with a population of about ``target``.

    Cells have ``x``, ``y``, ``population`` and ``trait``, a feature scaled to metres that should be homogeneous within
    a district. ``edges`` (``a``, ``b``) lists adjacent cells and is read several times.

    Border cells are transferred until no transfer improves the balance. Each transfer lowers the sum of squared
    populations, which guarantees termination, but very populous or remote cells can leave some districts off target.
    """
    edges = edges.union(edges.select("b", "a"))
    with Scratch() as scratch:
        initial_districts = _make_contiguous(
            _bisect_regions(cells, target, scratch), edges
        )
        districts = rebalance_districts(initial_districts, edges, target, scratch)
        if districts is initial_districts:
            return districts
        return _make_contiguous(
            districts.withColumnRenamed("district_id", "region"), edges
        )


def rebalance_districts(
    districts: DataFrame, edges: DataFrame, target: float, passes: Scratch
) -> DataFrame:
    """Transfer border cells between districts until convergence. ``edges`` must include both directions."""
    current = districts
    while True:
        joined = passes.replace(
            current.join(
                _find_border_transfers(current, edges, target, passes),
                "grid_id",
                "left",
            )
        )
        if joined.filter("taker IS NOT NULL").isEmpty():
            return districts if current is districts else joined.drop("taker")
        current = joined.selectExpr(
            "* EXCEPT (district_id, taker)",
            "coalesce(taker, district_id) AS district_id",
        )


def _bisect_regions(cells: DataFrame, target: float, passes: Scratch) -> DataFrame:
    """Recursively bisect regions whose population is too large. Each split appends a digit to the ``region`` id."""
    columns = cells.columns
    row_count, non_null_count = cells.selectExpr(
        "count(*)", f"count(population + {' + '.join(_FEATURE_COLUMNS)})"
    ).first()
    # Only the distributed path can skip nulls, so use it for every cut if there are any.
    is_large = f"open AND region_cells > {CELLS_PER_TASK if non_null_count == row_count else 0}"
    cells = cells.selectExpr(
        "*", "'' AS region", "true AS open", f"{row_count}L AS region_cells"
    )
    while not cells.filter(is_large).isEmpty():
        bisected = join_groups(
            cells, _best_cuts(cells.filter(is_large), target), ["region"], "left"
        ).selectExpr(
            *columns,
            f"concat_ws('', region, string(int({_CUT_POSITION_SQL} > cut))) AS region",
            f"if({is_large}, if({_CUT_POSITION_SQL} > cut, far_population, near_population) >= 1.5D * {target}, open) AS open",
            f"coalesce(if({_CUT_POSITION_SQL} > cut, far_cell_count, near_cell_count), region_cells) AS region_cells",
        )
        cells = passes.replace(bisected)

    def bisect_locally(region: pa.Table) -> pa.Table:
        values = np.stack(
            [
                region[name].to_numpy().astype(float)
                for name in ("population", *_FEATURE_COLUMNS)
            ]
        )
        region_ids = np.empty(len(region), object)
        stack = [(region["region"][0].as_py(), np.arange(len(region)))]
        while stack:
            region_id, indices = stack.pop()
            if (mask := _compute_split_mask(values[:, indices], target)) is None:
                region_ids[indices] = region_id
            else:
                stack += [
                    (f"{region_id}0", indices[~mask]),
                    (f"{region_id}1", indices[mask]),
                ]
        return region.select(columns).append_column(
            "region", pa.array(region_ids, pa.string())
        )

    pending, finished = (
        cells.filter(cond).select(*columns, "region")
        for cond in ("open", "open IS NOT TRUE")
    )
    regions = pending.repartition(
        get_parallelism(cells.sparkSession), "region"
    ).groupBy("region")
    return passes.replace(
        finished.union(
            regions.applyInArrow(bisect_locally, pending.schema.toNullable())
        )
    )


def _compute_split_mask(values: np.ndarray, target: float) -> np.ndarray | None:
    """Return a mask of cells beyond the cut ``_best_cuts`` would choose, if any, given population, x, y and trait."""
    best_mask, max_separation = None, -math.inf
    for angle in map(math.radians, CUT_ANGLES):
        position = np.floor(
            (values[1] * math.cos(angle) + values[2] * math.sin(angle)) / CUT_SPACING
        )
        bins = np.unique_inverse(position).inverse_indices
        cum_count, cum_pop, *cum_features = (
            np.bincount(bins, weights).cumsum() for weights in (None, *values)
        )
        cuts = np.flatnonzero(
            np.minimum(cum_pop, cum_pop[-1] - cum_pop)[:-1] >= target / 2
        )
        if cum_pop[-1] < 1.5 * target or not len(cuts):
            continue
        num_districts = max(math.floor(cum_pop[-1] / target + 0.5), 2)
        imbalance = np.floor(
            1000
            * np.abs(cum_pop[cuts] - cum_pop[-1] * (num_districts // 2) / num_districts)
            + 0.5
        )
        sq_dist = sum(
            (sums[cuts] / cum_count[cuts] - sums[-1] / cum_count[-1]) ** 2
            for sums in cum_features
        )
        separation = np.floor(
            sq_dist * cum_count[cuts] / (cum_count[-1] - cum_count[cuts]) + 0.5
        )
        best_idx = np.lexsort((-separation, imbalance))[0]
        if separation[best_idx] > max_separation:
            best_mask = bins > cuts[best_idx]
            max_separation = separation[best_idx]
    return best_mask


def _best_cuts(cells: DataFrame, target: float) -> DataFrame:
    """Find each region's best-separating straight cut that leaves about a multiple of ``target`` on each side."""
    sum_cols = ["cell_count", "population", *_FEATURE_COLUMNS]
    bins = summarize(
        cells.selectExpr(
            "*", "1 AS cell_count", f"explode(array{CUT_ANGLES}) AS direction"
        ),
        ["region", "direction", f"{_CUT_POSITION_SQL} AS cut"],
        sum_exprs(sum_cols),
    )
    cuts = bins.selectExpr(
        "region",
        "direction",
        "cut",
        *(
            f"sum({name}) OVER (PARTITION BY region, direction ORDER BY cut) AS near_{name}"
            for name in sum_cols
        ),
        *(
            f"sum({name}) OVER (PARTITION BY region, direction) AS all_{name}"
            for name in sum_cols
        ),
    )
    num_districts = f"greatest(round(all_population / {target}), 2)"
    sq_dist = " + ".join(
        f"pow(near_{name} / near_cell_count - all_{name} / all_cell_count, 2)"
        for name in _FEATURE_COLUMNS
    )
    scored = cuts.selectExpr(
        "*",
        "all_population - near_population AS far_population",
        "all_cell_count - near_cell_count AS far_cell_count",
        f"round(abs(near_population - all_population * floor({num_districts} / 2) / {num_districts}), 3) AS imbalance",
        f"round(try_divide(({sq_dist}) * near_cell_count, all_cell_count - near_cell_count)) AS separation",
    ).filter(
        f"all_population >= 1.5D * {target} AND least(near_population, far_population) >= {target} / 2"
    )
    most_balanced = first_per_group(
        scored, ["region", "direction"], ["imbalance", "separation DESC", "cut"]
    )
    best = first_per_group(most_balanced, ["region"], ["separation DESC", "direction"])
    side_cols = (
        f"{side}_{name}"
        for side in ("near", "far")
        for name in ("population", "cell_count")
    )
    return best.select("region", "direction", "cut", *side_cols)


def _make_contiguous(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep each region's most populous connected component and merge the rest into the neighbour they border most."""
    internal_edges = _join_endpoint_attributes(
        edges.filter("a < b"), cells, ["region"]
    ).filter("a_region = b_region")
    cells = materialize(with_component(cells, "grid_id", internal_edges, "district_id"))
    components = summarize(
        cells, ["region", "district_id"], {"people": _TOTAL_POPULATION_SQL}
    ).selectExpr(
        "district_id",
        "people",
        "row_number() OVER (PARTITION BY region ORDER BY people DESC, district_id) > 1 AS stray",
    )
    if components.filter("stray").isEmpty():
        return cells.drop("region")
    borders = _join_endpoint_attributes(
        edges, cells.join(components, "district_id"), components.columns
    ).filter("a_stray")
    lengths = summarize(
        borders,
        ["a_district_id AS a", "b_district_id AS b", "b_stray"],
        {"length": "count(*)"},
    )
    merge_edges = first_per_group(
        lengths.filter("a != b"), ["a"], ["b_stray", "length DESC", "b"]
    )
    merged = with_component(
        cells.withColumnRenamed("district_id", "part"),
        "part",
        merge_edges,
        "district_id",
    )
    return materialize(merged.drop("region", "part"))


def _find_border_transfers(
    districts: DataFrame, edges: DataFrame, target: float, scratch: Scratch
) -> DataFrame:
    """Find border cells to move to a less populous neighbour (``taker``) where either district is out of tolerance.

    Per pass, a district has at most one recipient and one donor, and never transfers more than would equalize the pair.
    Unpopulated cells are skipped, since moving them gains nothing. Only edges of off-target districts are considered.
    """
    totals = scratch.store(
        summarize(districts, ["district_id"], {"people": _TOTAL_POPULATION_SQL})
    )
    cells = districts.join(totals, "district_id")
    attrs = ["district_id", "people", "population"]
    off_target = cells.filter(
        f"abs(people - {target}) > {POPULATION_TOLERANCE * target}"
    )
    borders = _join_endpoint_attributes(
        _join_endpoint_attributes(edges, off_target, attrs, "a"), cells, attrs, "b"
    )
    a, b = (", ".join([end, *(f"{end}_{name}" for name in attrs)]) for end in "ab")
    imbalanced = f"a_people > b_people AND greatest(a_people - {target}, {target} - b_people) > {POPULATION_TOLERANCE * target}"
    candidates = borders.selectExpr(
        f"stack(2, {a}, {b}, {b}, {a}) AS ({a}, {b})"
    ).filter(imbalanced)
    candidates = candidates.filter("round(a_population, 3) > 0")
    for side, order_by in (
        ("a", "b_people, b_district_id"),
        ("b", "a_people DESC, a_district_id"),
    ):
        rank_expr = f"rank() OVER (PARTITION BY {side}_district_id ORDER BY {order_by}) AS choice"
        candidates = (
            candidates.selectExpr("*", rank_expr).filter("choice = 1").drop("choice")
        )
    running_total = "sum(a_population) OVER (PARTITION BY b_district_id ORDER BY a_population, a) AS given"
    transfers = (
        candidates.drop("b", "b_population").distinct().selectExpr("*", running_total)
    )
    return transfers.filter("2 * given <= a_people - b_people").selectExpr(
        "a AS grid_id", "b_district_id AS taker"
    )


def _join_endpoint_attributes(
    edges: DataFrame, cells: DataFrame, columns: list[str], ends: str = "ab"
) -> DataFrame:
    for end in ends:
        edges = edges.join(
            cells.selectExpr(
                f"grid_id AS {end}", *(f"{name} AS {end}_{name}" for name in columns)
            ),
            end,
        )
    return edges
