"""Accessibility over origin-destination pairs, in long format with ``scenario``, ``from_id`` and ``to_id``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.operators.groups import alias_exprs, summarize
from gridshare.settings import (
    ACCESS_GAPS,
    ACCESS_MEASURES,
    SCENARIO_PREFIXES,
    SCENARIOS,
)
from gridshare.sources.matrix_store import SALT_COLUMN, salt_destinations

ORIGIN = ("scenario", "from_id")
PAIR = ("scenario", "from_id", "to_id")


def get_fastest_pairs(matrices: DataFrame) -> DataFrame:
    """Return each pair's minimum non-negative travel time as ``minutes``. Pairs without one are dropped."""
    keys = [*PAIR, SALT_COLUMN] if SALT_COLUMN in matrices.columns else PAIR
    return summarize(
        matrices.filter("travel_time >= 0"), keys, {"minutes": "min(travel_time)"}
    )


def attach_destinations(
    od: DataFrame, cells: DataFrame, measures: Iterable[str] = (), how: str = "inner"
) -> DataFrame:
    """Join the destination cell's measures to each pair, selecting only the id and ``measures`` from ``cells``."""
    destinations = cells.selectExpr("grid_id AS to_id", *measures)
    if SALT_COLUMN in od.columns:
        return od.join(
            salt_destinations(destinations, od), ["to_id", SALT_COLUMN], how
        ).drop(SALT_COLUMN)
    return od.join(destinations, "to_id", how)


def attach_origins(
    od: DataFrame, cells: DataFrame, measures: Iterable[str] = (), how: str = "inner"
) -> DataFrame:
    """Join the origin cell's measures to each pair."""
    return od.join(cells.selectExpr("grid_id AS from_id", *measures), "from_id", how)


def compute_cumulative_access(
    od: DataFrame, cells: DataFrame, measures: Mapping[str, str] = ACCESS_MEASURES
) -> DataFrame:
    """Sum destination measures and count rows as ``row_count`` per scenario and origin.

    Pairs are not deduplicated, and the sums are null if no destination matches a cell. ``od`` may be a stream.
    """
    joined = attach_destinations(od, cells, measures.values(), "left")
    totals = {name: f"sum({measure})" for name, measure in measures.items()}
    return summarize(joined, ORIGIN, {"row_count": "count(*)"} | totals)


def attach_scenarios(
    cells: DataFrame,
    access: DataFrame,
    measures: Iterable[str] = tuple(ACCESS_MEASURES),
    prefixes: Mapping[str, str] = SCENARIO_PREFIXES,
) -> DataFrame:
    """Pivot access measures into scenario-prefixed columns on ``cells``; null where the cell is not an origin."""
    pivot_exprs = {
        prefix + measure: f"max({measure}) FILTER (WHERE scenario = '{scenario}')"
        for scenario, prefix in prefixes.items()
        for measure in measures
    }
    pivoted = summarize(access, ["from_id AS grid_id"], pivot_exprs)
    return cells.join(pivoted, "grid_id", "left").select(*cells.columns, *pivot_exprs)


def add_scenario_gaps(
    df: DataFrame, gaps: Mapping[str, tuple[str, str]] = ACCESS_GAPS
) -> DataFrame:
    """Add the difference of each column pair in ``gaps``; null if either column is null."""
    return df.selectExpr(
        "*",
        *alias_exprs(
            {name: f"{first} - {second}" for name, (first, second) in gaps.items()}
        ),
    )


def compare_access(cells: DataFrame, matrices: DataFrame) -> DataFrame:
    """Add each cell's reachable jobs per scenario and the gaps between scenarios. ``cells`` is read twice."""
    return add_scenario_gaps(
        attach_scenarios(cells, compute_cumulative_access(matrices, cells))
    )


def explode_scenarios(df: DataFrame, scenarios: Sequence[str] = SCENARIOS) -> DataFrame:
    """Repeat each row for every ``scenario``."""
    return df.withColumn("scenario", F.explode(F.lit(list(scenarios))))


def complete_cell_scenarios(
    cells: DataFrame, results: DataFrame, cell_id_col: str = "from_id"
) -> DataFrame:
    """Left join ``results``, keyed by ``cell_id_col``, to every combination of ``grid_id`` and ``scenario``."""
    all_keys = explode_scenarios(cells.select("grid_id"))
    return all_keys.join(
        results.withColumnRenamed(cell_id_col, "grid_id"),
        ["grid_id", "scenario"],
        "left",
    )


def complete_scenarios(
    results: DataFrame, scenarios: Sequence[str] = SCENARIOS
) -> DataFrame:
    """Return one row per ``scenario``, with nulls for scenarios missing from ``results``."""
    all_keys = explode_scenarios(
        results.sparkSession.range(1, numPartitions=1), scenarios
    ).drop("id")
    return all_keys.join(results, "scenario", "left")
