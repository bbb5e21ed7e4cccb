"""Accessibility jobs for the hex grid. If ``study_dir`` is set, they reuse the hex table from a completed run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import BBOX_CENTRE
from gridshare.operators.access import (
    ORIGIN,
    PAIR,
    attach_destinations,
    attach_origins,
    compare_access,
    get_fastest_pairs,
    complete_cell_scenarios,
    explode_scenarios,
)
from gridshare.operators.balancing import balance_flows
from gridshare.operators.groups import alias_exprs, summarize, sum_exprs
from gridshare.operators.ordering import assign_row_ids
from gridshare.operators.regional_walks import find_shortest_paths_by_region
from gridshare.operators.tiling import z_order
from gridshare.operators.placement import format_hex_table
from gridshare.plans.study import Study
from gridshare.settings import JOB_RICH_THRESHOLD, SCENARIOS, ROUNDING_TOLERANCE
from gridshare.sources.files import exists, output_folder
from gridshare.sources.tables import materialize, write_table

HALF_LIFE_MINUTES = 10.0


def compare_job_access(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Compute the jobs reachable from each hex by car, transit and upgraded transit, and the gaps between them.

    Writes ``transit_analysis``. This is the published result, so an existing table is never overwritten.
    """
    path = f"{output_folder(spark, output_dir)}/transit_analysis"
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    return write_table(
        compare_access(format_hex_table(study.hex_totals()), study.matrices()),
        path,
        "errorifexists",
    )


def access_by_time_budget(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    budgets: Sequence[int] = (10, 15, 20, 25, 30),
    matrix_dir: str | None = None,
) -> DataFrame:
    """Count the destinations and jobs reachable from each hex within each travel time budget."""
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    cells = study.hexes("jobs_total")
    pairs = get_fastest_pairs(study.matrices().filter(f"travel_time <= {max(budgets)}"))
    agg_exprs = {}
    for budget in budgets:
        agg_exprs[f"count_{budget}"] = f"count_if(minutes <= {budget})"
        agg_exprs[f"jobs_{budget}"] = (
            f"sum(jobs_total) FILTER (WHERE minutes <= {budget})"
        )
    origin_totals = summarize(
        attach_destinations(pairs, cells, ["jobs_total"]), ORIGIN, agg_exprs
    )
    stack_args = ", ".join(
        f"{budget}, count_{budget}, jobs_{budget}" for budget in budgets
    )
    stack_expr = f"stack({len(budgets)}, {stack_args}) AS (budget_minutes, destination_count, jobs_reached)"
    return (
        complete_cell_scenarios(cells, origin_totals)
        .fillna(0)
        .selectExpr("grid_id", "scenario", stack_expr)
    )


def decayed_job_access(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    half_life: float = HALF_LIFE_MINUTES,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Score job access with exponential decay, halving a job's weight for every ``half_life`` minutes of travel."""
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    measures = {
        "decayed_jobs": "jobs_total",
        "decayed_jobs_over_40k": "jobs_over_40k_total",
    }
    cells = study.hexes(*measures.values())
    pairs = attach_destinations(
        get_fastest_pairs(study.matrices()), cells, measures.values()
    )
    agg_exprs = {
        name: f"sum({_decay_sql(half_life)} * {jobs_col})"
        for name, jobs_col in measures.items()
    }
    return complete_cell_scenarios(cells, summarize(pairs, ORIGIN, agg_exprs)).fillna(0)


def competitive_job_access(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Divide each hex's jobs by the workers who can reach it, then sum the ratios over each origin's destinations."""
    study = Study(spark, data_dir, study_dir)
    cells = study.hexes("jobs_total", "workers_16_plus_total AS workers")
    pairs = materialize(
        attach_origins(
            study.inputs.matrices().select(*PAIR).distinct(), cells, ["workers"]
        )
    )
    demand = summarize(
        pairs, ["scenario", "to_id"], {"competitors": "sum(workers)"}
    ).filter("competitors > 0")
    supply = materialize(attach_destinations(demand, cells, ["jobs_total"]))
    agg_exprs = {"jobs_per_worker": "sum(jobs_total / competitors)"}
    return complete_cell_scenarios(
        cells, summarize(pairs.join(supply, ["scenario", "to_id"]), ORIGIN, agg_exprs)
    ).fillna(0)


def worker_catchments(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Count the workers and car-free households that can reach each destination hex."""
    study = Study(spark, data_dir, study_dir)
    cells = study.hexes(
        "workers_16_plus_total AS workers", "hh_no_car_total AS no_car_households"
    )
    measures = cells.columns[1:]
    pairs = attach_origins(
        study.inputs.matrices().select(*PAIR).distinct(), cells, measures
    )
    catchments = summarize(
        pairs, ["scenario", "to_id"], {"origin_count": "count(*)"} | sum_exprs(measures)
    )
    return complete_cell_scenarios(cells, catchments, "to_id").fillna(0)


def minutes_to_reach_jobs(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    targets: Sequence[int] = (100, 1000, 10000),
    matrix_dir: str | None = None,
) -> DataFrame:
    """Return each hex's minimum travel time to reach each target job count, or null if the target is unreachable."""
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    cells = study.hexes("jobs_total")
    pairs = attach_destinations(
        get_fastest_pairs(study.matrices()), cells, ["jobs_total"]
    )
    # Pre-aggregate so each window partition has one row per distinct travel time, regardless of the number of pairs.
    cumulative_jobs = summarize(
        pairs, [*ORIGIN, "minutes"], sum_exprs(["jobs_total"])
    ).selectExpr(
        "*",
        f"sum(jobs_total) OVER (PARTITION BY {', '.join(ORIGIN)} ORDER BY minutes) AS jobs_so_far",
    )
    agg_exprs = {
        f"minutes_to_{n}": f"min(minutes) FILTER (WHERE jobs_so_far >= {n - ROUNDING_TOLERANCE}D)"
        for n in targets
    }
    return complete_cell_scenarios(cells, summarize(cumulative_jobs, ORIGIN, agg_exprs))


def minutes_to_job_centre(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    min_jobs: float = JOB_RICH_THRESHOLD,
) -> DataFrame:
    """Compute each hex's shortest travel time to a job-rich hex, chaining trips to extend beyond the matrix cutoff."""
    study = Study(spark, data_dir, study_dir)
    cells = study.hexes(
        f"jobs_total >= {min_jobs - ROUNDING_TOLERANCE}D AS rich",
        *alias_exprs(BBOX_CENTRE),
    )
    cells = assign_row_ids(
        cells, "number", [z_order("floor(x)", "floor(y)"), "grid_id"]
    )
    # Offset node IDs so each scenario's graph uses a disjoint range.
    offset = f"shiftleft(array_position(array{tuple(SCENARIOS)!r}, scenario), 40)"
    nodes = explode_scenarios(cells).selectExpr(
        "scenario", "grid_id AS from_id", "rich", f"{offset} + number AS node"
    )
    edges = study.inputs.matrices().filter("travel_time >= 0")
    edges = attach_destinations(
        attach_origins(edges, cells.filter("NOT rich"), ["number AS origin"]),
        cells,
        ["number"],
    )
    reversed_edges = edges.selectExpr(
        f"{offset} + number AS node",
        f"{offset} + origin AS next_node",
        "travel_time step_cost",
    )
    source_nodes = nodes.filter("rich").selectExpr("0 AS walk", "node", "0 AS cost")
    travel_times = find_shortest_paths_by_region(
        source_nodes, materialize(reversed_edges)
    ).join(nodes, "node")
    return complete_cell_scenarios(
        cells, travel_times.selectExpr(*ORIGIN, "cost AS minutes")
    )


def balance_commute_flows(
    spark: SparkSession, data_dir: str, study_dir: str | None = None, passes: int = 20
) -> DataFrame:
    """Estimate commuter flows between hexes, seeded by car travel time decay and balanced to worker and job totals."""
    study = Study(spark, data_dir, study_dir)
    cells = study.hexes("workers_16_plus_total AS from_total", "jobs_total AS to_total")
    trips = get_fastest_pairs(study.inputs.matrices(["car"]))
    trips = trips.selectExpr(
        "from_id", "to_id", f"{_decay_sql(HALF_LIFE_MINUTES)} AS seed"
    )
    trips = attach_origins(trips, cells.filter("from_total > 0"), ["from_total"])
    trips = attach_destinations(trips, cells.filter("to_total > 0"), ["to_total"])
    return balance_flows(trips, passes).withColumnRenamed("flow", "commuters")


def _decay_sql(half_life: float) -> str:
    return f"pow(0.5D, minutes / {float(half_life)!r}D)"
