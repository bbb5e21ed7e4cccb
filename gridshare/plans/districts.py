"""Jobs for neighbourhood statistics, spatial clustering and districting on the hex grid."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import BBOX_CENTRE
from gridshare.operators.clusters import group_touching_shapes
from gridshare.operators.districts import POPULATION_TOLERANCE, form_districts
from gridshare.operators.groups import (
    attach_totals,
    join_groups,
    alias_exprs,
    with_group_aggregates,
    summarize,
    sum_exprs,
)
from gridshare.operators.spatial import (
    find_pairs_within_distance,
    find_touching_pairs,
    with_canonical_key,
)
from gridshare.plans.study import Study
from gridshare.settings import JOB_RICH_THRESHOLD, ROUNDING_TOLERANCE
from gridshare.sources.tables import materialize

# Critical z-score for a two-tailed test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def jobs_housing_balance(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    radius: float = 1500.0,
) -> DataFrame:
    """Compute the ratio of jobs to households within ``radius`` metres of each hex to identify imbalanced areas."""
    hexes = Study(spark, data_dir, study_dir).hexes(
        *alias_exprs(BBOX_CENTRE), "jobs_total", "households_total"
    )
    agg_exprs = {
        "cell_count": "count(*)",
        "nearby_jobs": "sum(jobs_total)",
        "nearby_households": "sum(households_total)",
    }
    pairs = find_pairs_within_distance(
        summarize(hexes, ["x", "y"], agg_exprs), radius, 2 * radius
    )
    nearby_totals = summarize(
        pairs, ["a.x AS x", "a.y AS y"], {name: f"sum(b.{name})" for name in agg_exprs}
    )
    return join_groups(hexes, nearby_totals, ["x", "y"]).selectExpr(
        "grid_id",
        *agg_exprs,
        "coalesce(try_divide(nearby_jobs, nearby_households), 0D) AS jobs_per_household",
    )


def access_hot_spots(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Find hot and cold spots in the car-transit access gap using Getis-Ord Gi* over adjacent hexes."""
    hexes = (
        Study(spark, data_dir, study_dir)
        .job_access(["shape"])
        .filter("modal_gap IS NOT NULL")
    )
    hexes = with_canonical_key(hexes.select("grid_id", "shape", "modal_gap"), "grid_id")
    shape_totals = summarize(
        hexes, ["original AS neighbour"], {"k": "count(*)", "gaps": "sum(modal_gap)"}
    )
    pairs = find_touching_pairs(hexes.filter("grid_id = original"), "grid_id")
    neighbours = pairs.selectExpr(
        "stack(2, grid_id_a, grid_id_b, grid_id_b, grid_id_a) AS (original, neighbour)"
    )
    neighbourhoods = neighbours.join(shape_totals, "neighbour").unionByName(
        shape_totals.selectExpr("*", "neighbour AS original")
    )
    local_stats = hexes.select("grid_id", "original").join(
        summarize(neighbourhoods, ["original"], sum_exprs(["k", "gaps"])), "original"
    )
    global_stats = summarize(
        hexes,
        [],
        {
            "n": "count(*)",
            "mean": "avg(modal_gap)",
            "deviation": "stddev_pop(modal_gap)",
        },
    )
    return attach_totals(local_stats, global_stats).selectExpr(
        "grid_id",
        "int(k) AS neighbour_count",
        "try_divide(gaps - k * mean, deviation * sqrt(try_divide(double(k) * (n - k), n - 1))) AS z_score",
        f"""CASE WHEN z_score > {SIGNIFICANT_Z}D THEN 'hot'
                 WHEN z_score < -{SIGNIFICANT_Z}D THEN 'cold'
                 ELSE 'neither' END AS spot""",
    )


def job_centres(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    min_jobs: float = JOB_RICH_THRESHOLD,
) -> DataFrame:
    """Cluster adjacent job-rich hexes into employment centres and add each centre's cell count and job total."""
    hexes = Study(spark, data_dir, study_dir).hexes("jobs_total", "shape")
    job_rich_hexes = hexes.filter(f"jobs_total >= {min_jobs - ROUNDING_TOLERANCE}D")
    centres = materialize(group_touching_shapes(job_rich_hexes, "grid_id", "centre_id"))
    return with_group_aggregates(
        centres,
        ["centre_id"],
        {"centre_cells": "count(*)", "centre_jobs": "sum(jobs_total)"},
    )


def build_service_districts(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    target_population: int = 5000,
    metres_per_doubling: float = 500.0,
) -> DataFrame:
    """Assign each hex to a contiguous, compact district of about ``target_population`` people with similar job access.

    When choosing splits, a doubling of job access between two hexes counts as ``metres_per_doubling`` of distance.
    Each row also includes its district's size and population-weighted mean access by car and by transit.
    ``balanced`` is false if the district is still more than 20% from the target after rebalancing.
    """
    hexes = Study(spark, data_dir, study_dir).job_access(
        ["shape", "pop_total", *alias_exprs(BBOX_CENTRE)]
    )
    log_access_expr = (
        "(log2(1 + greatest(car_jobs, 0)) + log2(1 + greatest(transit_jobs, 0))) / 2"
    )
    feature_exprs = [
        "pop_total AS population",
        "car_jobs",
        "transit_jobs",
        f"{metres_per_doubling}D * {log_access_expr} AS trait",
    ]
    hexes = with_canonical_key(
        hexes.selectExpr("grid_id", "shape", "x", "y", *feature_exprs), "grid_id"
    )
    duplicates = hexes.filter("grid_id != original").select("grid_id", "original")
    edges = materialize(
        find_touching_pairs(hexes.filter("grid_id = original"), "grid_id")
        .union(duplicates)
        .toDF("a", "b")
    )

    districts = form_districts(
        hexes.drop("shape", "original"), edges, target_population
    )
    assignments = districts.selectExpr(
        "grid_id", "district_id", "population AS pop_total", "car_jobs", "transit_jobs"
    )
    size_aggs = {"district_cells": "count(*)", "district_population": "sum(pop_total)"}
    weighted_access_aggs = {
        mode: f"sum(pop_total * {mode}_jobs)" for mode in ("car", "transit")
    }
    return with_group_aggregates(
        materialize(assignments), ["district_id"], size_aggs | weighted_access_aggs
    ).selectExpr(
        *assignments.columns,
        *size_aggs,
        *(
            f"try_divide({mode}, district_population) AS district_{mode}_mean"
            for mode in weighted_access_aggs
        ),
        f"abs(district_population - {target_population}) <= {POPULATION_TOLERANCE * target_population} AS balanced",
    )
