"""Audit jobs that detect dropped, double-counted or misallocated counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import IS_NON_EMPTY
from gridshare.operators.apportion import (
    NO_AREA_TIER,
    build_footprint_sites,
    aggregate_sites,
)
from gridshare.operators.audit import audit_conservation, reconcile, worst_first
from gridshare.operators.groups import summarize, sum_exprs, sum_or_zero_exprs
from gridshare.operators.placement import to_points
from gridshare.operators.spatial import GREATEST, TagIndex
from gridshare.operators.zones import (
    CENSUS_GEOID,
    JOBS_GEOID,
    SURVEY_GEOID,
    zone_key_sql,
)
from gridshare.plans.study import Study
from gridshare.settings import (
    BLOCK_GROUP,
    COUNTY,
    DEFAULT_SETTINGS,
    STUDY_COUNTIES,
    StudySettings,
)
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import materialize, union_with_label, write_table


def audit_block_households(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each block group's household count with the sum over its blocks.

    Also writes the flagged groups to ``household_audit``, largest discrepancy first. A group without blocks has a
    null sum and is not flagged.
    """
    study = Study(spark, data_dir)
    audit = materialize(audit_conservation(study.groups, study.apportioned_blocks))
    write_table(
        worst_first(audit), f"{output_folder(spark, output_dir)}/household_audit"
    )
    return audit


def audit_building_households(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List block groups whose building-level household total is mismatched or missing, largest discrepancy first."""
    return compute_building_household_losses(
        Study(spark, data_dir, study_dir, settings)
    )


def compute_building_household_losses(study: Study) -> DataFrame:
    """Compute the ``audit_building_households`` result for an existing study."""
    shares = study.land_use_shares().selectExpr(
        "census_block_geoid AS geoid", "households_total"
    )
    return worst_first(audit_conservation(study.groups, shares, childless=0.0))


def reconcile_totals(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    counties: Sequence[str] = STUDY_COUNTIES,
) -> DataFrame:
    """Reconcile the grid's population and job totals against the census totals for the study counties."""
    study = Study(spark, data_dir, study_dir)
    return reconcile(study.hex_totals(), study.blocks, counties)


def trace_lost_counts(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Break down the difference between hex totals and building totals by county and cause."""
    return compute_lost_counts(Study(spark, data_dir, study_dir, settings))


def compute_lost_counts(study: Study) -> DataFrame:
    """Compute the ``trace_lost_counts`` result for an existing study."""
    location_totals = summarize(
        study.located_shares,
        [
            f"{zone_key_sql('census_block_geoid', COUNTY)} AS county",
            "grid_ids",
            "has_point",
        ],
        sum_or_zero_exprs(["row_count", "pop_total", "jobs_total"]),
    )
    matches = location_totals.selectExpr(
        "*", "explode_outer(grid_ids) AS grid_id"
    ).join(
        study.study_cells.selectExpr("grid_id", "true AS in_study_area"),
        "grid_id",
        "left",
    )
    reason = """CASE WHEN NOT has_point THEN 'no_shape'
                     WHEN size(grid_ids) = 0 THEN 'no_hex'
                     WHEN times_counted = 0 THEN 'outside_study_area'
                     ELSE 'shared_edge' END"""
    return summarize(
        summarize(
            matches, location_totals.columns, {"times_counted": "count(in_study_area)"}
        ).filter("times_counted != 1"),
        ["county", f"{reason} AS reason"],
        {
            "row_count": "sum(row_count)",
            "pop_change": "sum((times_counted - 1) * pop_total)",
            "job_change": "sum((times_counted - 1) * jobs_total)",
        },
    )


def fallback_tier_report(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report the residents and jobs allocated by land use and by each fallback tier, per county."""
    study = Study(spark, data_dir, study_dir, settings)
    weighted = study.weigh(
        aggregate_sites(build_footprint_sites(study.tagged_footprints()))
    )
    tiers = weighted.selectExpr(
        "census_block_geoid AS geoid", "res_tier", "job_tier"
    ).distinct()
    allocations = study.blocks.join(tiers, "geoid", "left").selectExpr(
        f"{zone_key_sql('geoid', COUNTY)} AS county",
        "stack(2, 'residents', res_tier, bigint(pop_total), 'jobs', job_tier, jobs_total) AS (measure, tier, amount)",
    )
    keys = ["county", "measure", f"coalesce(tier, {NO_AREA_TIER}) AS tier"]
    return summarize(
        allocations, keys, {"block_count": "count(*)"} | sum_or_zero_exprs(["amount"])
    )


def audit_block_group_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the footprints in each supplier-reported block group whose location matches, differs or has no block."""
    inputs = Inputs(spark, data_dir)
    index = TagIndex.of({"geoid": (inputs.table("block_shapes"), "geoid", GREATEST)})
    is_match = f"{zone_key_sql('geoid', BLOCK_GROUP)} = blockgroupid"
    agg_exprs = {
        "footprint_count": "count(*)",
        "agreeing": f"count_if({is_match})",
        "disagreeing": f"count(geoid) - count_if({is_match})",
        "unplaced": "count_if(geoid IS NULL)",
    }
    return summarize(
        index.tag(to_points(inputs.table("footprints"))), ["blockgroupid"], agg_exprs
    )


def audit_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zone keys present in one census source but missing from another, with the affected population or jobs."""
    read_table = Inputs(spark, data_dir).table
    blocks = read_table("census_blocks").selectExpr(
        f"{CENSUS_GEOID} AS geoid", "p2_001n AS amount"
    )
    jobs = read_table("workplace_jobs").selectExpr(
        f"{JOBS_GEOID} AS geoid", "double(c000) AS amount"
    )
    survey = read_table("survey_groups").selectExpr(
        f"{SURVEY_GEOID} AS geoid", "b01003_001e AS amount"
    )
    groups = summarize(
        blocks,
        [f"{zone_key_sql('geoid', BLOCK_GROUP)} AS geoid"],
        sum_exprs(["amount"]),
    )
    block_shapes = read_table("block_shapes")
    comparisons = {
        "jobs_without_block": (jobs, blocks),
        "block_without_shape": (blocks, block_shapes.filter(IS_NON_EMPTY)),
        "shape_without_block": (block_shapes.select("geoid"), blocks),
        "group_without_blocks": (survey, groups),
        "group_without_survey": (groups, survey),
    }
    unmatched = {
        problem: left.join(right, "geoid", "left_anti")
        for problem, (left, right) in comparisons.items()
    }
    return union_with_label(unmatched, "problem")
