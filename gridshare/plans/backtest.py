"""Backtest of the apportionment weights at block level, where the actual counts are known."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.apportion import (
    add_land_use_category,
    build_footprint_sites,
    aggregate_sites,
    split_area_by_use,
)
from gridshare.operators.geometry import with_area
from gridshare.operators.groups import summarize, sum_exprs
from gridshare.operators.zones import zone_key_sql
from gridshare.plans.study import Study
from gridshare.settings import BLOCK_GROUP, COUNTY, DEFAULT_SETTINGS, StudySettings

# Area columns used as weights by each apportionment method, in order of preference.
METHODS = {
    "block_area": ("area_sqm",),
    "footprint_area": ("building_area_sqm",),
    "land_use": ("matching_area_sqm", "used_area_sqm", "building_area_sqm"),
}

# The GEOID format limits a block group to 1,000 blocks, so this window needs no skew handling.
_BLOCK_GROUP_WINDOW = (
    f"OVER (PARTITION BY {zone_key_sql('geoid', BLOCK_GROUP)}, measure)"
)


def backtest_apportionment(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum population and jobs by block group, apportion them back to blocks with each method, and measure the error.

    Returns RMSE and MAE per county, measure and method. Land-use weights justify their cost if they outperform the
    block area and footprint area baselines. Blocks with a null actual count are excluded.
    """
    study = Study(spark, data_dir, study_dir, settings)
    area_cols = ["res_area_sqm", "job_area_sqm", "used_area_sqm", "building_area_sqm"]
    site_groups = add_land_use_category(
        aggregate_sites(build_footprint_sites(study.tagged_footprints())),
        study.dictionary,
    )
    area_by_use = split_area_by_use(
        site_groups, "building_area_sqm", study.settings.mixed_use_res_percent
    )
    blocks = (
        study.blocks.join(
            summarize(
                area_by_use, ["census_block_geoid AS geoid"], sum_exprs(area_cols)
            ),
            "geoid",
            "left",
        )
        .join(
            with_area(study.inputs.table("block_shapes")).drop("shape"), "geoid", "left"
        )
        .fillna(0, ["area_sqm", *area_cols])
    )
    stack_args = "'pop_total', double(pop_total), res_area_sqm, 'jobs_total', double(jobs_total), job_area_sqm"
    actuals = blocks.selectExpr(
        "*", f"stack(2, {stack_args}) AS (measure, actual, matching_area_sqm)"
    )
    errors = actuals.filter("actual IS NOT NULL").selectExpr(
        f"{zone_key_sql('geoid', COUNTY)} AS county",
        "measure",
        *(
            f"sum(actual) {_BLOCK_GROUP_WINDOW} * {_share(weight_cols)} - actual AS {method}"
            for method, weight_cols in METHODS.items()
        ),
    )
    return summarize(
        errors.unpivot(["county", "measure"], list(METHODS), "method", "error"),
        ["county", "measure", "method"],
        {
            "block_count": "count(*)",
            "rmse": "sqrt(avg(error * error))",
            "mae": "avg(abs(error))",
        },
    )


def _share(weight_cols: tuple[str, ...]) -> str:
    """Build SQL for a block's share of its group, using the first column with a positive total or an equal split."""
    cases = " ".join(
        f"WHEN sum({col}) {_BLOCK_GROUP_WINDOW} > 0 THEN {col} / sum({col}) {_BLOCK_GROUP_WINDOW}"
        for col in weight_cols
    )
    return f"CASE {cases} ELSE 1 / count(*) {_BLOCK_GROUP_WINDOW} END"
