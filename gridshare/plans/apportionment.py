"""Jobs that apportion population and employment from blocks to buildings and aggregate them to grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.operators.apportion import (
    add_land_use_category,
    fill_weights,
    build_footprint_sites,
    aggregate_sites,
    allocate_to_sites,
    add_site_weights,
)
from gridshare.operators.geometry import with_area
from gridshare.operators.groups import (
    find_hot_keys,
    alias_exprs,
    summarize,
    sum_or_zero_exprs,
)
from gridshare.operators.ordering import running_totals
from gridshare.operators.placement import format_hex_table
from gridshare.operators.spatial import (
    compute_overlap_areas,
    explode_grid_ids,
    zonal_sum,
)
from gridshare.operators.tiling import cell_index
from gridshare.operators.zones import zone_key_sql
from gridshare.plans.study import Study
from gridshare.session import sparing_disk
from gridshare.settings import (
    COUNTY,
    DEFAULT_SETTINGS,
    HEADLINE_MEASURES,
    SLIVER_SQM,
    StudySettings,
)
from gridshare.sources.files import output_folder
from gridshare.sources.tables import materialize, write_table


def enrich_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add area, land use and containing block to each footprint and write ``buildings_enriched``."""
    enriched = Study(spark, data_dir).enriched_footprints()
    return write_table(
        enriched, f"{output_folder(spark, output_dir)}/buildings_enriched"
    )


def building_weights(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each building's share of its block's residents and jobs.

    Tier 1 weights by area with matching land use, tier 2 by area on any used land, and tier 3 by all building area.
    Each block uses the first tier in which it has area. Blocks with no area fall into tier 4 and have no weights.
    """
    study = Study(spark, data_dir, study_dir, settings)
    return study.weigh(
        build_footprint_sites(study.tagged_footprints().drop("x", "y"))
    ).select(
        "objectid",
        "census_block_geoid",
        "landuse",
        "category",
        "building_area_sqm",
        "res_tier",
        "job_tier",
        "res_weight",
        "job_weight",
    )


def apportion_to_buildings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apportion block measures to buildings, falling back to the block outline, and write ``buildings_apportioned``."""
    with sparing_disk(spark):
        buildings = Study(spark, data_dir, settings=settings).buildings()
        return write_table(
            buildings, f"{output_folder(spark, output_dir)}/buildings_apportioned"
        )


def apportion_to_hexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum building measures per hex in the study area, derive rates and write ``hex_apportioned``."""
    hexes = format_hex_table(Study(spark, data_dir, settings=settings).hex_totals())
    return write_table(hexes, f"{output_folder(spark, output_dir)}/hex_apportioned")


def hex_median_income(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate each hex's income as the median of block group medians, weighted by their households in the hex.

    The weighted median is the lowest value whose cumulative household share is at least half. It is not additive,
    so the hex table omits it. ``households_with_income`` counts the hex's households whose block group reports an
    income, and ``reported_share`` is their fraction of all households in the hex.
    """
    return compute_median_incomes(Study(spark, data_dir, study_dir, settings))


def compute_median_incomes(study: Study) -> DataFrame:
    """Compute the ``hex_median_income`` result for an existing study."""
    reported_expr = "sum(if(expected_median_income > 0 AND households_total > 0, households_total, 0D))"
    household_aggs = {
        "households_total": "sum(households_total)",
        "reported": reported_expr,
    }
    income_levels = materialize(
        summarize(
            study.hex_shares, ["grid_id", "expected_median_income"], household_aggs
        )
    )
    ranked = running_totals(
        income_levels, ["grid_id"], ["expected_median_income"], "reported"
    )
    reaches_median = (
        "reported > 0 AND weight_before + reported >= (0.5 - 1e-9) * weight_total"
    )
    hex_aggs = {
        "households_total": "sum(households_total)",
        "reported_share": "try_divide(sum(reported), sum(households_total))",
        "expected_median_income": f"min(expected_median_income) FILTER (WHERE {reaches_median})",
        "households_with_income": "sum(reported)",
    }
    hexes = study.study_cells.select("grid_id").join(
        summarize(ranked, ["grid_id"], hex_aggs), "grid_id", "left"
    )
    return hexes.fillna(0, ["households_total", "households_with_income"])


def block_hex_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each block's resident and job shares per hex, so new block data maps to the grid with an equi-join."""
    study = Study(spark, data_dir, study_dir, settings)
    sites = study.sites(grid=True, block_outlines=study.inputs.table("block_shapes"))
    weighted = fill_weights(study.weigh(aggregate_sites(sites, ["grid_ids"])))
    shares = summarize(
        explode_grid_ids(weighted),
        ["census_block_geoid AS geoid", "grid_id"],
        {
            "point_count": "sum(row_count)",
            "res_share": "sum(res_weight)",
            "job_share": "sum(job_weight)",
        },
    )
    crosswalk = shares.join(study.study_cells, "grid_id", "left_semi").select(
        *shares.columns
    )
    return write_table(
        crosswalk, f"{output_folder(spark, output_dir)}/block_hex_crosswalk"
    )


def conserving_hex_totals(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apportion to hexes while preserving totals exactly.

    No block is dropped, and zero-area buildings still split their block's totals. Points on a shared edge go to the
    hex with the lowest ID, and amounts that match no hex are reported under a null ``grid_id``.
    """
    study = Study(spark, data_dir, study_dir, settings)
    shares = study.spread(
        aggregate_sites(study.sites(grid=True), ["get(grid_ids, 0) AS grid_id"]),
        conserve=True,
    )
    return summarize(shares, ["grid_id"], sum_or_zero_exprs(HEADLINE_MEASURES))


def apportion_to_square_grids(
    spark: SparkSession,
    data_dir: str,
    cell_sizes: Sequence[int] = (250, 1000, 4000),
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate building population, households and jobs to square grids for mapping at other resolutions."""
    study = Study(spark, data_dir, study_dir, settings)
    cell_exprs = [
        f"{cell_index(axis, size)} AS {axis}_{size}"
        for size in cell_sizes
        for axis in "xy"
    ]
    stack_args = ", ".join(f"{size}, x_{size}, y_{size}" for size in cell_sizes)
    shares = study.spread(aggregate_sites(study.sites(), cell_exprs)).filter(
        f"x_{cell_sizes[0]} IS NOT NULL"
    )
    return summarize(
        shares.selectExpr(
            "*",
            f"stack({len(cell_sizes)}, {stack_args}) AS (cell_size, cell_x, cell_y)",
        ),
        ["cell_size", "cell_x", "cell_y"],
        sum_or_zero_exprs(["row_count", *HEADLINE_MEASURES]),
    )


def mixed_use_sensitivity(
    spark: SparkSession,
    data_dir: str,
    res_percents: Sequence[int] = (50, 65, 80, 95),
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute hex totals for each assumed residential percentage of mixed-use buildings.

    The spatial join runs once; only the weighting is repeated.
    """
    study = Study(spark, data_dir, study_dir, settings)
    percent_col = F.explode(F.lit(list(res_percents)))
    site_groups = materialize(
        add_land_use_category(
            aggregate_sites(study.sites(grid=True), ["grid_ids"]), study.dictionary
        )
    )
    weighted = add_site_weights(
        site_groups.withColumn("res_percent", percent_col),
        "res_percent",
        by=["res_percent"],
    )
    shares = allocate_to_sites(study.apportioned_blocks, weighted)
    cells = study.study_cells.select("grid_id").withColumn("res_percent", percent_col)
    return zonal_sum(
        explode_grid_ids(shares), cells, ["pop_total", "jobs_total"], ["res_percent"]
    )


def whole_person_allocation(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Round building populations to integers with the largest remainder method, preserving each block's total."""
    return allocate_whole_persons(Study(spark, data_dir, study_dir, settings))


def allocate_whole_persons(study: Study) -> DataFrame:
    """Compute the ``whole_person_allocation`` result. Only hot-key blocks are ranked across multiple tasks."""
    buildings = study.building_rows().filter("pop_total IS NOT NULL")
    buildings = buildings.select("census_block_geoid", "original_id", "pop_total")
    buildings = buildings if study.study_dir else materialize(buildings)
    keys = ["census_block_geoid"]
    agg_exprs = {"block_pop": "sum(pop_total)", "rounded_down": "sum(floor(pop_total))"}
    hot_keys = F.broadcast(
        materialize(find_hot_keys(buildings, keys, agg_exprs).drop("_hot_rows"))
    )
    # Round remainders to nine decimal places so floating-point summation order can't affect the ranking.
    order_by = ["rint((pop_total - floor(pop_total)) * 1e9) DESC", "original_id"]
    non_skewed = buildings.join(hot_keys, keys, "left_anti").selectExpr(
        "*",
        *alias_exprs(
            {
                name: f"{expr} OVER (PARTITION BY {keys[0]})"
                for name, expr in agg_exprs.items()
            }
        ),
        f"row_number() OVER (PARTITION BY {keys[0]} ORDER BY {', '.join(order_by)}) - 1L AS weight_before",
    )
    ranked = (
        running_totals(buildings.join(hot_keys, keys), keys, order_by)
        .drop("weight_total")
        .unionByName(non_skewed)
    )
    return ranked.selectExpr(
        *buildings.columns,
        "bigint(rint(block_pop)) AS block_persons",
        "floor(pop_total) + if(weight_before < block_persons - rounded_down, 1, 0) AS persons",
    )


def totals_by_land_use(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum building area, population, households and jobs by county and land use."""
    return compute_land_use_totals(Study(spark, data_dir, study_dir, settings))


def compute_land_use_totals(study: Study) -> DataFrame:
    """Compute the ``totals_by_land_use`` result for an existing study."""
    return summarize(
        study.land_use_shares(),
        [f"{zone_key_sql('census_block_geoid', COUNTY)} AS county", "landuse"],
        sum_or_zero_exprs(["row_count", "building_area_sqm", *HEADLINE_MEASURES]),
    )


def area_weighted_hex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion population and jobs from blocks to hexes by overlap area only, for regions without footprints."""
    study = Study(spark, data_dir)
    grid = study.inputs.table("hex_grid")
    block_shapes = study.inputs.table("block_shapes")
    blocks = study.blocks.join(
        with_area(block_shapes).filter("area_sqm > 0").drop("shape"), "geoid"
    )
    overlaps = (
        compute_overlap_areas(block_shapes, grid)
        .filter(f"overlap_sqm > {SLIVER_SQM}D")
        .join(blocks, "geoid")
    )
    measures = ["block_count", "pop_total", "jobs_total"]
    overlaps = overlaps.selectExpr(
        "grid_id",
        "1L AS block_count",
        *(f"{name} * (overlap_sqm / area_sqm) AS {name}" for name in measures[1:]),
    )
    return zonal_sum(overlaps, grid.select("grid_id"), measures)
