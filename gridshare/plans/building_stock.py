"""Jobs that profile the footprint layer to check data quality before its areas are used."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import IS_NON_EMPTY
from gridshare.operators.geometry import with_area, with_interior_point
from gridshare.operators.groups import attach_totals, join_groups, summarize
from gridshare.operators.ordering import top_n_per_group, running_totals
from gridshare.operators.spatial import point_in_polygon_join
from gridshare.operators.zones import SURVEY_GEOID, zone_key_sql
from gridshare.settings import COUNTY
from gridshare.sources.inputs import Inputs


def hex_building_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the building count, total and largest footprint area, and building coverage ratio per grid cell."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.table("hex_grid")
    points = with_interior_point(inputs.table("footprints")).select(
        "objectid", "area_sqm", "x", "y"
    )
    stats = summarize(
        point_in_polygon_join(points, grid),
        ["grid_id"],
        {
            "footprint_count": "count(*)",
            "built_area_sqm": "sum(area_sqm)",
            "largest_area_sqm": "max(area_sqm)",
        },
    )
    cells = (
        with_area(grid, "hex_sqm")
        .join(stats, "grid_id", "left")
        .fillna(0, ["footprint_count", "built_area_sqm"])
    )
    return cells.selectExpr(
        *stats.columns, "try_divide(built_area_sqm, hex_sqm) AS built_share"
    )


def block_group_building_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare building area with households per supplier-reported block group to detect sparse or inflated footprints.

    The median is exact and computed by rank, so no group has to fit in a single task.
    """
    inputs = Inputs(spark, data_dir)
    area_counts = summarize(
        with_area(inputs.table("footprints")),
        ["blockgroupid", "area_sqm"],
        {"copies": "count(*)"},
    )
    ranked = running_totals(
        area_counts, ["blockgroupid"], ["area_sqm"], "if(area_sqm IS NULL, 0L, copies)"
    )
    is_median_row = "2 * weight_before <= weight_total AND weight_total <= 2 * (weight_before + copies)"
    agg_exprs = {
        "footprint_count": "sum(copies)",
        "total_area_sqm": "sum(area_sqm * copies)",
        "median_area_sqm": f"avg(area_sqm) FILTER (WHERE {is_median_row})",
    }
    survey = inputs.table("survey_groups")
    households = survey.selectExpr(
        f"{SURVEY_GEOID} AS blockgroupid", "b25044_001e AS households"
    )
    groups = summarize(ranked, ["blockgroupid"], agg_exprs).join(
        households, "blockgroupid", "left"
    )
    return groups.selectExpr(
        "*",
        "if(households > 0, total_area_sqm / households, NULL) AS area_per_household",
    )


def approx_footprint_area_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 footprint area per supplier-reported county using mergeable sketches."""
    areas = with_area(Inputs(spark, data_dir).table("footprints")).filter(
        "area_sqm > 0"
    )
    quantiles_expr = (
        f"percentile_approx(area_sqm, array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    )
    county_expr = f"{zone_key_sql('blockgroupid', COUNTY)} AS county"
    return summarize(
        areas, [county_expr], {"footprint_count": "count(*)", "q": quantiles_expr}
    ).selectExpr(
        "county", "footprint_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def find_overrepresented_block_groups(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find supplier-reported block groups with an outsized share of footprints, which often indicates a default code.

    Counts are exact because partial aggregation of one narrow column before the shuffle costs no more than a sketch.
    """
    tagged = (
        Inputs(spark, data_dir).table("footprints").filter("blockgroupid IS NOT NULL")
    )
    counts = summarize(tagged, ["blockgroupid"], {"estimated_count": "count(*)"})
    counts_with_total = attach_totals(
        counts, summarize(counts, [], {"tagged_total": "sum(estimated_count)"})
    )
    return counts_with_total.filter(
        f"100 * estimated_count >= {float(min_percent)!r}D * tagged_total"
    )


def sample_footprints_for_review(
    spark: SparkSession, data_dir: str, per_group: int = 5, seed: int = 2025
) -> DataFrame:
    """Sample footprints for manual review, stratified by supplier-reported block group, with sampling weights.

    Rows are selected by a seeded hash of the ID, so the sample is deterministic regardless of row order.
    """
    eligible = (
        Inputs(spark, data_dir)
        .table("footprints")
        .filter(IS_NON_EMPTY)
        .select("blockgroupid", "objectid")
    )
    sample = top_n_per_group(
        eligible,
        ["blockgroupid"],
        [f"xxhash64({seed}, objectid)", "objectid"],
        per_group,
        "draw",
    )
    group_sizes = summarize(eligible, ["blockgroupid"], {"group_size": "count(*)"})
    return join_groups(sample, group_sizes, ["blockgroupid"]).selectExpr(
        "blockgroupid",
        "draw",
        "objectid",
        "group_size",
        f"group_size / least(group_size, {per_group}) AS weight",
    )
