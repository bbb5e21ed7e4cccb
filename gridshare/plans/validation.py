"""Data quality jobs that validate input data before a study uses it."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import IS_NON_EMPTY, area, is_self_crossing
from gridshare.operators.access import (
    attach_destinations,
    attach_origins,
    complete_scenarios,
    explode_scenarios,
)
from gridshare.operators.groups import summarize, sum_exprs
from gridshare.operators.zones import SURVEY_GEOID
from gridshare.settings import INCOME_MEASURES, MATRIX_CUTOFF_MINUTES, SURVEY_MEASURES
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import union_all, write_table

# Maps each survey total to its component measures.
SUBTOTALS = {
    "households_total": ("hh_no_car_total",),
    "pop_25_plus_total": ("bachelors_plus_total",),
    "workers_16_plus_total": (
        "drove_alone_total",
        "carpooled_total",
        "took_transit_total",
        "worked_from_home_total",
    ),
}
ZERO_AREA_SQM = 1e-6
INVALID_TIME_CONDITION = (
    f"coalesce(travel_time NOT BETWEEN 0 AND {MATRIX_CUTOFF_MINUTES}, true)"
)


def validate_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write estimates that are null, negative, fractional or below their components' sum to ``survey_findings``."""
    stack_rows = []
    for measure, codes in SURVEY_MEASURES.items():
        terms = [
            f"coalesce({code}, 0)"
            for component in SUBTOTALS.get(measure, ())
            for code in SURVEY_MEASURES[component]
        ]
        component_sum = " + ".join(terms) or "double(NULL)"
        stack_rows += [
            f"'{code}', {code}, {measure not in INCOME_MEASURES}, {component_sum}"
            for code in codes
        ]
    rules = {
        "missing": "value IS NULL",
        "negative": "value < 0",
        "fractional": "is_count AND value != rint(value)",
        "exceeded": "value < parts",
    }
    checks = ", ".join(f"'{rule}', {condition}" for rule, condition in rules.items())
    findings = (
        Inputs(spark, data_dir)
        .table("survey_groups")
        .selectExpr(
            f"{SURVEY_GEOID} AS geoid",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, value, is_count, parts)",
        )
        .selectExpr(
            "geoid",
            "column_name",
            f"stack({len(rules)}, {checks}) AS (rule, broken)",
            "value",
        )
        .filter("broken")
        .drop("broken")
    )
    return write_table(findings, f"{output_folder(spark, output_dir)}/survey_findings")


def validate_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write null, empty, self-intersecting and zero-area geometries from all layers to ``shape_quarantine``."""
    fault_expr = f"""CASE WHEN shape IS NULL THEN 'missing'
                     WHEN NOT {IS_NON_EMPTY} THEN 'empty'
                     WHEN self_crossing THEN 'self_crossing'
                     WHEN area_sqm < {ZERO_AREA_SQM}D THEN 'zero_area' END"""
    layers = Inputs(spark, data_dir).layers()
    checked = layers.withColumns(
        {"area_sqm": area("shape"), "self_crossing": is_self_crossing("shape")}
    )
    invalid = checked.selectExpr(
        "layer", "feature_id", f"{fault_expr} AS fault", "shape"
    ).filter("fault IS NOT NULL")
    return write_table(
        invalid, f"{output_folder(spark, output_dir)}/shape_quarantine"
    ).drop("shape")


def validate_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each matrix's duplicates, unknown hexes, invalid travel times, one-way pairs and missing origins.

    Rows with an unknown hex or an invalid travel time are written to ``matrix_findings``.
    """
    inputs = Inputs(spark, data_dir)
    matrices = inputs.matrices()
    grid = inputs.table("hex_grid").select("grid_id")
    write_table(
        _find_invalid_rows(matrices, grid),
        f"{output_folder(spark, output_dir)}/matrix_findings",
    )
    agg_exprs = {
        "row_count": "sum(rows_out)",
        "pair_count": "sum(pairs_out)",
        "unknown_origin_rows": "sum(rows_out) FILTER (WHERE known IS NULL)",
        "unknown_destination_rows": "sum(rows_in) FILTER (WHERE known IS NULL)",
        "bad_time_rows": "sum(bad_rows)",
        "one_way_pairs": "sum(one_way_out)",
        "origins_without_self": "count_if(rows_out > 0 AND self_pairs = 0)",
        "absent_origins": "count_if(known = 1 AND coalesce(rows_out, 0) = 0)",
    }
    return complete_scenarios(
        summarize(_count_pairs_by_id(matrices, grid), ["scenario"], agg_exprs)
    ).fillna(0)


def _find_invalid_rows(matrices: DataFrame, grid: DataFrame) -> DataFrame:
    joined = attach_origins(matrices, grid, ["true AS known_origin"], "left")
    joined = attach_destinations(joined, grid, ["true AS known_destination"], "left")
    return joined.selectExpr(
        *matrices.columns,
        "known_origin IS NULL AS unknown_origin",
        "known_destination IS NULL AS unknown_destination",
        f"{INVALID_TIME_CONDITION} AS bad_time",
    ).filter("unknown_origin OR unknown_destination OR bad_time")


def _count_pairs_by_id(matrices: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute outbound and inbound counts per scenario and grid ID.

    Grouping each pair with its reverse finds one-way pairs without a self-join.
    """
    undirected_pairs = summarize(
        matrices,
        [
            "scenario",
            "least(from_id, to_id) AS low",
            "greatest(from_id, to_id) AS high",
        ],
        {
            "up": "count_if(from_id <= to_id)",
            "down": "count_if(from_id >= to_id)",
            "bad": f"count_if({INVALID_TIME_CONDITION})",
        },
    )
    endpoints = undirected_pairs.selectExpr(
        "scenario",
        "int(low = high) AS self_pairs",
        "stack(2, low, up, down, bad, nullif(high, low), down, up, 0L) AS (grid_id, rows_out, rows_in, bad_rows)",
    ).filter("grid_id IS NOT NULL")
    endpoints = endpoints.selectExpr(
        "*",
        "int(rows_out > 0) AS pairs_out",
        "int(rows_out > 0 AND rows_in = 0) AS one_way_out",
    )
    counts = union_all(
        [endpoints, explode_scenarios(grid.selectExpr("grid_id", "1 AS known"))]
    )
    group_keys = ["scenario", "grid_id"]
    return summarize(
        counts,
        group_keys,
        sum_exprs(name for name in counts.columns if name not in group_keys),
    )
