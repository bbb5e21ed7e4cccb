"""Jobs that prepare travel matrix data: the hex grid, router origins and destinations, and the walking matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.projection import with_lon_lat
from gridshare.functions.shapes import BBOX_CENTRE, IS_NON_EMPTY
from gridshare.operators.groups import alias_exprs, summarize
from gridshare.operators.hexagons import generate_covering_hexagons
from gridshare.operators.routing import extract_ring_edges, find_shortest_walks
from gridshare.operators.spatial import explode_grid_ids
from gridshare.plans.study import Study
from gridshare.settings import (
    DEFAULT_SETTINGS,
    MATRIX_CUTOFF_MINUTES,
    SRID,
    StudySettings,
)
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import materialize, union_with_label, write_table

# Maps each end of a commute to the measure that weights its centroid within a hex.
TRIP_ENDS = {"origin": "pop_total", "destination": "jobs_total"}

# Floating-point tolerance in metres when converting walking distance to whole minutes.
WALK_TOLERANCE = 1e-6


def build_hex_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: float = 240.0,
    height: float = 208.0,
) -> DataFrame:
    """Generate unclipped hexagons that intersect land use, and write them as the study input ``hex_grid.parquet``."""
    cells = generate_covering_hexagons(
        Inputs(spark, data_dir).table("land_use"), width, height
    )
    return write_table(
        cells, Inputs(spark, output_folder(spark, output_dir)).path("hex_grid")
    )


def export_router_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    srid: int = SRID,
) -> DataFrame:
    """Write each hex's trip ends, in longitude and latitude, to ``router_origins`` and ``router_destinations``.

    Origins are population-weighted centroids and destinations are job-weighted centroids, which may be far from the
    hex centre. If a hex has no residents or no jobs, that trip end falls back to the centre with ``weight`` 0.
    """
    study = Study(spark, data_dir, study_dir, settings)
    output = output_folder(spark, output_dir)
    stack_args = ", ".join(
        f"'{role}', {measure}" for role, measure in TRIP_ENDS.items()
    )
    weighted = explode_grid_ids(study.building_rows(grid=True)).selectExpr(
        "grid_id", "x", "y", f"stack({len(TRIP_ENDS)}, {stack_args}) AS (role, weight)"
    )
    centroid_aggs = {"weight": "sum(weight)"} | {
        axis: f"sum(weight * {axis}) / sum(weight)" for axis in "xy"
    }
    centroids = summarize(
        weighted.filter("weight > 0"), ["grid_id", "role"], centroid_aggs
    )
    hex_centres = study.study_cells.selectExpr(
        "grid_id", *(f"{BBOX_CENTRE[axis]} AS middle_{axis}" for axis in "xy")
    )
    points = (
        hex_centres.withColumn("role", F.explode(F.lit(list(TRIP_ENDS))))
        .join(centroids, ["grid_id", "role"], "left")
        .selectExpr(
            "grid_id",
            "role",
            "weight",
            *(f"coalesce({axis}, middle_{axis}) AS {axis}" for axis in "xy"),
        )
    )
    points = materialize(with_lon_lat(points.fillna(0, ["weight"]), srid))
    points_by_role = {
        role: points.filter(F.col("role") == role).drop("role") for role in TRIP_ENDS
    }
    stored_tables = {
        role: write_table(df, f"{output}/router_{role}s")
        for role, df in points_by_role.items()
    }
    return union_with_label(stored_tables, "role").select(*points.columns)


def route_walking_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_minutes: int = MATRIX_CUTOFF_MINUTES,
    metres_per_minute: float = 60.0,
    tile_size: float = 3600.0,
) -> DataFrame:
    """Find the shortest walks between the middles of hexes, as ``matrix_walk.parquet``, shaped like the other matrices.

    Block borders stand in for streets, and join only where their vertices are equal. A hex is entered at the street
    vertex nearest its middle. Minutes are rounded up. ``tile_size`` is the side in metres of what one search covers.
    """
    if min(metres_per_minute, tile_size) <= 0 or max_minutes < 0:
        raise ValueError(
            "metres_per_minute and tile_size must be positive, and max_minutes must not be negative"
        )
    read_input = Inputs(spark, data_dir).table
    centres = materialize(
        read_input("hex_grid")
        .filter(IS_NON_EMPTY)
        .selectExpr("grid_id AS id", *alias_exprs(BBOX_CENTRE))
    )
    street_edges = materialize(extract_ring_edges(read_input("block_shapes")))
    walks = find_shortest_walks(
        centres,
        street_edges,
        max_minutes * metres_per_minute + WALK_TOLERANCE,
        tile_size,
    )
    minutes_expr = (
        f"int(ceil((distance_m - {WALK_TOLERANCE}D) / double({metres_per_minute})))"
    )
    matrix = walks.selectExpr(
        "from_id", "to_id", f"{minutes_expr} AS travel_time", "distance_m"
    )
    path = Inputs(spark, output_folder(spark, output_dir)).path("matrix_walk")
    return write_table(matrix.filter(f"travel_time <= {max_minutes}"), path)
