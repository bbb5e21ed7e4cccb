"""Jobs that process the land-use layer."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import VERTEX_COUNT
from gridshare.operators.apportion import add_land_use_category, split_area_by_use
from gridshare.operators.clusters import group_touching_shapes
from gridshare.operators.geometry import dissolve, with_area
from gridshare.operators.groups import (
    with_group_aggregates,
    summarize,
    sum_or_zero_exprs,
)
from gridshare.operators.redrawing import MAX_VERTICES, subdivide
from gridshare.operators.spatial import (
    compute_overlap_areas,
    compute_self_overlap_areas,
)
from gridshare.settings import SLIVER_SQM
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import materialize, stage, write_table


def classify_land_use(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the category, residential area and employment area of each land-use label, including unknown labels.

    The validated dictionary is written to ``landuse_category_dict``.
    """
    inputs = Inputs(spark, data_dir)
    dictionary = write_table(
        inputs.dictionary(), f"{output_folder(spark, output_dir)}/landuse_category_dict"
    )
    label_aggs = {"polygon_count": "count(*)"} | sum_or_zero_exprs(["area_sqm"])
    label_totals = summarize(
        with_area(inputs.table("land_use")), ["desc2020 AS landuse"], label_aggs
    )
    return split_area_by_use(
        add_land_use_category(label_totals, dictionary), "area_sqm"
    ).select(
        "landuse",
        "known",
        "category",
        "polygon_count",
        "area_sqm",
        "res_area_sqm",
        "job_area_sqm",
    )


def subdivide_land_use(
    spark: SparkSession, data_dir: str, max_vertices: int = MAX_VERTICES
) -> DataFrame:
    """Subdivide land-use polygons for tools that handle high vertex counts poorly, and return each polygon's pieces.

    The pieces are also staged, one per row, in the session table ``landuse_subdivided``.
    """
    pieces = with_area(
        subdivide(Inputs(spark, data_dir).table("land_use"), max_vertices)
    )
    polygon_aggs = {
        "pieces": "sort_array(collect_list(shape))",
        "piece_count": "int(count(*))",
        "max_vertices": f"max({VERTEX_COUNT})",
        "area_sqm": "sum(area_sqm)",
    }
    return materialize(
        summarize(
            stage(pieces, "landuse_subdivided"), ["objectid", "desc2020"], polygon_aggs
        )
    )


def dissolve_study_area(
    spark: SparkSession, data_dir: str, tile_size: float = 1000.0
) -> DataFrame:
    """Dissolve all land-use polygons into the study area, with one geometry per square tile to limit row size."""
    tiles = with_area(dissolve(Inputs(spark, data_dir).table("land_use"), tile_size))
    return tiles.filter(f"area_sqm > {SLIVER_SQM}D").select(
        "tile_x", "tile_y", "area_sqm", "shape"
    )


def hex_land_use_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and share of each land-use category per hex. Overlapping polygons are counted separately."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.table("hex_grid")
    land = add_land_use_category(
        inputs.table("land_use").selectExpr("desc2020 AS landuse", "shape"),
        inputs.dictionary(),
    )
    overlaps = compute_overlap_areas(grid, land.select("category", "shape")).filter(
        f"overlap_sqm > {SLIVER_SQM}D"
    )
    return overlaps.join(
        with_area(grid, "hex_sqm").drop("shape"), "grid_id"
    ).selectExpr(
        "grid_id",
        "category",
        "overlap_sqm AS area_sqm",
        "try_divide(overlap_sqm, hex_sqm) AS share",
    )


def land_use_overlaps(
    spark: SparkSession, data_dir: str, min_sqm: float = 10.0
) -> DataFrame:
    """Find overlapping polygon pairs, where a building's label depends only on the tie-breaking rule."""
    overlaps = compute_self_overlap_areas(
        Inputs(spark, data_dir).table("land_use"), "objectid"
    )
    return overlaps.filter(f"overlap_sqm > {float(min_sqm)!r}D").selectExpr(
        "objectid_a",
        "objectid_b",
        "overlap_sqm",
        "desc2020_a <=> desc2020_b AS same_label",
    )


def land_use_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching polygons with the same label into connected components, each identified by its minimum id."""
    labelled = Inputs(spark, data_dir).table("land_use").filter("desc2020 IS NOT NULL")
    patches = group_touching_shapes(labelled, "objectid", "patch_id", same=["desc2020"])
    return with_group_aggregates(
        materialize(patches), ["patch_id"], {"patch_size": "count(*)"}
    )
