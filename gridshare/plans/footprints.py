"""Jobs that clean the footprint layer and detect buildings that the study would assign incorrectly."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import BOUNDS, IS_NON_EMPTY, VERTICES
from gridshare.operators.clusters import cluster_points
from gridshare.operators.geometry import with_area, with_interior_point
from gridshare.operators.groups import with_group_aggregates, summarize
from gridshare.operators.ordering import assign_row_ids
from gridshare.operators.redrawing import make_valid, self_crossing
from gridshare.operators.spatial import (
    find_intersecting_pairs,
    with_nearest_polygon,
    filter_points_outside,
    find_touching_pairs_by_bbox,
    filter_multi_zone_candidates,
)
from gridshare.operators.tiling import materialize_trapezoids
from gridshare.settings import CELL_SIZE
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import materialize, write_table

# Cell size in metres for the spatial self-join of footprints: a few buildings wide.
FOOTPRINT_CELL_SIZE = 128.0


def number_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive feature numbers for GIS tools, ordered by block group and footprint id."""
    ids = Inputs(spark, data_dir).table("footprints").select("objectid", "blockgroupid")
    return assign_row_ids(ids, "feature_number", ["blockgroupid", "objectid"]).select(
        *ids.columns, "feature_number"
    )


def repair_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair self-intersecting footprints, whose lobes' signed areas cancel, and report the area before and after."""
    self_intersecting = self_crossing(_read_outlines(spark, data_dir))
    return with_area(
        make_valid(with_area(self_intersecting, "original_area_sqm")),
        "repaired_area_sqm",
    )


def duplicate_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate footprints by vertex set, keeping the lowest id, and return the removed duplicates.

    The cleaned layer is written to ``footprints_deduplicated``. Duplicates have identical bounding boxes, so vertices
    are shuffled and compared only for footprints that share a bounding box.
    """
    footprints = Inputs(spark, data_dir).table("footprints")
    hashed = _read_outlines(spark, data_dir).selectExpr(
        "*", f"xxhash64({', '.join(BOUNDS.values())}) AS box"
    )
    shared_bboxes = materialize(
        hashed.groupBy("box").count().filter("count > 1").select("box")
    )
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates produce the same string.
    dedup_key = f"string(sort_array(array_distinct(transform({VERTICES}, v -> array(v.x + 0D, v.y + 0D)))))"
    candidates = materialize(
        hashed.join(shared_bboxes, "box").selectExpr(
            "objectid", f"{dedup_key} AS corners"
        )
    )
    grouped = with_group_aggregates(
        candidates,
        ["corners"],
        {"kept_objectid": "min(objectid)", "copy_count": "count(*)"},
    )
    output = output_folder(spark, output_dir)
    duplicates = write_table(
        grouped.filter("objectid != kept_objectid").drop("corners"),
        f"{output}/footprints_removed",
    )
    write_table(
        footprints.join(duplicates, "objectid", "left_anti"),
        f"{output}/footprints_deduplicated",
    )
    return duplicates


def touching_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprint pairs that touch or overlap. A building digitized twice is allocated twice the residents."""
    return find_touching_pairs_by_bbox(
        _read_outlines(spark, data_dir), "objectid", FOOTPRINT_CELL_SIZE
    )


def straddling_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprints that intersect multiple blocks. The study assigns each to only one."""
    blocks = materialize_trapezoids(
        Inputs(spark, data_dir).table("block_shapes"), CELL_SIZE
    )
    candidates = filter_multi_zone_candidates(
        _read_outlines(spark, data_dir), "objectid", blocks, "geoid"
    )
    block_aggs = {
        "block_count": "int(count(*))",
        "geoids": "sort_array(collect_list(geoid))",
    }
    return summarize(
        find_intersecting_pairs(candidates, blocks), ["objectid"], block_aggs
    ).filter("block_count > 1")


def nearest_block_for_unmatched_footprints(
    spark: SparkSession, data_dir: str, max_distance: float = 1000.0
) -> DataFrame:
    """Find the nearest block for each footprint that the study drops because its interior point matches no block."""
    blocks = materialize_trapezoids(
        Inputs(spark, data_dir).table("block_shapes"), CELL_SIZE
    )
    unmatched = materialize(
        filter_points_outside(_read_interior_points(spark, data_dir), blocks)
    )
    return with_nearest_polygon(unmatched, blocks, "geoid", max_distance).select(
        "objectid", "geoid", "distance_m"
    )


def settlement_clusters(
    spark: SparkSession, data_dir: str, max_gap: float = 30.0
) -> DataFrame:
    """Group buildings into settlements by single-linkage clustering with a threshold of ``max_gap`` metres."""
    clusters = cluster_points(
        _read_interior_points(spark, data_dir), max_gap + 1e-6
    ).select("objectid", "cluster")
    settlement_aggs = {"settlement_id": "min(objectid)", "settlement_size": "count(*)"}
    return with_group_aggregates(
        materialize(clusters), ["cluster"], settlement_aggs
    ).drop("cluster")


def _read_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .table("footprints")
        .filter(IS_NON_EMPTY)
        .select("objectid", "shape")
    )


def _read_interior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_interior_point(_read_outlines(spark, data_dir)).select(
        "objectid", "x", "y"
    )
