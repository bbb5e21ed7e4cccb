"""Test the physical plan properties that jobs need to scale to much larger inputs."""

import re
from unittest import mock

import pytest

from gridshare.functions.shapes import SHAPE
from gridshare.operators import tiling
from gridshare.operators.access import compute_cumulative_access
from gridshare.operators.apportion import allocate_to_sites
from gridshare.operators.groups import join_groups
from gridshare.operators.placement import build_grid_index
from gridshare.operators.quadtree import Quadtree
from gridshare.plans import land_use
from gridshare.plans.study import Study
from gridshare.sources.tables import materialize
from tests.plain_geometry import box

# Disable automatic broadcast joins and lower the AQE thresholds so a few kilobytes count as a skewed partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [land_use.hex_land_use_mix, land_use.land_use_overlaps],
)
def test_spatial_joins_are_shuffled_equi_joins_on_cells(
    spark, small_region, plan_of, job
):
    plan = plan_of(job(spark, small_region))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|BatchEvalPython", plan)
    spatial_joins = re.findall(
        r"(\w+Join)\nLeft keys.*\nRight keys.*_cell.*\n.*\nJoin condition: (?!None)",
        plan,
    )
    assert spatial_joins == ["SortMergeJoin"]


def test_footprints_are_scanned_and_measured_once_for_all_layers(
    spark, small_region, plan_of
):
    plan = plan_of(Study(spark, small_region).tagged_footprints())
    assert (
        plan.count("footprints.parquet") == 1
        and plan.count("measure_area_and_point(") == 1
    )
    assert "blockgroupid" not in plan


def test_footprints_are_tagged_in_one_shuffle(spark, small_region, plan_of):
    plan = plan_of(Study(spark, small_region).tagged_footprints())
    assert len(re.findall(r"hashpartitioning\((?:_home|objectid)", plan)) == 1


def test_tag_selection_uses_hash_aggregate_without_recounting_dense_cells(
    spark, small_region, plan_of
):
    plan = plan_of(Study(spark, small_region).enriched_footprints())
    assert "HashAggregate" in plan and not re.search(
        "SortAggregate|ObjectHashAggregate|count\\(|TakeOrdered", plan
    )
    assert not re.search(r"Keys.*_(code|tag)|keys.*_(code|tag)", plan)


def test_index_and_study_area_share_one_quadtree(spark, small_region):
    with mock.patch.object(Quadtree, "grow", wraps=Quadtree.grow) as grow_spy:
        Study(spark, small_region).hex_totals()
    assert grow_spy.call_count == 1


def test_each_layer_is_decomposed_into_trapezoids_once(spark, small_region, plan_of):
    with mock.patch.object(tiling, "materialize", wraps=materialize) as materialize_spy:
        totals_df = Study(spark, small_region).hex_totals()
    assert [
        plan_of(*call.args).count("cut_into_trapezoids(")
        for call in materialize_spy.call_args_list
    ] == [1]
    assert "cut_into_trapezoids" not in plan_of(totals_df)


@pytest.mark.parametrize("even_with_a_shuffle", ["false", "true"])
def test_dense_cell_triggers_skew_join(spark, with_conf, plan_of, even_with_a_shuffle):
    with_conf(
        LARGE_DATA_CONF
        | {"spark.sql.adaptive.forceOptimizeSkewedJoin": even_with_a_shuffle}
    )
    points_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, id / 1e3) AS x", "5D AS y"
    )
    grid_df = spark.createDataFrame(
        [("wide", box(0, 0, 9000, 10))], f"grid_id string, shape {SHAPE}"
    )
    tagged_df = build_grid_index(grid_df).tag(points_df)
    assert [row.grid_ids for row in tagged_df.collect()] == [["wide"]] * 9000
    assert "SortMergeJoin(skew=true)" in plan_of(tagged_df)


def test_hot_destination_triggers_skew_join(spark, with_conf, plan_of):
    with_conf(LARGE_DATA_CONF)
    cells_df = materialize(
        spark.range(9000).selectExpr("string(id) AS grid_id", "1D AS jobs")
    )
    pairs_df = spark.range(0, 9000, 1, 8).selectExpr(
        "'car' AS scenario", "id AS from_id", "string(if(id % 10 = 0, id, 0)) AS to_id"
    )
    access_df = compute_cumulative_access(pairs_df, cells_df, {"reached": "jobs"})
    assert sum(row.reached for row in access_df.collect()) == 9000
    assert "SortMergeJoin(skew=true)" in plan_of(access_df)


def test_block_with_most_buildings_triggers_skew_join(
    spark, tidy_town, with_conf, plan_of
):
    with_conf(LARGE_DATA_CONF)
    study = Study(spark, tidy_town)
    sites_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id AS objectid",
        "if(id % 10 = 0, string(id), '270530001001000') AS census_block_geoid",
        "'Multifamily' AS landuse",
        "id + 1D AS building_area_sqm",
        "1L AS footprint_count",
    )
    allocated_df = allocate_to_sites(study.apportioned_blocks, study.weigh(sites_df))
    assert sum(row.pop_total for row in allocated_df.collect()) == pytest.approx(60)
    assert "SortMergeJoin(skew=true)" in plan_of(allocated_df)


def test_joining_hot_key_to_its_group_total_triggers_skew_join(
    spark, with_conf, plan_of
):
    with_conf(LARGE_DATA_CONF)
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    joined_df = join_groups(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 9000
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)
