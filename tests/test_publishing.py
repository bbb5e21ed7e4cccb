"""Test read consistency during table overwrites and change detection on inputs."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from gridshare.functions.shapes import SHAPE
from gridshare.plans.refresh import refresh_hexes_after_edits
from gridshare.sources import publishing
from gridshare.sources.fingerprints import row_hashes
from gridshare.sources.tables import read_committed_table, stage, unstage, write_table
from tests import towns
from tests.plain_geometry import box, box_ring


def make_failing_df(spark):
    return spark.range(0, 10, 1, 2).selectExpr(
        "if(id < 9, id, raise_error('stopped')) AS id"
    )


def test_failed_write_preserves_existing_table_and_leaves_no_orphan_files(
    spark, tmp_path
):
    path = f"{tmp_path}/ids"
    write_table(spark.range(3), path)
    original_files = set(tmp_path.rglob("part-*"))
    with pytest.raises(PySparkException):
        write_table(make_failing_df(spark).coalesce(1), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), path, "errorifexists")
    assert (
        read_committed_table(spark, path).count() == 3
        and set(tmp_path.rglob("part-*")) == original_files
    )


def test_write_can_overwrite_its_source_and_retains_previous_versions(spark, tmp_path):
    path = f"{tmp_path}/ids"
    df = write_table(spark.range(3), path)
    for _ in range(2):
        df = write_table(df.union(df), path)
    assert df.count() == 12
    assert [
        read_committed_table(spark, version_dir).count()
        for version_dir in publishing.list_previous_versions(spark, path)
    ] == [3, 6]


def test_crash_between_renames_leaves_previous_version_readable(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/ids"
    original_move = publishing.move

    def fail_on_final_rename(session, source, target):
        if target == path:
            raise InterruptedError
        original_move(session, source, target)

    write_table(spark.range(3), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "move", fail_on_final_rename)
        write_table(spark.range(5), path)
    assert not Path(path).exists() and read_committed_table(spark, path).count() == 3
    assert write_table(spark.range(7), path).count() == 7
    assert [
        read_committed_table(spark, version_dir).count()
        for version_dir in publishing.list_previous_versions(spark, path)
    ] == [3]


def test_restaging_deletes_previous_directory_only_on_success(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    first_dir = get_table_dir(stage(spark.range(3), "owned_pad"))
    with pytest.raises(PySparkException):
        stage(make_failing_df(spark), "owned_pad")
    second_dir = get_table_dir(
        stage(spark.table("owned_pad").filter("id > 0"), "OWNED_PAD")
    )
    assert (
        not first_dir.exists()
        and second_dir.exists()
        and spark.table("owned_pad").count() == 2
    )
    unstage(spark, "owned_pad")
    assert not second_dir.exists() and not spark.catalog.tableExists("owned_pad")


def test_row_hashes_distinguish_null_positions_and_ring_nesting(spark):
    outer = box_ring(0, 0, 9, 9)
    inner = box_ring(1, 1, 2, 2)
    rows = [
        (1, None, shape)
        for shape in (None, [], [[outer, inner]], [[outer], [inner]], [[outer + inner]])
    ]
    df = spark.createDataFrame([*rows, (None, 1, None)], f"a int, b int, shape {SHAPE}")
    assert row_hashes(df).distinct().count() == 6


def test_refresh_raises_when_inputs_changed_since_previous_run(spark, tmp_path):
    data_dir = towns.write(tmp_path, towns.tidy_town())
    refresh_hexes_after_edits(spark, data_dir, f"{data_dir}/out")
    towns.write(
        tmp_path, {"census_blocks": [(*towns.split_geoid("270530001001009"), 50, 5)]}
    )
    with pytest.raises(ValueError, match="census_blocks changed"):
        refresh_hexes_after_edits(spark, data_dir, f"{data_dir}/out")
