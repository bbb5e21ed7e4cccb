"""Test table storage: writes, overwrites, cleanup and rejection of incomplete output."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from gridshare import cli
from gridshare.plans import audits, census, footprints, validation
from gridshare.sources.tables import Scratch, materialize, stage
from tests import towns
from tests.compare import assert_same_rows


def data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_files_are_deleted_on_replace_and_exit(spark):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    with Scratch() as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.replace(first_df.filter("id > 0"))
        assert not files_exist(first_df) and second_df.count() == 2
    assert not files_exist(second_df)


def test_staged_table_can_be_overwritten_with_different_schema(spark):
    stage(spark.range(3), "scratch_pad")
    stage(spark.range(1).selectExpr("'x' AS letter"), "scratch_pad")
    assert spark.table("scratch_pad").collect() == [("x",)]


def test_reading_incomplete_study_raises(spark, odd_town, tmp_path):
    with pytest.raises(FileNotFoundError):
        audits.reconcile_totals(spark, odd_town, str(tmp_path))


def test_findings_and_cleaned_layers_are_written(spark, odd_town, tmp_path):
    shapes = dict(towns.read(f"{odd_town}/footprints.parquet", "objectid", "shape"))
    duplicate_ids = {
        row.objectid
        for row in footprints.duplicate_footprints(
            spark, odd_town, str(tmp_path)
        ).collect()
    }
    deduplicated = dict(
        towns.read(f"{tmp_path}/footprints_deduplicated", "objectid", "shape")
    )
    assert deduplicated == {
        n: shape for n, shape in shapes.items() if n not in duplicate_ids
    }

    validation.validate_shapes(spark, odd_town, str(tmp_path))
    quarantined = towns.read(
        f"{tmp_path}/shape_quarantine", "layer", "feature_id", "shape"
    )
    assert quarantined and all(
        shape == shapes[int(n)]
        for layer, n, shape in quarantined
        if layer == "footprints"
    )

    validation.validate_matrices(spark, odd_town, str(tmp_path))
    grid_ids = {
        grid_id for (grid_id,) in towns.read(f"{odd_town}/hex_grid.parquet", "grid_id")
    }
    rows = towns.read(f"{odd_town}/matrix_car.parquet")
    findings = towns.read(
        f"{tmp_path}/matrix_findings", "scenario", "from_id", "to_id", "travel_time"
    )
    assert_same_rows(
        [row[1:] for row in findings if row[0] == "car"],
        [
            row
            for row in rows
            if not grid_ids.issuperset(row[:2]) or row[2] not in range(31)
        ],
    )


def test_cli_passes_options_and_saves_result(spark, odd_town, tmp_path):
    cli.main(
        [
            "sample_footprints_for_review",
            odd_town,
            "--per-group",
            "2",
            "--save",
            f"{tmp_path}/sample",
        ]
    )
    assert set(towns.read(f"{tmp_path}/sample", "draw")) == {(1,), (2,)}
