"""Test streaming ingestion from file sources."""

import pytest
from gridshare.streaming import edits, matrices
from tests.plain_geometry import as_lists

FEEDS = ("matrix_car", "matrix_transit", "matrix_upgrade", "footprint_edits")


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "footprint_edits.parquet").mkdir()
    assert edits.stream_latest_edits(spark, str(tmp_path)).isEmpty()
