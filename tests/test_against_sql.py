"""Check each job's output against its declared schema and, where one exists, its reference SQL query."""

import inspect
from pathlib import Path

import pytest

from gridshare.cli import jobs
from gridshare.functions.shapes import SHAPE
from gridshare.statements import FILES
from tests.compare import assert_same_table, run_sql

JOBS = jobs()
STATEMENTS = {name: name for name in JOBS if name in FILES} | {
    "stream_job_access": "origin_access",
    "stream_matrix_reach": "matrix_reach",
    "stream_latest_edits": "latest_edits",
    "stream_daily_edit_counts": "daily_edit_counts",
}
NUMBERED = {
    "apportion_to_buildings": "building_rows",
    "apportion_to_hexes": "hex_rows",
    "compare_job_access": "access_rows",
}
COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def with_declared_columns(job_name, result_df):
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).replace(SHAPE, "SHAPE")
        == COLUMNS[job_name]
    )
    return result_df


@pytest.mark.parametrize("region", ["odd_town", "small_region"])
@pytest.mark.parametrize("name", NUMBERED)
def test_output_has_sequential_ids_and_matches_reference_sql(
    spark, request, name, region
):
    data_dir = request.getfixturevalue(region)
    actual = with_declared_columns(name, JOBS[name](spark, data_dir)).toArrow()
    expected = run_sql(NUMBERED[name], data_dir)
    assert sorted(actual["objectid"].to_pylist()) == list(
        range(1, expected.num_rows + 1)
    )
    expected_cols = [column for column in expected.column_names if column != "layer"]
    assert_same_table(actual.drop_columns("objectid"), expected.select(expected_cols))
