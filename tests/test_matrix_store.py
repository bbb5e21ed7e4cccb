"""Test the bucketed travel matrix table and the reports that read it."""

import re

import pytest

from gridshare.operators.access import (
    attach_destinations,
    compute_cumulative_access,
    get_fastest_pairs,
)
from gridshare.sources.matrix_store import MatrixStore
from gridshare.sources.tables import materialize
from tests.compare import assert_same_rows


def test_bucketing_spreads_skewed_destination_and_avoids_matrix_shuffle_on_join(
    spark, tmp_path, with_conf
):
    with_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = MatrixStore(spark, f"{tmp_path}/matrices")
    cells_df = materialize(
        spark.range(9000).selectExpr("string(id) AS grid_id", "id + 1D AS jobs")
    )
    for hot_key, scenario in enumerate(["car", "transit"]):
        columns = (
            "string(id) AS from_id",
            f"string(if(id % 3 = 0, {hot_key}, id)) AS to_id",
            "5 AS travel_time",
        )
        store.load(
            scenario,
            spark.range(9000).selectExpr(*columns),
            buckets=0 if hot_key else 16,
        )
    pairs_df = store.read(["car", "transit"])
    rows_per_file = [
        row["count"]
        for row in spark.read.parquet(store.path)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert len(rows_per_file) == 32 and max(rows_per_file) < 1500

    for df in (pairs_df, get_fastest_pairs(pairs_df)):
        plan = (
            attach_destinations(df, cells_df, ["jobs"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "SortMergeJoin" in plan and plan.count("Bucketed: true") == 2
        assert plan.count("Exchange") == 1 and not re.search(
            "(?s)Exchange.*Bucketed", plan
        )
    access_df = compute_cumulative_access(
        pairs_df, cells_df, {"reached": "jobs"}
    ).select("scenario", "from_id", "reached")
    expected = [
        (name, str(n), (n if n % 3 else hot_key) + 1.0)
        for hot_key, name in enumerate(["car", "transit"])
        for n in range(9000)
    ]
    assert_same_rows(access_df.collect(), expected)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_read_allows_empty_scenario_and_raises_on_missing_scenario(spark, tmp_path):
    store = MatrixStore(spark, f"{tmp_path}/matrices")
    store.load(
        "car",
        spark.createDataFrame([], "from_id string, to_id string, travel_time int"),
    )
    assert store.read(["car"]).collect() == []
    with pytest.raises(FileNotFoundError, match="transit"):
        store.read()
