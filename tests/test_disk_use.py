"""Test the shuffle and storage usage of building-table jobs, which limits the region size a cluster's disks can hold."""

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from gridshare.plans import apportionment
from gridshare.plans.study import Study
from gridshare.settings import DEFAULT_SETTINGS
from gridshare.sources.inputs import Inputs
from gridshare.sources.manifest import StoredRun
from tests.compare import assert_same_rows

CODEC = "spark.sql.parquet.compression.codec"


def codecs(table_dir):
    footers = [
        pq.read_metadata(path) for path in Path(table_dir).rglob("part-*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


@pytest.fixture
def shuffled(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's physical plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", line)) for line in exchange_inputs]

    return get_shuffle_columns


def test_stored_table_enables_shuffle_cleanup_and_uses_zstd_unless_overridden(
    spark, tmp_path, with_conf
):
    run = StoredRun(spark, str(tmp_path))
    cleanup_flags = []
    run.begin(Inputs(spark, str(tmp_path)), [], DEFAULT_SETTINGS)

    def build_table():
        cleanup_flags.append(
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        )
        return spark.range(9)

    run.table("default", build_table)
    assert (cleanup_flags, codecs(tmp_path / "default"), spark.conf.get(CODEC)) == (
        ["true"],
        {"ZSTD"},
        "snappy",
    )
    with_conf({CODEC: "gzip"})
    run.table("chosen", build_table)
    assert codecs(tmp_path / "chosen") == {"GZIP"}


def test_only_large_blocks_are_materialized_for_remainder_ranking(spark):
    rows = [("large", f"{n:03d}", 0.25 + n // 50 / 2) for n in range(100)] + [
        ("small", name, 1.5) for name in "ab"
    ]
    buildings_df = spark.createDataFrame(
        rows, "census_block_geoid string, original_id string, pop_total double"
    )
    study = mock.Mock(building_rows=lambda: buildings_df)
    with mock.patch.object(
        apportionment, "running_totals", wraps=apportionment.running_totals
    ) as running_totals_spy:
        actual = (
            apportionment.allocate_whole_persons(study)
            .select("original_id", "block_persons", "persons")
            .collect()
        )
    assert_same_rows(
        actual,
        [(f"{n:03d}", 50, n // 50) for n in range(100)] + [("a", 3, 2), ("b", 3, 1)],
    )
    assert running_totals_spy.call_args.args[0].count() == 100
