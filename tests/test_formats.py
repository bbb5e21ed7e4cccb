"""Test reading and writing tables in CSV and other supported formats."""

import json
import math
import struct

import pytest
from gridshare.plans.census import load_attribute_files
from gridshare.sources.inputs import Inputs
from gridshare.sources.schemas import INPUTS
from gridshare.sources.tables import load_table
from tests import towns
from tests.plain_geometry import as_lists, box, ring

SQUARE = box(0, 0, 1.1, 1.2)


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_non_parquet_formats_preserve_leading_zeros_and_nulls(
    spark, odd_town, tmp_path, fmt
):
    census_df = Inputs(spark, odd_town).table("census_blocks")
    census_df.write.save(f"{tmp_path}/census", fmt, header=True)
    loaded_df = load_table(spark, f"{tmp_path}/census", INPUTS["census_blocks"], fmt)
    assert sorted(loaded_df.collect()) == sorted(census_df.collect())


def test_malformed_csv_records_are_quarantined_verbatim(spark, tmp_path):
    # Synthetic input files, each with one malformed record.
    records = {
        "survey_groups": ["01,001,000100,1,2.5" + "," * 15, "01,001,000100,2,7"],
        "census_blocks": ["01,001,000100,1000,,4", "01,001,000100,1001,12,many"],
        "workplace_jobs": ["10010001001000,9,", "10010001001001,1.5,1"],
    }
    for name, lines in records.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "june.csv").write_text(
            "\n".join([",".join(INPUTS[name]), *lines])
        )

    assert sorted(
        load_attribute_files(spark, str(tmp_path), f"{tmp_path}/out").collect()
    ) == [
        ("census_blocks", "010010001001000", [None, 4]),
        ("survey_groups", "010010001001", [2.5] + [None] * 15),
        ("workplace_jobs", "10010001001000", [9, None]),
    ]
    quarantined = towns.read(f"{tmp_path}/out/attribute_quarantine")
    assert sorted(quarantined) == sorted(
        (name, lines[1], "june.csv") for name, lines in records.items()
    )
    Inputs(spark, f"{tmp_path}/out").check(records)
