"""Test each stage of the study pipeline against hand-computed results for a small town."""

import pytest
from gridshare.plans import access, apportionment, audits, census
from tests import towns
from tests.compare import assert_same_rows
from tests.plain_geometry import box, polygon

FALLBACK = "Block Geometry Fallback"


def test_households_are_apportioned_by_population_or_split_evenly(spark, tidy_town):
    blocks = census.apportion_to_blocks(spark, tidy_town).orderBy("geoid").collect()
    assert [block.households_total for block in blocks] == pytest.approx(
        [24, 8, 4.8, 3.2, 5, 5]
    )
    assert {(block.median_income, block.income_total) for block in blocks} == {
        (None, 0)
    }


def test_building_apportionment_applies_all_four_tiers(spark, tidy_town):
    buildings_df = apportionment.apportion_to_buildings(spark, tidy_town)
    assert_same_rows(
        buildings_df.select(
            "original_id",
            "landuse",
            "res_weight",
            "job_weight",
            "pop_total",
            "jobs_total",
        ).collect(),
        [
            ("1", "Multifamily", 0.6, 0, 36, 0),
            ("2", "Mixed Use Residential", 0.4, 0.2, 24, 10),
            ("3", "Office", 0, 0.8, 0, 40),
            ("4", "Farmstead", 1, 1, 20, 10),
            ("5", "Golf Course", 0, 0, 0, 0),
            ("6", "Agricultural", 0.25, 0.25, 3, 0),
            ("7", FALLBACK, 0.75, 0.75, 9, 0),
            ("270530001001003", FALLBACK, 1, 1, 8, 0),
            ("270530001002000", FALLBACK, 1, 1, 0, 30),
        ],
    )
    assert sorted(row.objectid for row in buildings_df.collect()) == list(range(1, 10))


def test_hex_totals_and_job_access_metrics(spark, tidy_town):
    hexes_df = access.compare_job_access(spark, tidy_town)
    total_cols = [
        "pop_total",
        "households_total",
        "jobs_total",
        "non_white_pct",
        "jobs_per_household",
    ]
    assert_same_rows(
        hexes_df.select("grid_id", *total_cols).collect(),
        [
            ("H1", 60, 24, 50, 0.5, 50 / 24),
            ("H2", 32, 12.8, 10, 0.1875, 0.78125),
            ("H3", 8, 8.2, 30, 1, 30 / 8.2),
            ("H4", 0, 0, 0, 0, 0),
        ],
    )
    access_cols = [f"{prefix}_jobs_access_total" for prefix in ("car", "transit", "g")]
    assert_same_rows(
        hexes_df.select(
            "grid_id", *access_cols, "modal_gap", "modal_gap_g", "access_improvement"
        ).collect(),
        [
            ("H1", 90, 50, 60, 40, 30, 10),
            ("H2", 60, 20, 10, 40, 50, -10),
            ("H3", None, None, None, None, None, None),
            ("H4", None, 0, None, None, None, None),
        ],
    )
    assert sorted(row.objectid for row in hexes_df.collect()) == [1, 2, 3, 4]


def test_building_on_shared_edge_is_double_counted_unless_totals_are_conserved(
    spark, tmp_path
):
    tables = towns.tidy_town()
    tables["hex_grid"][:2] = [
        ("H1", box(0, 0, 120, 100)),
        ("H2", box(120, 0, 310, 100)),
    ]
    town = towns.write(tmp_path, tables)
    assert_same_rows(
        audits.reconcile_totals(spark, town).collect(),
        [(120, 100, 20, 20, 100, 90, 10, 11.11111)],
    )
    assert_same_rows(
        apportionment.conserving_hex_totals(spark, town).collect(),
        [("H1", 80, 32, 60), ("H2", 12, 4.8, 0), ("H3", 8, 8.2, 30), ("H4", 0, 5, 0)],
    )


def test_building_audit_detects_dropped_blocks_missing_groups_and_double_counted_blocks(
    spark, tmp_path
):
    tables = towns.tidy_town()
    tables["footprints"] += [
        (n, polygon((350, n), (355, n), (360, n)), None) for n in (10, 20)
    ]
    rows = audits.audit_building_households(
        spark, towns.write(tmp_path, tables)
    ).collect()
    assert [row.bg_geoid[-1] for row in rows] == ["3", "2", "1"]
    assert [row.households_lost for row in rows] == pytest.approx([7, 5, -3.2])


def test_counts_are_summed_then_rounded_half_to_even(spark, tmp_path):
    count_pairs = [(2.5, 0), (3.5, 0), (2.7, 0), (0.4, 0.4), (1, None), (3e9, 0)]
    rows = [
        (*towns.split_geoid(f"01001000100{n}"), None, None, None, None, *pair)
        for n, pair in enumerate(count_pairs)
    ]
    census.clean_survey(spark, towns.write(tmp_path, {"survey_groups": rows}))
    cleaned_rows = spark.sql(
        "SELECT hh_no_car_total FROM block_group_clean ORDER BY geoid"
    ).collect()
    assert [count for (count,) in cleaned_rows] == [2, 4, 3, 1, None, None]


def test_jobs_require_both_wage_counts_and_join_key_without_leading_zero(
    spark, tmp_path
):
    geoids = ["010010001001000", "270530001001000"]
    tables = {
        "census_blocks": [towns.split_geoid(geoid) for geoid in geoids],
        "workplace_jobs": [(int(geoids[0]), 7, 3), (int(geoids[1]), 9, None)],
    }
    census.clean_blocks(spark, towns.write(tmp_path, tables))
    assert [row[3:] for row in sorted(spark.table("block_clean").collect())] == [
        (0, 0, 0),
        (9, 0, 0),
    ]
