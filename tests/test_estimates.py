"""Test the invariants of jobs with no single expected output: sketches, sampling, rounding and models."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridshare.plans import apportionment, building_stock, models
from gridshare.settings import CATEGORIES
from tests import towns
from tests.compare import assert_same_rows, table_to_rows, run_sql
from tests.plain_geometry import box


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.mark.parametrize("region", ["odd_town", "medium_region"])
def test_area_quantile_rank_error_is_within_half_a_percent(spark, request, region):
    data_dir = request.getfixturevalue(region)
    positive_area_rows = [
        row
        for row in table_to_rows(run_sql("footprint_areas", data_dir))
        if (row[2] or 0) > 0
    ]
    counties = group_rows(positive_area_rows, lambda row: row[1] and row[1][:5])
    rows = building_stock.approx_footprint_area_quantiles(spark, data_dir).collect()
    assert {row.county: row.footprint_count for row in rows} == {
        county: len(group) for county, group in counties.items()
    }
    for row in rows:
        areas = sorted(area for *_, area in counties[row.county])
        n = row.footprint_count
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert areas[min_rank - 1] <= estimate <= areas[max_rank - 1]


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    rows = [(n, box(0, 0, 1, 1), str(n // 20)) for n in range(4000)]
    rows += [(5000, box(0, 0, 1, 1), None), (5001, None, None), (5002, [], "empty")]
    ordered_dir = towns.write(tmp_path / "in_order", {"footprints": rows})
    shuffled_dir = towns.write(
        tmp_path / "shuffled", {"footprints": random.Random(2).sample(rows, len(rows))}
    )
    sample, shuffled_sample = (
        building_stock.sample_footprints_for_review(spark, data_dir).collect()
        for data_dir in (ordered_dir, shuffled_dir)
    )
    assert_same_rows(sample, shuffled_sample)
    assert (None, 1, 5000, 1, 1.0) in sample and sum(
        row.weight for row in sample
    ) == 4001
    assert Counter(row.draw for row in sample) == {
        1: 201,
        2: 200,
        3: 200,
        4: 200,
        5: 200,
    }
    assert len({row.objectid for row in sample}) == len(sample)
    position_counts = Counter(row.objectid % 20 for row in sample)
    assert all(25 < position_counts[position] < 75 for position in range(20))


def test_whole_person_allocation_preserves_block_totals_and_rounds_up_largest_remainders(
    spark, odd_town, many_partitions
):
    rows = apportionment.whole_person_allocation(spark, odd_town).collect()
    fractional = run_sql("building_rows", odd_town).select(
        ["census_block_geoid", "original_id", "pop_total"]
    )
    assert_same_rows([row[:3] for row in rows], table_to_rows(fractional.drop_null()))
    for block in group_rows(rows, lambda row: row.census_block_geoid).values():
        total = round(sum(row.pop_total for row in block))
        assert (
            {row.block_persons for row in block}
            == {total}
            == {sum(row.persons for row in block)}
        )
        assert all(abs(row.persons - row.pop_total) < 1 for row in block)
        remainders_rounded_up = [
            row.pop_total % 1 for row in block if row.persons > row.pop_total
        ]
        remainders_rounded_down = [
            row.pop_total % 1 for row in block if row.persons <= row.pop_total
        ]
        assert (
            min(remainders_rounded_up, default=1)
            >= max(remainders_rounded_down, default=0) - 1e-6
        )


def test_fitted_densities_solve_non_negative_least_squares(spark, odd_town):
    areas = defaultdict(lambda: np.zeros(len(CATEGORIES)))
    for row in run_sql("building_weights", odd_town).to_pylist():
        areas[row["census_block_geoid"]][CATEGORIES.index(row["category"])] += row[
            "building_area_sqm"
        ]
    census = run_sql("clean_blocks", odd_town).to_pylist()
    blocks = [
        block
        for block in census
        if block["geoid"] in areas and block["pop_total"] is not None
    ]
    features = np.array([areas[block["geoid"]] for block in blocks])

    fits = {
        (row.target, row.category): row
        for row in models.fit_population_densities(spark, odd_town).collect()
    }
    for target in ("pop_total", "jobs_total"):
        densities = np.array(
            [fits[target, category].per_sqm for category in CATEGORIES]
        )
        residuals = features @ densities - [block[target] for block in blocks]
        gradient = features.T @ residuals
        assert (densities >= 0).all() and (gradient > -1e-5).all()
        assert np.allclose(gradient[densities > 0], 0, atol=1e-5)
        assert fits[target, "Both"][3:] == pytest.approx(
            (math.sqrt(np.mean(residuals**2)), len(blocks))
        )


def test_building_classifier_meets_recall_thresholds_on_test_split(
    spark, medium_region
):
    rows = models.predict_building_category(spark, medium_region).collect()
    assert {row.predicted_category for row in rows} == set(CATEGORIES)
    held_out = group_rows(
        (row for row in rows if row.split == "test"), lambda row: row.known_category
    )
    recalls = [
        statistics.mean(row.predicted_category == label for row in group)
        for label, group in held_out.items()
    ]
    assert statistics.mean(recalls) > 0.7 and min(recalls) > 0.5


def test_held_out_labels_do_not_leak_into_training(spark, tidy_town):
    rows = sorted(models.predict_building_category(spark, tidy_town).collect())
    assert [row.split for row in rows] == ["train"] * 4 + [
        "test",
        "train",
        "unlabelled",
    ]
    assert (rows[4].known_category, rows[4].predicted_category) == (
        "None",
        "Residential",
    )


def test_income_imputation_outperforms_median_baseline_on_held_out_tracts(
    spark, large_region
):
    splits = group_rows(
        models.impute_median_income(spark, large_region).collect(),
        lambda row: row.split,
    )
    median = statistics.median(row.reported_income for row in splits["train"])
    model_error = sum(
        abs(row.predicted_income - row.reported_income) for row in splits["test"]
    )
    assert model_error < 0.6 * sum(
        abs(median - row.reported_income) for row in splits["test"]
    )
    assert all(
        row.filled_income == row.predicted_income > 0 for row in splits["missing"]
    )
    assert all(
        row.filled_income == row.reported_income
        for row in splits["train"] + splits["test"]
    )


def test_income_imputation_handles_small_and_empty_training_sets(
    spark, odd_town, tmp_path
):
    training_rows = [
        (*row[:2], row[2][:-1] + "1", *row[3:])
        for row in towns.odd_town()["survey_groups"]
    ]
    predictions = models.impute_median_income(
        spark, towns.write(tmp_path, {"survey_groups": training_rows})
    ).collect()
    assert all(200 <= row.predicted_income <= 401 for row in predictions)
    untrained_predictions = models.impute_median_income(spark, odd_town).collect()
    assert {(row.split, row.predicted_income) for row in untrained_predictions} == {
        ("test", None),
        ("missing", None),
    }


def test_neighbourhood_clusters_are_compact_and_independent_of_row_order(
    spark, large_region, tmp_path
):
    rows = models.cluster_neighbourhoods(spark, large_region).collect()
    rates = np.array([row[1:5] for row in rows])
    labels = np.array([row.type_id for row in rows])
    assert set(labels) == set(range(5))
    squared_distances = (
        (rates[:, None] - np.array([rates[labels == n].mean(axis=0) for n in range(5)]))
        ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= ((rates - rates.mean(axis=0)) ** 2).sum() / 2
    )

    reversed_dir = towns.write(
        tmp_path,
        {"survey_groups": towns.read(f"{large_region}/survey_groups.parquet")[::-1]},
    )
    assert_same_rows(models.cluster_neighbourhoods(spark, reversed_dir).collect(), rows)


def test_neighbourhood_clustering_handles_few_or_no_complete_rows(
    spark, odd_town, tidy_town
):
    assert all(
        row.type_id in range(5)
        for row in models.cluster_neighbourhoods(spark, odd_town).collect()
    )
    assert models.cluster_neighbourhoods(spark, tidy_town).isEmpty()
