"""Test group aggregates, row numbering and running totals on skewed data, where a third of the rows share one key."""

import random
from collections import Counter, defaultdict

import pytest

from gridshare.operators.groups import (
    attach_totals,
    compute_grand_totals,
    with_group_aggregates,
)
from gridshare.operators.ordering import (
    assign_row_ids,
    first_per_group,
    running_totals,
    sort_rows,
)
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(3)
ROWS = [
    (
        n,
        "hot" if n % 3 == 0 else _rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"]),
        n % 7,
    )
    for n in range(3000)
]
_rng.shuffle(ROWS)


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(ROWS, "id long, key string, amount long")


def test_group_aggregates_match_window_and_split_hot_key_across_partitions(skewed):
    aggregates = {"total": "sum(amount)", "first_id": "min(id)"}
    rows = (
        with_group_aggregates(skewed, ["key"], aggregates)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected_df = skewed.selectExpr(
        "*",
        *(f"{aggregate} OVER (PARTITION BY key)" for aggregate in aggregates.values()),
    )
    assert_same_rows([row[:-1] for row in rows], expected_df.collect())
    assert max(Counter(row.task for row in rows if row.key == "hot").values()) < 600


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_range_partitions(skewed, keys):
    totals, preceding_totals = defaultdict(int), {}
    for n, key, amount in sorted(ROWS, reverse=True):
        preceding_totals[n] = totals[key if keys else None]
        totals[key if keys else None] += amount
    expected = [
        (n, key, amount, preceding_totals[n], totals[key if keys else None])
        for n, key, amount in ROWS
    ]
    assert_same_rows(
        running_totals(skewed, keys, ["id DESC"], "amount").collect(), expected
    )


def test_row_ids_are_consecutive_in_sort_order(skewed):
    sorted_rows = sorted(ROWS, key=lambda row: (row[1] is None, row[1] or "", row[0]))
    numbered_rows = assign_row_ids(skewed, "number", ["key", "id"]).collect()
    assert sorted(numbered_rows) == [
        (number, *row) for number, row in enumerate(sorted_rows, 1)
    ]


def test_row_ids_skip_empty_partitions(skewed):
    sparse_df = skewed.filter("id < 5").repartition(16, "id")
    assert sorted(
        row.number for row in assign_row_ids(sparse_df, "number").collect()
    ) == [1, 2, 3, 4, 5]
    assert assign_row_ids(sparse_df.filter("id < 0"), "number").isEmpty()


def test_null_sorts_as_largest_value(spark):
    labels_df = spark.createDataFrame(
        [(1, "a"), (1, None), (1, "b"), (2, "a"), (2, "b")], "id long, label string"
    )
    assert sorted(first_per_group(labels_df, ["id"], ["label DESC"]).collect()) == [
        (1, None),
        (2, "b"),
    ]
    assert sort_rows(labels_df, ["label", "id DESC"]).collect() == [
        (2, "a"),
        (1, "a"),
        (2, "b"),
        (1, "b"),
        (1, None),
    ]


def test_grand_totals_are_attached_to_every_row(skewed):
    rows = attach_totals(
        skewed, compute_grand_totals(skewed, {"everything": "amount"})
    ).collect()
    assert len(rows) == len(ROWS) and {row.everything for row in rows} == {
        sum(amount for *_, amount in ROWS)
    }
