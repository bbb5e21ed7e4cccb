"""Tests for footprint version history and matching between two footprint deliveries."""

import random
from itertools import product

from gridshare.operators import matching
from gridshare.operators.matching import match_by_overlap
from gridshare.plans.versions import (
    footprint_history,
    footprints_as_of,
    match_footprint_deliveries,
)
from tests import plain_geometry as plain
from tests import towns
from tests.compare import assert_same_rows
from tests.test_spatial_joins import layer


def reference_matches(old, new):
    def union_area(*shapes):
        return plain.area_inside(
            [[polygon] for shape in shapes for polygon in shape or ()], any
        )

    areas = {repr(shape): union_area(shape) for shape in (*old.values(), *new.values())}
    ious = {}
    for a, b in product(
        *(
            {repr(shape): shape for shape in side.values()}.values()
            for side in (old, new)
        )
    ):
        if areas[repr(a)] and areas[repr(b)]:
            ious[repr(a), repr(b)] = (areas[repr(a)] + areas[repr(b)]) / union_area(
                a, b
            ) - 1
    pairs = [
        (a, b, ious.get((repr(old[a]), repr(new[b])), 0)) for a, b in product(old, new)
    ]
    old, new = dict(old), dict(new)
    for a, b, iou in sorted(pairs, key=lambda pair: (-round(pair[2], 6), *pair[:2])):
        if round(iou, 6) >= 0.5 and a in old and b in new:
            del old[a], new[b]
            yield a, b, "same" if round(iou, 6) == 1 else "redrawn", iou
    yield from (
        (a, None, "removed" if areas[repr(shape)] else "no_area", None)
        for a, shape in old.items()
    )
    yield from (
        (None, b, "added" if areas[repr(shape)] else "no_area", None)
        for b, shape in new.items()
    )


def test_match_by_overlap_agrees_with_greedy_reference(spark):
    rng = random.Random(0)
    equivalent_shapes = [
        [[plain.box_ring(-6, -4, 6, 4)[::-1]]],
        plain.polygon((-6, -4), (0, -4), (6, -4), (6, 4), (-6, 4)),
        plain.box(-6, -4, 2, 4) + plain.box(-2, -4, 6, 4),
    ]
    choices = [*towns.EDGE_CASE_SHAPES, *equivalent_shapes * 2]
    old, new = (
        {
            n: plain.translate(rng.choice(choices), rng.choice([0, 0, 2, 4]), 0)
            for n in rng.sample(range(99), size)
        }
        for size in (45, 40)
    )
    expected = list(reference_matches(old, new))
    matches_df = match_by_overlap(
        layer(spark, old, "id"), layer(spark, new, "id"), "id", 0.5, 16.0
    )
    assert_same_rows(matches_df.collect(), expected)
    assert {row[2] for row in expected} == {
        "same",
        "redrawn",
        "added",
        "removed",
        "no_area",
    }


def test_duplicate_shapes_match_in_id_order_without_cross_join(spark, tmp_path):
    old_dir = towns.write(
        tmp_path / "old",
        {"footprints": [(n, plain.box(0, 0, 9, 9), None) for n in range(20_000)]},
    )
    new_rows = [
        (-n, plain.box(0, 0, 9, 9 if n < 15_000 else 10), None) for n in range(21_000)
    ]
    match_footprint_deliveries(
        spark,
        old_dir,
        str(tmp_path),
        towns.write(tmp_path / "new", {"footprints": new_rows}),
    )
    expected = [(n, n - 14_999, "same", 1.0) for n in range(15_000)]
    expected += [(15_000 + n, n - 20_999, "redrawn", 0.9) for n in range(5000)]
    expected += [(None, -15_000 - n, "added", None) for n in range(1000)]
    assert_same_rows(towns.read(f"{tmp_path}/footprint_crosswalk"), expected)


def test_overlap_is_computed_only_for_changed_or_ambiguous_shapes(spark, monkeypatch):
    old = {n: plain.box(20 * n, 0, 20 * n + 12, 8) for n in range(12)}
    new = {100 + n: shape for n, shape in old.items()}
    # Shape 50 covers the same region as shape 0 and wins the tie with its lower id.
    # Shape 51 ranks below the unchanged copy of shape 2.
    new |= {
        50: plain.box(0, 0, 8, 8) + plain.box(4, 0, 12, 8),
        101: plain.box(20, 0, 32, 10),
    }
    new[51] = plain.box(42, 0, 54, 8)
    counts, real_fn = [], matching.disjoint_ground
    monkeypatch.setattr(
        matching,
        "disjoint_ground",
        lambda df, size: counts.append(df.count()) or real_fn(df, size),
    )
    actual = match_by_overlap(
        layer(spark, old, "id"), layer(spark, new, "id"), "id", 0.5, 16.0
    ).collect()
    assert_same_rows(actual, list(reference_matches(old, new)))
    assert (0, 50) in {row[:2] for row in actual} and counts == [5]
