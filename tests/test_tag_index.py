"""Test integer encoding of tags and the persisted, Z-ordered tag index."""

from itertools import product

import pytest

from gridshare.functions.shapes import SHAPE
from gridshare.operators import tag_codes
from gridshare.operators.spatial import ALL, GREATEST, TagIndex
from gridshare.operators.stored_index import StoredIndex
from gridshare.operators.tiling import z_order
from gridshare.plans.study import Study
from tests import towns
from tests.plain_geometry import box
from tests.test_spatial_joins import layer, make_nested_shape_clusters, point_table

DIGITS = ["", "0", "00", "09", "1", "10", "270530001001000", "27053000100100", "9" * 17]
LABELS = ["Office", "Office ", "office", "Étang", "it's", "\\", "😀", "￿", "Z"]


def make_adjacent_strips(spark, tags):
    """Return a DataFrame of adjacent boxes, one per tag, so that a point on a shared edge matches two tags."""
    return spark.createDataFrame(
        [(tag, box(n, 0, n + 1, 1)) for n, tag in enumerate(tags)],
        f"tag string, shape {SHAPE}",
    )


@pytest.mark.parametrize(
    "tags",
    [DIGITS, LABELS, [*DIGITS, "9" * 18, "1\n", *LABELS]],
    ids=["digits", "labels", "both"],
)
def test_tag_encoding_preserves_sort_order_and_round_trips(spark, tags):
    tags_df = spark.createDataFrame(
        [(0, tag) for tag in (None, *tags)], "_layer int, _tag string"
    )
    codec = tag_codes.build_tag_codecs(tags_df, [0])[0]
    encoded_rows = (
        tags_df.selectExpr(f"{codec.encode('_tag')} AS code", "_tag")
        .selectExpr("*", codec.decode("code"))
        .collect()
    )
    assert [row[1:] for row in sorted(encoded_rows)] == [
        (tag, tag) for tag in (*sorted(tags), None)
    ]
    assert (codec.labels is None) == (tags == DIGITS)


@pytest.mark.parametrize(("max_labels", "coded"), [(1024, [0, 1]), (5, [0])])
def test_greatest_tag_ranks_null_highest_with_or_without_encoding(
    spark, monkeypatch, max_labels, coded
):
    monkeypatch.setattr(tag_codes, "MAX_LABELS", max_labels)
    tags_by_layer = {
        "digits": [*DIGITS[::2], None, *DIGITS[1::2]],
        "labels": [None, *LABELS],
    }
    index = TagIndex.of(
        {
            name: (make_adjacent_strips(spark, tags), "tag", GREATEST)
            for name, tags in tags_by_layer.items()
        }
    )
    tagged_rows = sorted(
        index.tag(
            point_table(spark, [(n + 1.0, 0.5) for n in (*range(9), 99)])
        ).collect()
    )
    assert list(index.codes) == coded
    for name, tags in tags_by_layer.items():
        expected = [None if None in pair else max(pair) for pair in zip(tags, tags[1:])]
        assert [row[name] for row in tagged_rows] == [*expected, None]


def test_z_order_keeps_each_quadrant_contiguous(spark):
    cells_df = spark.createDataFrame(product(range(-4, 4), repeat=2), "x long, y long")
    ordered_cells = [
        row[1:]
        for row in sorted(cells_df.selectExpr(z_order("x", "y"), "x", "y").collect())
    ]
    for side in (2, 4):
        for start in range(0, 64, side * side):
            assert (
                len(
                    {
                        (x // side, y // side)
                        for x, y in ordered_cells[start : start + side * side]
                    }
                )
                == 1
            )


def test_stored_index_prunes_files_for_small_batch_without_changing_tags(
    spark, tmp_path
):
    boxes = {
        1000 + 40 * x + y: box(200 * x, 200 * y, 200 * x + 200, 200 * y + 200)
        for x in range(40)
        for y in range(40)
    }
    shapes_df = layer(spark, boxes | make_nested_shape_clusters(), "id")
    index = TagIndex.of(
        {"top": (shapes_df, "id", GREATEST), "every": (shapes_df, "id", ALL)}
    )
    StoredIndex(
        spark,
        f"{tmp_path}/index",
        lambda: index,
        {"plots": "first"},
        tiles_per_file=100,
    )
    stored = StoredIndex(
        spark,
        f"{tmp_path}/index",
        lambda: pytest.fail("Built again"),
        {"plots": "first"},
    )

    batch_df = point_table(
        spark,
        [
            (3000.0, 3000.0),
            (3100.0, 3050.0),
            (-241.0, -241.0),
            (9e6, 9e6),
            (None, None),
        ],
    )
    pruned_index = stored.near(batch_df)
    assert (
        len(stored.whole().tiles.inputFiles()) > 50
        and len(stored.near(batch_df.filter("x > 0")).tiles.inputFiles()) <= 3
    )
    assert sorted(pruned_index.tag(batch_df).collect()) == sorted(
        index.tag(batch_df).collect()
    )

    full_grid_df = point_table(
        spark, [(200.0 * x + 7, 200.0 * y + 7) for x in range(40) for y in range(40)]
    )
    assert sorted(
        row.top for row in stored.near(full_grid_df).tag(full_grid_df).collect()
    ) == list(map(str, boxes))
    unmatched_df = batch_df.filter("point > 2")
    assert (
        stored.near(unmatched_df).tag(unmatched_df).select("top", "every").collect()
        == [(None, [])] * 2
    )


def test_stored_index_is_rebuilt_when_layer_changes(spark, tmp_path):
    town = towns.write(tmp_path, towns.tidy_town())
    point_df = point_table(spark, [(20.0, 50.0)])

    def get_land_use():
        return (
            Study(spark, town)
            .stored_index(f"{town}/index")
            .near(point_df)
            .tag(point_df)
            .first()
            .landuse
        )

    assert get_land_use() == "Multifamily"
    towns.write(tmp_path, {"land_use": [(99, box(0, 0, 30, 100), "Office")]})
    assert get_land_use() == "Office"
