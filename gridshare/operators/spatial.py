"""Spatial joins, implemented as equi-joins on square grid cells followed by an exact geometric predicate.

A layer is a DataFrame with a ``shape`` column; points are rows with ``x`` and ``y``. Boundaries are inclusive, hole
interiors are excluded, and null or empty shapes never match. The two sides must not share column names.

Cells with many polygon tiles are subdivided into quadtrees, so predicate evaluations scale linearly with row count.
Both join inputs come directly from a shuffle, so adaptive query execution can split a skewed cell across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions.shapes import IS_NON_EMPTY
from gridshare.functions.trapezoids import (
    covers,
    mean_positive_part,
    intersects,
    side_x_at,
    squared_distance_to_segment,
)
from gridshare.operators.groups import (
    join_groups,
    alias_exprs,
    with_group_aggregates,
    summarize,
    sum_exprs,
)
from gridshare.operators.quadtree import (
    FIRST_COMMON_SUBCELL,
    SAME_SUBCELL,
    SQUARE_KEY,
    Quadtree,
    split_crowded_cells,
    split_for_layers,
)
from gridshare.operators.tag_codes import TagCodec, build_tag_codecs
from gridshare.operators.tiling import (
    attributes,
    first_common_cell,
    materialize_trapezoids,
    tile,
    tile_boxes,
    with_attributes,
    with_cell,
    with_cells_around,
)
from gridshare.session import is_skew_join_forced, run_concurrently
from gridshare.settings import CELL_SIZE
from gridshare.sources.tables import materialize, union_all

# Aggregations over the tags of all polygons that cover a point. GREATEST ranks a null tag above all other values.
GREATEST = "greatest"
ALL = "all"


@dataclass(frozen=True)
class TagIndex:
    """A spatial index over multiple polygon layers that looks up points in all of them with a single join.

    ``reductions`` maps each layer's output column, in layer order, to ``GREATEST`` or ``ALL``.
    Tiles of a layer with a codec in ``codes`` store a ``_code`` instead of their ``_tag``.
    """

    tiles: DataFrame
    quadtree: Quadtree
    reductions: Mapping[str, str]
    codes: Mapping[int, TagCodec]

    @classmethod
    def of(
        cls,
        layers: Mapping[str, tuple[DataFrame, str, str]],
        cell_size: float = CELL_SIZE,
    ) -> "TagIndex":
        """Build an index from a mapping of output column to (layer, tag column, reduction)."""
        tagged = union_all(
            with_attributes(
                layer, f"{layer_id} AS _layer", f"cast({column} AS string) AS _tag"
            )
            for layer_id, (layer, column, _) in enumerate(layers.values())
        )
        return cls.of_stack(
            tagged,
            {name: reduction for name, (_, _, reduction) in layers.items()},
            cell_size,
        )

    @classmethod
    def of_stack(
        cls,
        layers: DataFrame,
        reductions: Mapping[str, str],
        cell_size: float = CELL_SIZE,
    ) -> "TagIndex":
        """Build an index from a union of all layers, with a zero-based ``_layer`` ID and a string ``_tag``."""
        layers = materialize_trapezoids(layers, cell_size)
        codecs, quadtree = run_concurrently(
            layers.sparkSession,
            lambda: build_tag_codecs(
                layers,
                [
                    i
                    for i, reduction in enumerate(reductions.values())
                    if reduction == GREATEST
                ],
            ),
            lambda: Quadtree.grow(tile(layers, cell_size), cell_size),
        )
        code_sql = ", ".join(
            f"if(_layer = {layer_id}, {codec.encode('_tag')}, NULL)"
            for layer_id, codec in codecs.items()
        )
        encoded = with_attributes(
            layers, "_layer", "_tag", f"bigint(coalesce({code_sql or 'NULL'})) AS _code"
        )
        tiles = tile(
            encoded.withColumn("_tag", F.expr("nvl2(_code, NULL, _tag)")), cell_size
        )
        return cls(quadtree.place_tiles(tiles), quadtree, reductions, codecs)

    def tag(self, points: DataFrame) -> DataFrame:
        """Add one tag column per layer to ``points``, which must not contain duplicate rows."""
        tags = {
            name: self._reduce(i, reduction)
            for i, (name, reduction) in enumerate(self.reductions.items())
        }
        # Also grouping by the join key avoids a shuffle, but would stop a default session from splitting a skewed cell.
        keys = (
            ["_home", *points.columns]
            if is_skew_join_forced(points.sparkSession)
            else points.columns
        )
        return summarize(
            _join_covering_tiles(points, self.tiles, self.quadtree, "left"), keys, tags
        ).drop("_home")

    def meeting(self, layer_name: str, other_name: str) -> DataFrame:
        """Return the distinct ``tag`` values of one layer whose shapes intersect any shape of another."""
        layer_id, other_id = map(list(self.reductions).index, (layer_name, other_name))
        sides = (
            self.tiles.filter(f"_layer = {side_id}") for side_id in (layer_id, other_id)
        )
        tag = self.codes[layer_id].decode("_code") if layer_id in self.codes else "_tag"
        return (
            _join_intersecting(*sides, [SAME_SUBCELL], "left_semi")
            .selectExpr(f"{tag} AS tag")
            .distinct()
        )

    def _reduce(self, layer_id: int, reduction: str) -> str:
        tag = f"if(_layer = {layer_id}, _tag, NULL)"
        if reduction == ALL:
            return f"sort_array(collect_set({tag}))"
        if layer_id in self.codes:
            return self.codes[layer_id].decode(
                f"max(if(_layer = {layer_id}, _code, NULL))"
            )
        return f"if(bool_or(_layer = {layer_id} AND _tag IS NULL), NULL, max({tag}))"


def point_in_polygon_join(
    points: DataFrame,
    polygons: DataFrame,
    how: str = "inner",
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Join each point to the attributes of every polygon that covers it.

    ``left`` also keeps unmatched points and ``right`` unmatched polygons. Both sides need an ID column, since
    the matched pairs are deduplicated.
    """
    columns = [*points.columns, *attributes(polygons)]
    cell_join_type = {"inner": "inner", "left": "left", "right": "inner"}[how]
    # As in TagIndex.tag, keeping the join key avoids a shuffle.
    keys = ["_home", *columns] if is_skew_join_forced(points.sparkSession) else columns
    matches = (
        _join_covering_tiles(points, *_index_layer(polygons, cell_size), cell_join_type)
        .select(*keys)
        .distinct()
        .drop("_home")
    )
    if how == "right":
        return join_groups(
            polygons.drop("shape"), matches, attributes(polygons), "left"
        ).select(*columns)
    return matches


def filter_points_outside(
    points: DataFrame, polygons: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return the points that are not covered by any polygon."""
    return _join_covering_tiles(
        points, *_index_layer(with_attributes(polygons), cell_size), "left_anti"
    ).select(*points.columns)


def _materialize_tiles(layer: DataFrame, cell_size: float) -> DataFrame:
    return tile(materialize_trapezoids(layer, cell_size), cell_size)


def _index_layer(layer: DataFrame, cell_size: float) -> tuple[DataFrame, Quadtree]:
    tiles = _materialize_tiles(layer, cell_size)
    quadtree = Quadtree.grow(tiles, cell_size)
    return quadtree.place_tiles(tiles), quadtree


def _co_partition_tiles(
    left: DataFrame, right: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    return split_for_layers(
        _materialize_tiles(left, cell_size),
        _materialize_tiles(right, cell_size),
        cell_size,
    )


def _join_covering_tiles(
    points: DataFrame, tiles: DataFrame, quadtree: Quadtree, how: str
) -> DataFrame:
    # Rows with null coordinates never match. Salt their join key with a row hash to avoid skew on the null key.
    join_key = F.coalesce("_cell", F.xxhash64(*points.columns))
    keyed_points = quadtree.place_points(points).select(
        *points.columns, join_key.alias("_home")
    )
    return keyed_points.join(
        tiles, F.expr(f"_home = {SQUARE_KEY} AND {covers('x', 'y')}"), how
    )


def explode_grid_ids(df: DataFrame) -> DataFrame:
    """Explode ``grid_ids`` into one row per ``grid_id``, keeping all other columns unchanged."""
    return df.selectExpr("* EXCEPT (grid_ids)", "explode(grid_ids) AS grid_id")


def zonal_sum(
    df: DataFrame, cells: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum measures by ``grid_id`` and ``by`` and join the totals to ``cells``. Empty cells are filled with zeros."""
    keys = ["grid_id", *by]
    return cells.join(summarize(df, keys, sum_exprs(measures)), keys, "left").fillna(
        0, list(measures)
    )


def filter_intersecting(
    polygons: DataFrame, key: str, mask: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return the unclipped polygons that intersect any shape in ``mask``, or equivalently the union of its shapes."""
    return polygons.join(
        find_intersecting_keys(polygons, key, mask, cell_size), key, "left_semi"
    )


def find_intersecting_keys(
    polygons: DataFrame, key: str, mask: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return the distinct keys of the polygons that intersect any shape in ``mask``."""
    tiles = _co_partition_tiles(
        with_attributes(polygons, key), with_attributes(mask), cell_size
    )
    return (
        _join_intersecting(*tiles, [SAME_SUBCELL], "left_semi").select(key).distinct()
    )


def find_intersecting_pairs(
    left: DataFrame, right: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return the deduplicated attributes of every intersecting pair of left and right shapes."""
    pairs = _join_intersecting(
        *_co_partition_tiles(left, right, cell_size), [SAME_SUBCELL]
    )
    return pairs.select(*attributes(left), *attributes(right)).distinct()


def find_touching_pairs(
    layer: DataFrame,
    key: str,
    match_cols: Sequence[str] = (),
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the pairs ``<key>_a`` < ``<key>_b`` within a layer that touch or overlap and have equal ``match_cols``."""
    tiles = split_crowded_cells(
        tile(layer.select(key, *match_cols, "shape"), cell_size), cell_size
    )
    pairs = _join_intersecting(
        tiles,
        tiles,
        [
            SAME_SUBCELL,
            f"a.{key} < b.{key}",
            *(f"a.{name} = b.{name}" for name in match_cols),
        ],
    )
    return pairs.selectExpr(f"a.{key} AS {key}_a", f"b.{key} AS {key}_b").distinct()


def find_touching_pairs_by_bbox(
    layer: DataFrame, key: str, cell_size: float
) -> DataFrame:
    """Return the same pairs as ``find_touching_pairs``, faster for large layers of compact shapes that rarely touch.

    A bounding box join finds candidate pairs, and only those shapes are decomposed and tested pairwise.
    """
    shapes = layer.select(key, "shape")
    boxes = split_crowded_cells(tile_boxes(shapes, cell_size), cell_size)
    candidates = _join_intersecting(boxes, boxes, [SAME_SUBCELL, f"a.{key} < b.{key}"])
    candidates = materialize(
        candidates.selectExpr(f"a.{key}", f"b.{key} AS _other", "a._cell").distinct()
    )

    candidate_keys = candidates.selectExpr(f"explode(array({key}, _other)) AS {key}")
    tiles = tile(shapes.join(candidate_keys, key, "left_semi"), cell_size).hint("merge")
    pairs = _join_intersecting(
        candidates.join(tiles, [key, "_cell"]),
        tiles,
        [f"a._other = b.{key}"],
        "left_semi",
    )
    return pairs.selectExpr(f"{key} AS {key}_a", f"_other AS {key}_b").distinct()


def filter_multi_zone_candidates(
    layer: DataFrame,
    key: str,
    zones: DataFrame,
    zone_key: str,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the rows whose bounding box intersects more than one zone. Only these can span multiple zones."""
    boxes = tile_boxes(layer.select(key, "shape"), cell_size)
    tiles = _materialize_tiles(with_attributes(zones, zone_key), cell_size)
    pairs = _join_intersecting(
        *split_for_layers(boxes, tiles, cell_size), [SAME_SUBCELL]
    )
    multi_zone = summarize(
        pairs, [key], {"several": f"min({zone_key}) < max({zone_key})"}
    ).filter("several")
    return layer.join(materialize(multi_zone.select(key)), key, "left_semi")


def _join_intersecting(
    left: DataFrame, right: DataFrame, conditions: Sequence[str], how: str = "inner"
) -> DataFrame:
    return _join_on_cell(left, right, [*conditions, intersects("a.", "b.")], how)


def _join_on_cell(
    left: DataFrame, right: DataFrame, conditions: Sequence[str], how: str = "inner"
) -> DataFrame:
    return left.alias("a").join(
        right.alias("b"), F.expr(" AND ".join([*conditions, "a._cell = b._cell"])), how
    )


def with_canonical_key(
    layer: DataFrame, key: str, match_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep non-empty shapes and add ``original``, the minimum key among rows with equal shape and ``match_cols``.

    Joining only the canonical rows avoids pairing every duplicate with every other.
    """
    hashed = layer.filter(IS_NON_EMPTY).selectExpr(
        "*", "sha2(string(shape), 256) AS _digest"
    )
    return materialize(
        with_group_aggregates(
            hashed, [*match_cols, "_digest"], {"original": f"min({key})"}
        ).drop("_digest")
    )


def compute_overlap_areas(
    left: DataFrame, right: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Sum intersection area as ``overlap_sqm`` by left and right attributes. Nearby pairs may appear with area 0."""
    keys = {name: name for name in (*attributes(left), *attributes(right))}
    dedup_conditions = [
        SAME_SUBCELL,
        FIRST_COMMON_SUBCELL,
        first_common_cell(cell_size),
    ]
    return _integrate_overlap(
        *_co_partition_tiles(left, right, cell_size), keys, dedup_conditions
    )


def compute_self_overlap_areas(
    layer: DataFrame, key: str, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Compute ``overlap_sqm`` for pairs within a layer. Attributes are suffixed ``_a`` (the smaller key) and ``_b``."""
    tiles = split_crowded_cells(tile(layer, cell_size), cell_size)
    keys = {
        f"{name}_{side}": f"{side}.{name}"
        for name in attributes(layer)
        for side in "ab"
    }
    dedup_conditions = [
        SAME_SUBCELL,
        f"a.{key} < b.{key}",
        FIRST_COMMON_SUBCELL,
        first_common_cell(cell_size),
    ]
    return _integrate_overlap(tiles, tiles, keys, dedup_conditions)


def _integrate_overlap(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str],
    conditions: Sequence[str],
) -> DataFrame:
    """Integrate the overlap width of each trapezoid pair over their shared y range within a grid row.

    At a given y, the width is ``(a.right - b.left) - (a.right - b.right) - (a.left - b.left) + (a.left - b.right)``,
    with each parenthesized offset clamped to 0 if negative.
    """
    low = "greatest(a._south, b._south)"
    high = "least(a._north, b._north)"
    signs = {
        ("right", "left"): "+",
        ("right", "right"): "-",
        ("left", "left"): "-",
        ("left", "right"): "+",
    }
    x_offsets = {
        f"_{a}_{b}_{end}": f"{side_x_at(a, y, 'a.')} - {side_x_at(b, y, 'b.')}"
        for a, b in signs
        for end, y in (("low", low), ("high", high))
    }
    width = " ".join(
        sign + mean_positive_part(f"_{a}_{b}_low", f"_{a}_{b}_high")
        for (a, b), sign in signs.items()
    )
    boxes_overlap = [
        "a._south < b._north",
        "b._south < a._north",
        "a._west < b._east",
        "b._west < a._east",
    ]
    pairs = _join_on_cell(left, right, [*boxes_overlap, *conditions])
    pairs = pairs.selectExpr(
        *alias_exprs(keys), *alias_exprs(x_offsets), f"{high} - {low} AS _height"
    )
    return summarize(pairs, keys, {"overlap_sqm": f"sum(_height * ({width}))"})


def with_nearest_polygon(
    points: DataFrame,
    polygons: DataFrame,
    key: str,
    max_distance: float,
    tie_tolerance: float = 1e-6,
) -> DataFrame:
    """Add the ``key`` of the nearest polygon and its ``distance_m`` to points that lie outside all polygons.

    Both are null if no polygon is within ``max_distance``. Ties within ``tie_tolerance`` resolve to the largest key.
    """
    cell_size = max(max_distance / 2, CELL_SIZE)
    corners = {
        f"_{side}{end}": f"{side_x_at(side, end)} - x"
        for side in ("left", "right")
        for end in ("_bottom", "_top")
    }
    ring = [
        ("_left_bottom", "_south"),
        ("_right_bottom", "_south"),
        ("_right_top", "_north"),
        ("_left_top", "_north"),
    ]
    squared_distances = ", ".join(
        squared_distance_to_segment(*ring[index - 1], *ring[index])
        for index in range(4)
    )
    candidates = (
        with_cells_around(
            points.select("x", "y").distinct(), max_distance + tie_tolerance, cell_size
        )
        .join(tile(with_attributes(polygons, key), cell_size).hint("merge"), "_cell")
        .selectExpr(
            "x",
            "y",
            key,
            *alias_exprs(corners),
            "_bottom - y AS _south",
            "_top - y AS _north",
        )
    )
    by_polygon = summarize(
        candidates,
        ["x", "y", key],
        {"_distance": f"sqrt(min(least({squared_distances})))"},
    )
    nearest = by_polygon.selectExpr(
        "*", "min(_distance) OVER (PARTITION BY x, y) AS distance_m"
    ).filter(
        f"_distance <= distance_m + {tie_tolerance!r}D AND distance_m <= {float(max_distance)!r}D"
    )
    return join_groups(
        points,
        summarize(nearest, ["x", "y", "distance_m"], {key: f"max({key})"}),
        ["x", "y"],
        "left",
    )


def find_pairs_within_distance(
    points: DataFrame, distance: float, cell_size: float
) -> DataFrame:
    """Return the ordered pairs of points at most ``distance`` apart, including self-pairs, aliased ``a`` and ``b``."""
    within_distance = within_distance_sql("a.x - b.x", "a.y - b.y", distance)
    return _join_on_cell(
        with_cell(points, cell_size),
        with_cells_around(points, distance, cell_size),
        [within_distance],
    )


def within_distance_sql(dx: str, dy: str, distance: float) -> str:
    """Return a SQL predicate that checks whether the Euclidean length of an offset is at most ``distance``."""
    return f"pow({dx}, 2) + pow({dy}, 2) <= {float(distance) ** 2!r}D"
