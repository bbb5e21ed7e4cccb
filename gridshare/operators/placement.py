"""Spatial pipeline stages: assign footprints to blocks, allocate block measures to buildings, aggregate to the grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.operators.apportion import (
    TIERS,
    choose_tiers,
    add_land_use_category,
    derive_rates,
    drop_empty_fallbacks,
    fill_weights,
    build_footprint_sites,
    allocate_site_measures,
    split_area_by_use,
    build_placeholder_sites,
)
from gridshare.operators.geometry import with_interior_point
from gridshare.operators.groups import find_hot_keys, summarize, sum_exprs
from gridshare.operators.ordering import assign_row_ids, running_totals
from gridshare.operators.spatial import (
    ALL,
    GREATEST,
    TagIndex,
    find_intersecting_keys,
    point_in_polygon_join,
    zonal_sum,
)
from gridshare.operators.tiling import materialize_trapezoids
from gridshare.settings import (
    CELL_SIZE,
    FALLBACK_LABEL,
    MEASURES,
    MIXED_USE_RES_PERCENT,
    RATES,
)
from gridshare.sources.tables import materialize, union_all

BUILDING_VALUES = (
    "census_block_geoid",
    "landuse",
    "building_area_sqm",
    "res_weight",
    "job_weight",
    "expected_median_income",
    *MEASURES,
)
ORIGINAL_ID = "coalesce(cast(objectid AS string), census_block_geoid)"

# Skewed blocks are salted into buckets of about this many footprints so that they can be spread across tasks.
FOOTPRINTS_PER_BUCKET = 100_000

_BLOCK_KEY = "census_block_geoid"
_BUCKET_KEYS = [_BLOCK_KEY, "_lane"]
_HAS_LABEL = f"coalesce(landuse != '{FALLBACK_LABEL}', false)"


def build_location_index(
    land_use: DataFrame,
    block_shapes: DataFrame,
    grid: DataFrame | None = None,
    cell_size: float = CELL_SIZE,
) -> TagIndex:
    """An index that gives a point one ``landuse``, one ``census_block_geoid`` and, with a grid, all its ``grid_ids``.

    Where several polygons cover the point, the greatest label and the greatest geoid win, and a polygon without a
    label beats any with one.
    """
    sources = (land_use, "desc2020"), (block_shapes, "geoid"), (grid, "grid_id")
    tags = get_location_tags(grid is not None)
    return TagIndex.of(
        {name: (*source, tags[name]) for name, source in zip(tags, sources)}, cell_size
    )


def get_location_tags(include_grid: bool) -> dict[str, str]:
    """Return the columns that the ``build_location_index`` index adds, mapped to their aggregations."""
    return {"landuse": GREATEST, "census_block_geoid": GREATEST} | (
        {"grid_ids": ALL} if include_grid else {}
    )


def build_grid_index(grid: DataFrame, cell_size: float = CELL_SIZE) -> TagIndex:
    """Build an index that tags points with ``grid_ids`` only."""
    return TagIndex.of({"grid_ids": (grid, "grid_id", ALL)}, cell_size)


def to_points(layer: DataFrame) -> DataFrame:
    """Replace each shape with ``building_area_sqm`` and its interior point to avoid shuffling geometries."""
    return with_interior_point(layer, "building_area_sqm").drop("shape")


def enrich_buildings(footprints: DataFrame, index: TagIndex) -> DataFrame:
    """Add each footprint's area and the index's tags at its interior point."""
    tags = index.tag(to_points(footprints.select("objectid", "shape"))).drop("x", "y")
    return footprints.join(tags, "objectid", "left")


def locate_sites(
    footprints: DataFrame, block_outlines: DataFrame, index: TagIndex
) -> DataFrame:
    """Return footprint and block placeholder sites with their points and tags, using a single spatial join."""
    shapes = union_all(
        [
            footprints.select("objectid", "shape"),
            block_outlines.select("geoid", "shape"),
        ]
    )
    return (
        index.tag(to_points(shapes))
        .selectExpr(
            "* EXCEPT (geoid, census_block_geoid, landuse, building_area_sqm)",
            "coalesce(geoid, census_block_geoid) AS census_block_geoid",
            "if(geoid IS NULL, landuse, NULL) AS landuse",
            "if(geoid IS NULL, building_area_sqm, 0D) AS building_area_sqm",
            "if(geoid IS NULL, 1L, 0L) AS footprint_count",
        )
        .filter("census_block_geoid IS NOT NULL")
    )


def allocate_to_buildings(
    blocks: DataFrame,
    tagged: DataFrame,
    footprints: DataFrame,
    block_shapes: DataFrame,
    land_use_lookup: DataFrame,
    res_percent: float = MIXED_USE_RES_PERCENT,
) -> DataFrame:
    """Return the building table: one numbered row per footprint in a known block, or per block without footprints.

    ``tagged`` holds each footprint's area, land use and block, and is read three times. It may be ``footprints``
    itself, which avoids joining the two. Block totals and row offsets are precomputed, so a single shuffle by block
    assigns weights and row IDs, and measures are never shuffled with the geometries.
    """
    tag_columns = ("objectid", "building_area_sqm", "landuse", _BLOCK_KEY)
    tags = build_footprint_sites(tagged.select(*tag_columns))
    blocks = blocks.withColumnRenamed("geoid", _BLOCK_KEY)
    hot_blocks = F.broadcast(materialize(find_hot_keys(tags, [_BLOCK_KEY], {})))

    def with_salt(sites: DataFrame) -> DataFrame:
        salt_expr = f"pmod(xxhash64(objectid), coalesce(ceil(_hot_rows / {FOOTPRINTS_PER_BUCKET}), 1)) AS _lane"
        return sites.join(hot_blocks, _BLOCK_KEY, "left").selectExpr(
            *sites.columns, salt_expr
        )

    def with_area_by_use(sites: DataFrame) -> DataFrame:
        return split_area_by_use(
            add_land_use_category(sites, F.broadcast(land_use_lookup)),
            "building_area_sqm",
            res_percent,
        )

    buckets = _compute_bucket_totals(blocks, with_area_by_use(with_salt(tags)))
    if footprints is tagged:
        footprint_sites = build_footprint_sites(tagged.select(*tag_columns, "shape"))
    else:
        footprint_sites = tags.join(
            footprints.select("objectid", "shape"), "objectid", "left"
        )
    unbuilt_blocks = buckets.filter("total_footprint_count = 0").selectExpr(
        f"{_BLOCK_KEY} AS geoid", "_lane"
    )
    placeholders = build_placeholder_sites(
        unbuilt_blocks.join(block_shapes.select("geoid", "shape"), "geoid", "left")
    )
    # Sort rows that may be dropped last in their bucket so that they leave no gaps in the row IDs.
    window = f"PARTITION BY {', '.join(_BUCKET_KEYS)} ORDER BY {_HAS_LABEL} DESC, landuse, building_area_sqm, objectid"
    sites = union_all([with_salt(footprint_sites), placeholders]).selectExpr(
        "*", f"row_number() OVER ({window}) AS _place"
    )
    weighted = fill_weights(
        choose_tiers(
            with_area_by_use(
                sites.join(buckets.join(blocks, _BLOCK_KEY), _BUCKET_KEYS)
            ),
            TIERS,
        )
    )
    allocated = allocate_site_measures(
        drop_empty_fallbacks(weighted.fillna(FALLBACK_LABEL, ["landuse"]))
    )
    return allocated.selectExpr(
        "_before + _place AS objectid",
        f"{ORIGINAL_ID} AS original_id",
        "shape",
        *BUILDING_VALUES,
    )


def _compute_bucket_totals(blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each salt bucket with its block's area and footprint totals and its building row offset, ``_before``."""
    sum_columns = [
        *dict.fromkeys(basis for bases in TIERS.values() for basis in bases),
        "footprint_count",
    ]
    subtotals = summarize(
        sites,
        _BUCKET_KEYS,
        sum_exprs(sum_columns) | {"_labelled": f"count_if({_HAS_LABEL})"},
    )
    buckets = blocks.selectExpr(
        _BLOCK_KEY, "pop_total > 0 OR jobs_total > 0 AS _in_use"
    ).join(subtotals, _BLOCK_KEY, "left")
    totals = buckets.fillna(0, ["_lane", "footprint_count", "_labelled"]).selectExpr(
        *_BUCKET_KEYS,
        *(
            f"sum({name}) OVER (PARTITION BY {_BLOCK_KEY}) AS total_{name}"
            for name in sum_columns
        ),
        "if(_in_use, greatest(footprint_count, 1), _labelled) AS _rows",
    )
    offsets = running_totals(totals, [], _BUCKET_KEYS, "_rows")
    return offsets.withColumnRenamed("weight_before", "_before").drop(
        "_rows", "weight_total"
    )


def study_cells(
    grid: DataFrame, grid_trapezoids: DataFrame, land_use: DataFrame, cell_size: float
) -> DataFrame:
    """Return the grid cells that intersect the study area, as defined by the land use polygons."""
    # One intersection is enough to keep a cell, so coarser join cells reduce rows without adding intersection tests.
    intersecting_ids = find_intersecting_keys(
        grid_trapezoids, "grid_id", land_use, 2 * cell_size
    )
    return grid.select("grid_id", "shape").join(
        intersecting_ids, "grid_id", "left_semi"
    )


def format_hex_table(totals: DataFrame) -> DataFrame:
    """Add row IDs and rates to fully aggregated cells, placing each rate after the total that it describes."""
    rate_by_measure = {
        rate.part: name for name, rate in RATES.items() if name != "jobs_per_household"
    }
    columns = [
        name
        for measure in MEASURES
        for name in (measure, rate_by_measure.get(measure))
        if name
    ]
    numbered = derive_rates(assign_row_ids(totals, "objectid"))
    return numbered.select(
        "objectid", "grid_id", "shape", *columns, "jobs_per_household"
    )


def apportion_to_grid(
    buildings: DataFrame, grid: DataFrame, mask: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Aggregate buildings into the hex table, counting each in every cell in the mask that covers its point."""
    grid_trapezoids = materialize_trapezoids(grid.select("grid_id", "shape"), cell_size)
    return sum_into_cells(
        buildings,
        grid_trapezoids,
        study_cells(grid, grid_trapezoids, mask, cell_size),
        cell_size,
    )


def sum_into_cells(
    buildings: DataFrame,
    grid_trapezoids: DataFrame,
    cells: DataFrame,
    cell_size: float,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Aggregate like ``apportion_to_grid``, using precomputed grid trapezoids and the ``cells`` in the mask.

    If the source ``blocks`` of the allocation are given, each row carries its two weights through the spatial join
    instead of its measures. The weights are summed by block and cell, then used to allocate the block's measures.
    """
    weights = ("res_weight", "job_weight")
    value_columns = MEASURES if blocks is None else (_BLOCK_KEY, *weights)
    points = to_points(buildings.select("objectid", "shape", *value_columns)).drop(
        "building_area_sqm"
    )
    matched = point_in_polygon_join(points, grid_trapezoids, cell_size=cell_size)
    if blocks is not None:
        matched = allocate_site_measures(
            summarize(
                matched, ["grid_id", f"{_BLOCK_KEY} AS geoid"], sum_exprs(weights)
            ).join(blocks, "geoid")
        )
    return format_hex_table(zonal_sum(matched, cells, MEASURES))
