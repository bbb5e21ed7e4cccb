"""Dasymetric apportionment: allocating a zone's counts to the smaller spatial units inside it.

Below the block level, counts are allocated to *sites*. A site is a footprint, an aggregate of similar footprints, or a
placeholder that receives the counts of a block without footprints. Every site has ``census_block_geoid``, ``landuse``,
``building_area_sqm`` and ``footprint_count``, which is 0 for a placeholder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.operators.groups import (
    alias_exprs,
    with_group_aggregates,
    summarize,
    sum_exprs,
)
from gridshare.operators.zones import join_hierarchy
from gridshare.settings import (
    BLOCK_GROUP,
    FALLBACK_LABEL,
    JOB_MEASURES,
    MIXED_USE_RES_PERCENT,
    RATES,
    RESIDENT_MEASURES,
    APPORTIONED_MEASURES,
    Rate,
)

# Area columns used to allocate residents and jobs, in order of preference.
TIERS = {
    "res": ("res_area_sqm", "used_area_sqm", "building_area_sqm"),
    "job": ("job_area_sqm", "used_area_sqm", "building_area_sqm"),
}
NO_AREA_TIER = 4


def add_share_weights(df: DataFrame, parent_col: str, basis_col: str) -> DataFrame:
    """Add ``weight``, each row's share of its parent's ``basis_col``, or an equal share if that total isn't positive.

    Also adds ``parent_total`` and ``parent_rows``. Uses a plain window with no skew handling, intended for the census
    hierarchy, whose key format limits a block group to 1,000 blocks.
    """
    window = f"OVER (PARTITION BY {parent_col})"
    totals = df.selectExpr(
        "*",
        f"sum({basis_col}) {window} AS parent_total",
        f"count(*) {window} AS parent_rows",
    )
    return totals.selectExpr(
        "*",
        f"if(parent_total > 0, {basis_col} / parent_total, 1 / parent_rows) AS weight",
    )


def apply_weights(
    df: DataFrame, measures: Mapping[str, Sequence[str]], fill: float | None = None
) -> DataFrame:
    """Multiply each measure by the weight column it is listed under. ``fill`` replaces null products."""
    products = {
        name: F.expr(f"{name} * {weight}")
        for weight, names in measures.items()
        for name in names
    }
    scaled = df.withColumns(products)
    return scaled if fill is None else scaled.fillna(fill, list(products))


def allocate_to_blocks(block_groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Allocate cleaned survey measures to cleaned blocks by population. Median income is copied unchanged."""
    joined = join_hierarchy(
        blocks,
        block_groups.select("geoid", "median_income", *APPORTIONED_MEASURES),
        BLOCK_GROUP,
    )
    allocated = apply_weights(
        add_share_weights(joined, "parent_id", "pop_total"),
        {"weight": APPORTIONED_MEASURES},
        fill=0.0,
    )
    households, income, *other_measures = APPORTIONED_MEASURES
    return allocated.select(
        *blocks.columns, "median_income", income, households, *other_measures
    )


def add_land_use_category(df: DataFrame, land_use_lookup: DataFrame) -> DataFrame:
    """Look up ``landuse`` by exact match. Adds a ``known`` flag and ``category``, which defaults to 'None'."""
    lookup = land_use_lookup.selectExpr("landuse", "building_category", "true AS known")
    return df.join(lookup, "landuse", "left").selectExpr(
        *df.columns,
        "coalesce(known, false) AS known",
        "coalesce(building_category, 'None') AS category",
    )


def split_area_by_use(
    df: DataFrame, area_col: str, res_percent: float | str = MIXED_USE_RES_PERCENT
) -> DataFrame:
    """Add the residential, job and any-use portions of ``area_col``, based on ``category``.

    ``res_percent`` is the residential percentage of mixed-use area, given as a number or a column name.
    """
    res_share = f"{res_percent} / 100D"
    job_share = f"(100 - {res_percent}) / 100D"
    shares = {
        "res_area_sqm": f"CASE category WHEN 'Residential' THEN 1 WHEN 'Both' THEN {res_share} ELSE 0 END",
        "job_area_sqm": f"CASE category WHEN 'Job Site' THEN 1 WHEN 'Both' THEN {job_share} ELSE 0 END",
        "used_area_sqm": "if(category = 'None', 0, 1)",
    }
    return df.selectExpr(
        "*",
        *alias_exprs({name: f"{area_col} * {share}" for name, share in shares.items()}),
    )


def add_tiered_weights(
    df: DataFrame,
    keys: Sequence[str],
    tiers: Mapping[str, Sequence[str]],
    also_total: Sequence[str] = (),
) -> DataFrame:
    """Weight the rows of each group by the first basis column with a positive group total.

    Adds a 1-based ``<name>_tier`` and ``<name>_weight`` for every name in ``tiers``. If no basis qualifies, the
    tier is one past the last and the weight is null. Also adds the group sum of each basis and ``also_total``
    column as ``total_<column>``.
    """
    sum_cols = dict.fromkeys(
        [*(basis for bases in tiers.values() for basis in bases), *also_total]
    )
    return choose_tiers(
        with_group_aggregates(
            df, keys, {f"total_{name}": f"sum({name})" for name in sum_cols}
        ),
        tiers,
    )


def choose_tiers(totals: DataFrame, tiers: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add tiers and weights as in ``add_tiered_weights``, using precomputed ``total_<basis>`` columns."""
    exprs = {}
    for name, bases in tiers.items():
        tier = " ".join(
            f"WHEN total_{basis} > 0 THEN {number}"
            for number, basis in enumerate(bases, 1)
        )
        weight = " ".join(
            f"WHEN total_{basis} > 0 THEN {basis} / total_{basis}" for basis in bases
        )
        exprs |= {
            f"{name}_tier": f"CASE {tier} ELSE {len(bases) + 1} END",
            f"{name}_weight": f"CASE {weight} END",
        }
    return totals.selectExpr("*", *alias_exprs(exprs))


def build_footprint_sites(tagged_footprints: DataFrame) -> DataFrame:
    """Convert tagged footprints to sites, dropping those outside any block."""
    return tagged_footprints.filter("census_block_geoid IS NOT NULL").selectExpr(
        "*", "1L AS footprint_count"
    )


def build_placeholder_sites(blocks: DataFrame) -> DataFrame:
    """Build a placeholder site for each ``geoid``, preserving any other columns."""
    placeholders = blocks.withColumnRenamed("geoid", "census_block_geoid")
    return placeholders.selectExpr(
        "*",
        "string(NULL) AS landuse",
        "0D AS building_area_sqm",
        "0L AS footprint_count",
    )


def aggregate_sites(sites: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate footprints by block, land use and the SQL expressions in ``by``.

    Weights are proportional to area, so an aggregated site receives exactly the sum of its footprints' allocations.
    Jobs that only need sums can therefore process a few rows per block instead of one per building.
    """
    flags = {"_stand_in": "footprint_count = 0", "_negative": "building_area_sqm < 0"}
    keys = ["census_block_geoid", "landuse", *alias_exprs(flags), *by]
    return summarize(
        sites, keys, sum_exprs(["building_area_sqm", "footprint_count"])
    ).drop(*flags)


def add_site_weights(
    sites: DataFrame,
    res_percent: float | str = MIXED_USE_RES_PERCENT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add resident and job tiers and weights to classified sites, grouped by block and ``by``.

    Placeholders are dropped for blocks that have footprints. Weights are null in blocks with no building area.
    ``sites`` is read twice.
    """
    areas = split_area_by_use(sites, "building_area_sqm", res_percent)
    weighted = add_tiered_weights(
        areas, ["census_block_geoid", *by], TIERS, also_total=["footprint_count"]
    )
    return weighted.filter("footprint_count > 0 OR total_footprint_count = 0").select(
        *sites.columns,
        "res_tier",
        "job_tier",
        "res_weight",
        "job_weight",
        "total_footprint_count",
    )


def fill_weights(sites: DataFrame, conserve: bool = False) -> DataFrame:
    """Fill null weights in blocks with no building area, and add ``row_count``, the number of source rows per site.

    By default each source row in such a block receives the full block total, so the block is counted once per row.
    With ``conserve`` the total is split evenly.
    """
    row_count = "greatest(footprint_count, 1)"
    default_weight = (
        f"{row_count} / greatest(total_footprint_count, 1)" if conserve else row_count
    )
    weights = {
        f"{name}_weight": F.expr(f"coalesce({name}_weight, {default_weight})")
        for name in TIERS
    }
    return sites.withColumns(weights | {"row_count": F.expr(row_count)})


def join_with_fallback(
    blocks: DataFrame, sites: DataFrame, conserve: bool = False
) -> DataFrame:
    """Join block measures to weighted sites. Placeholders and footprints with null land use get the fallback label."""
    filled = fill_weights(sites, conserve).fillna(FALLBACK_LABEL, ["landuse"])
    return filled.join(
        blocks.withColumnRenamed("geoid", "census_block_geoid"), "census_block_geoid"
    )


def drop_empty_fallbacks(
    df: DataFrame, measures: Sequence[str] = ("pop_total", "jobs_total")
) -> DataFrame:
    """Drop rows that have the fallback label and no positive value in any of ``measures``."""
    return df.filter(
        " OR ".join(
            [f"landuse != '{FALLBACK_LABEL}'", *(f"{name} > 0" for name in measures)]
        )
    )


def allocate_to_sites(
    blocks: DataFrame, sites: DataFrame, conserve: bool = False
) -> DataFrame:
    """Allocate apportioned block measures to weighted sites. Sites with no matching block are dropped.

    By default, fallback rows of blocks with no population or jobs are dropped, even if households were allocated
    to them. With ``conserve`` these rows are kept and nothing is double-counted.
    """
    joined = join_with_fallback(blocks, sites, conserve)
    return allocate_site_measures(joined if conserve else drop_empty_fallbacks(joined))


def allocate_site_measures(sites: DataFrame) -> DataFrame:
    """Scale the block measures on each site by its weights. Median income is only renamed."""
    allocated = apply_weights(
        sites, {"res_weight": RESIDENT_MEASURES, "job_weight": JOB_MEASURES}
    )
    return allocated.withColumnRenamed("median_income", "expected_median_income")


def derive_rates(df: DataFrame, rates: Mapping[str, Rate] = RATES) -> DataFrame:
    """Add rates computed from aggregated counts. A rate is 0 if its denominator is zero or null."""
    rate_exprs = {
        name: f"coalesce({'1 - ' if rate.complement else ''}try_divide({rate.part}, {rate.whole}), 0D)"
        for name, rate in rates.items()
    }
    return df.selectExpr("*", *alias_exprs(rate_exprs))
