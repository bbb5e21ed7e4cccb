"""Census tables and their zone hierarchy, in which a parent zone's key is a prefix of its children's keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.operators.groups import alias_exprs, summarize, sum_exprs
from gridshare.settings import (
    CENSUS_KEY,
    CENSUS_MEASURES,
    INCOME_MEASURES,
    SURVEY_KEY,
    SURVEY_MEASURES,
)

MeasureSpec = Mapping[str, Sequence[str]]

SURVEY_GEOID = f"concat({', '.join(SURVEY_KEY)})"
CENSUS_GEOID = f"concat({', '.join(CENSUS_KEY)})"
# The jobs table stores its key as a number, so GEOIDs with a leading zero lose it and match no block.
JOBS_GEOID = "cast(w_geocode AS string)"


def zone_key_sql(key: str, length: int | str) -> str:
    """Return SQL for the parent zone's key: the first ``length`` characters of ``key``."""
    return f"substring({key}, 1, {length})"


def clean_block_groups(
    survey: DataFrame, spec: MeasureSpec = SURVEY_MEASURES
) -> DataFrame:
    """Project survey rows to ``geoid`` and the measures defined in ``spec``."""
    return survey.selectExpr(f"{SURVEY_GEOID} AS geoid", *_measures(spec))


def clean_census_blocks(
    census: DataFrame, spec: MeasureSpec = CENSUS_MEASURES
) -> DataFrame:
    """Project census rows to ``geoid`` and the measures defined in ``spec``."""
    return census.selectExpr(f"{CENSUS_GEOID} AS geoid", *_measures(spec))


def _measures(spec: MeasureSpec) -> list[str]:
    """Return SQL summing each measure's columns. Counts are rounded half to even and are null on 32-bit overflow."""
    totals = {name: " + ".join(columns) for name, columns in spec.items()}
    counts = {
        name: f"try_cast(rint({total}) AS int)"
        for name, total in totals.items()
        if name not in INCOME_MEASURES
    }
    return alias_exprs(totals | counts)


def attach_jobs(blocks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add each block's job counts, in total and by wage band. Missing values are filled with 0."""
    bands = {
        "jobs_total": "c000",
        "jobs_over_40k_total": "ce03",
        "jobs_under_40k_total": "c000 - ce03",
    }
    jobs_by_block = jobs.selectExpr(f"{JOBS_GEOID} AS geoid", *alias_exprs(bands))
    return blocks.join(jobs_by_block, "geoid", "left").fillna(0, list(bands))


def join_hierarchy(
    children: DataFrame,
    parents: DataFrame,
    prefix_len: int,
    keep: str = "children",
    key: str = "geoid",
) -> DataFrame:
    """Join child zones to their parent zones, keeping all ``children`` or all ``parents``.

    Both tables identify zones by ``key``; the parent's key is renamed to ``parent_id``.
    """
    how = {"children": "left", "parents": "right"}[keep]
    children = children.selectExpr("*", f"{zone_key_sql(key, prefix_len)} AS parent_id")
    return children.join(parents.withColumnRenamed(key, "parent_id"), "parent_id", how)


def filter_by_prefix(df: DataFrame, key: str, prefixes: Iterable[str]) -> DataFrame:
    """Return the zones whose key starts with any of the given parent zone prefixes."""
    return df.filter(
        reduce(
            or_, (F.col(key).startswith(prefix) for prefix in prefixes), F.lit(False)
        )
    )


def roll_up(
    df: DataFrame, key: str, levels: Mapping[str, int], measures: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and sum the measures per ``level`` and ``zone_id``.

    ``levels`` maps each level to its key length. Coarser levels are aggregated from the finest to avoid a rescan.
    """
    finest_zone = f"{zone_key_sql(key, max(levels.values()))} AS zone"
    finest_totals = summarize(
        df, [finest_zone], {"row_count": "count(*)"} | sum_exprs(measures)
    )
    stack_args = ", ".join(
        f"'{level}', {zone_key_sql('zone', length)}" for level, length in levels.items()
    )
    stacked = finest_totals.selectExpr(
        "*", f"stack({len(levels)}, {stack_args}) AS (level, zone_id)"
    )
    return summarize(stacked, ["level", "zone_id"], sum_exprs(["row_count", *measures]))
