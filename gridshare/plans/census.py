"""Jobs that load and clean the attribute tables and apportion block group measures to blocks."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.apportion import add_share_weights
from gridshare.operators.zones import (
    CENSUS_GEOID,
    JOBS_GEOID,
    SURVEY_GEOID,
    roll_up,
    zone_key_sql,
)
from gridshare.plans.study import Study
from gridshare.settings import (
    BLOCK_GROUP,
    CENSUS_MEASURES,
    COUNTY,
    JOB_MEASURES,
    STATE,
    TRACT,
)
from gridshare.sources.deliveries import read_delivery
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.schemas import CENSUS_CODES, INPUTS, SURVEY_CODES
from gridshare.sources.tables import define_view, union_with_label, write_table

# Zone key and measure columns for each table delivered as CSV.
ATTRIBUTE_TABLES = {
    "survey_groups": (SURVEY_GEOID, SURVEY_CODES),
    "census_blocks": (CENSUS_GEOID, CENSUS_CODES),
    "workplace_jobs": (JOBS_GEOID, ("c000", "ce03")),
}
LEVELS = {
    "block_group": BLOCK_GROUP,
    "tract": TRACT,
    "county": COUNTY,
    "state": STATE,
    "all": 0,
}


def load_attribute_files(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the survey, census and job deliveries, one CSV directory each, into typed input tables.

    Keys keep their leading zeros. Malformed records go to ``attribute_quarantine`` with their raw text and file name.
    Returns every loaded record as ``source``, ``geoid`` and a ``measures`` array in column order.
    """
    output = Inputs(spark, output_folder(spark, output_dir))
    loaded, malformed = {}, {}
    for name, (geoid_expr, measures) in ATTRIBUTE_TABLES.items():
        parsed, malformed[name] = read_delivery(
            spark, f"{delivery_dir}/{name}", INPUTS[name]
        )
        measures_expr = f"cast(array({', '.join(measures)}) AS array<double>)"
        loaded[name] = write_table(parsed, output.path(name)).selectExpr(
            f"{geoid_expr} AS geoid", f"{measures_expr} AS measures"
        )
    write_table(
        union_with_label(malformed, "source"), f"{output.folder}/attribute_quarantine"
    )
    return union_with_label(loaded, "source")


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``block_group_clean`` view of survey estimates with readable column names and a single join key."""
    return define_view(Study(spark, data_dir).groups, "block_group_clean")


def clean_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``block_clean`` view with each census block's key, population and jobs by wage band."""
    return define_view(Study(spark, data_dir).blocks, "block_clean")


def block_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's weight for apportioning block group measures.

    Weights are proportional to population, or equal if the group has no population.
    """
    blocks = Study(spark, data_dir).census.selectExpr(
        "*", f"{zone_key_sql('geoid', BLOCK_GROUP)} AS bg_geoid"
    )
    return add_share_weights(blocks, "bg_geoid", "pop_total").selectExpr(
        "geoid",
        "bg_geoid",
        "parent_total AS bg_pop",
        "parent_rows AS block_count",
        "weight AS block_weight",
    )


def apportion_to_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apportion block group measures to blocks by population and write ``blocks_apportioned``."""
    path = f"{output_folder(spark, output_dir)}/blocks_apportioned"
    return write_table(Study(spark, data_dir).apportioned_blocks, path)


def roll_up_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up block counts, population and jobs by block group, tract, county and state, with a grand total."""
    totals = roll_up(
        Study(spark, data_dir).blocks,
        "geoid",
        LEVELS,
        [*CENSUS_MEASURES, *JOB_MEASURES],
    )
    return totals.withColumnRenamed("row_count", "block_count")
