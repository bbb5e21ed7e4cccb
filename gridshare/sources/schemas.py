"""Declared schemas of the input tables, as mappings from column name to SQL type."""

from collections.abc import Mapping

from gridshare.functions.shapes import SHAPE
from gridshare.settings import (
    CENSUS_KEY,
    CENSUS_MEASURES,
    SCENARIOS,
    SURVEY_KEY,
    SURVEY_MEASURES,
)

SURVEY_CODES = tuple(code for codes in SURVEY_MEASURES.values() for code in codes)
CENSUS_CODES = tuple(code for codes in CENSUS_MEASURES.values() for code in codes)
MATRIX = {"from_id": "string", "to_id": "string", "travel_time": "int"}

INPUTS = {
    "survey_groups": dict.fromkeys(SURVEY_KEY, "string")
    | dict.fromkeys(SURVEY_CODES, "double"),
    "census_blocks": dict.fromkeys(CENSUS_KEY, "string")
    | dict.fromkeys(CENSUS_CODES, "double"),
    "workplace_jobs": {"w_geocode": "bigint", "c000": "bigint", "ce03": "bigint"},
    "block_shapes": {"geoid": "string", "shape": SHAPE},
    "footprints": {"objectid": "bigint", "shape": SHAPE, "blockgroupid": "string"},
    "land_use": {"objectid": "bigint", "shape": SHAPE, "desc2020": "string"},
    "landuse_categories": {"landuse": "string", "building_category": "string"},
    "hex_grid": {"grid_id": "string", "shape": SHAPE},
    **{f"matrix_{scenario}": MATRIX for scenario in SCENARIOS},
    "footprint_edits": {
        "edit_id": "bigint",
        "objectid": "bigint",
        "op": "string",
        "edited_at": "timestamp",
        "received_at": "timestamp",
        "shape_wkb": "binary",
        "blockgroupid": "string",
        "editor": "string",
    },
}

# Feature id column for each polygon layer.
LAYER_IDS = {
    "footprints": "objectid",
    "block_shapes": "geoid",
    "land_use": "objectid",
    "hex_grid": "grid_id",
}


def ddl(columns: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
