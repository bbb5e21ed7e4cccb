"""GIS interchange format for polygon layers: Parquet directories with WKB geometry in the ``wkb`` column."""

import json

from pyspark.sql import DataFrame

from gridshare.functions.wkb import from_wkb, to_wkb
from gridshare.sources.files import write_text
from gridshare.sources.publishing import publishing
from gridshare.sources.tables import read_committed_table, write_files

# Parquet readers skip files whose names begin with an underscore.
DESCRIPTION_FILE = "_geometry.json"


def write_gis_layer(layer: DataFrame, path: str, srid: int) -> DataFrame:
    """Write a layer, overwriting any existing one. The CRS is recorded in column metadata and a JSON sidecar file."""
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": ["MultiPolygon"],
        "crs": f"EPSG:{srid}",
    }
    encoded = layer.select(
        "*", to_wkb("shape").alias("wkb", metadata=column_metadata)
    ).drop("shape")
    layer_metadata = {"primary_column": "wkb", "columns": {"wkb": column_metadata}}
    with publishing(layer.sparkSession, path) as staging_dir:
        write_files(encoded, staging_dir)
        write_text(
            layer.sparkSession,
            f"{staging_dir}/{DESCRIPTION_FILE}",
            json.dumps(layer_metadata),
        )
    return read_committed_table(layer.sparkSession, path)


def decode_gis_layer(layer: DataFrame, srid: int) -> DataFrame:
    """Decode ``wkb`` into ``shape`` and add ``fault``. Rows flagged 'unreadable' or 'other_srid' get a null shape.

    Only those rows keep their ``wkb``.
    """
    fault_expr = f"""CASE WHEN wkb IS NOT NULL AND _decoded.shape IS NULL THEN 'unreadable'
                     WHEN _decoded.srid != {srid} THEN 'other_srid' END"""
    validated = layer.withColumn("_decoded", from_wkb("wkb")).selectExpr(
        "*", f"{fault_expr} AS fault"
    )
    return validated.selectExpr(
        "* EXCEPT (wkb, _decoded)",
        "if(fault IS NULL, _decoded.shape, NULL) AS shape",
        "if(fault IS NULL, NULL, wkb) AS wkb",
    )
