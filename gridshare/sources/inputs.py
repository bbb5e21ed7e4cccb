"""Readers for a study's raw inputs: one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from gridshare.functions.wkb import from_wkb
from gridshare.settings import DEFAULT_LAND_USES, SCENARIOS
from gridshare.sources.files import exists
from gridshare.sources.fingerprints import delivery_fingerprints
from gridshare.sources.schemas import INPUTS, LAYER_IDS, MATRIX, ddl
from gridshare.sources.tables import (
    load_table,
    lookup_table,
    require_unique_key,
    union_with_label,
)

DICTIONARY = "landuse_categories"


def load_layer(df: DataFrame, shape_col: str = "shape") -> DataFrame:
    """Load a polygon layer, decoding ``shape_col`` if it is WKB (null if invalid) and renaming it to ``shape``."""
    if isinstance(df.schema[shape_col].dataType, BinaryType):
        df = df.withColumn(shape_col, from_wkb(shape_col)["shape"])
    return df.withColumnRenamed(shape_col, "shape")


def load_od_matrices(matrices: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-scenario OD matrices into one table of ``scenario``, ``from_id``, ``to_id`` and ``travel_time``."""
    return union_with_label(
        {scenario: matrix.select(*MATRIX) for scenario, matrix in matrices.items()},
        "scenario",
    )


@dataclass(frozen=True)
class Inputs:
    """Reads an input directory's tables with their declared schemas. ``elsewhere`` holds per-table path overrides."""

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.path(name), INPUTS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(ddl(INPUTS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming source rejects a single-file path, but accepts a glob matching either a file or a directory.
        return reader.parquet(self.path("{" + name + "}"))

    def matrices(self, scenarios: Iterable[str] = SCENARIOS) -> DataFrame:
        return load_od_matrices(
            {scenario: self.table(f"matrix_{scenario}") for scenario in scenarios}
        )

    def features(self, name: str) -> DataFrame:
        """Read a polygon layer as ``feature_id`` (its id cast to string) and ``shape``."""
        return self.table(name).selectExpr(
            f"cast({LAYER_IDS[name]} AS string) AS feature_id", "shape"
        )

    def layers(self, names: Iterable[str] = tuple(LAYER_IDS)) -> DataFrame:
        """Union polygon layers into one table of ``layer``, ``feature_id`` and ``shape``."""
        return union_with_label({name: self.features(name) for name in names}, "layer")

    def dictionary(self) -> DataFrame:
        """Return the land-use lookup table, or the default if it is missing. Raise on null or duplicate labels."""
        if exists(self.spark, self.path(DICTIONARY)):
            return require_unique_key(self.table(DICTIONARY), "landuse")
        rows = [
            (label, category)
            for category, labels in DEFAULT_LAND_USES.items()
            for label in labels
        ]
        return lookup_table(self.spark, rows, INPUTS[DICTIONARY], "landuse")

    def fingerprints(self, names: Iterable[str]) -> dict[str, str | None]:
        """Return a fingerprint of each table's files for change detection, or None for a missing table."""
        paths = {name: self.path(name) for name in names}
        tables = {
            path: self.table(name)
            for name, path in paths.items()
            if exists(self.spark, path)
        }
        fingerprints_by_path = delivery_fingerprints(tables) if tables else {}
        return {name: fingerprints_by_path.get(path) for name, path in paths.items()}

    def check(self, names: Iterable[str]) -> None:
        """Validate input schemas, raising one error that lists all missing tables, missing columns and wrong types."""
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise ValueError(
                "The inputs don't match their declared schemas: " + "; ".join(errors)
            )

    def _problems(self, name: str) -> list[str]:
        if not exists(self.spark, self.path(name)):
            return [] if name == DICTIONARY else [f"{name} is missing"]
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, but should be {sql_type}"
            for column, sql_type in INPUTS[name].items()
            if actual_types.get(column) != sql_type
        ]
