"""Stores the travel matrices as one table, bucketed by destination so that reports can join it without shuffling it.

Each scenario is a separate partition, published independently. A hot key (*hub*), a destination with more rows than half
an average bucket, is salted by a hash of the origin, and rows are bucketed by destination and salt. This avoids bucket
skew, and only the few hexes that are hot keys need to be replicated for every salt value.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.session import get_parallelism
from gridshare.settings import SCENARIOS
from gridshare.sources.files import qualify_uri, glob, write_text
from gridshare.sources.manifest import read_metadata
from gridshare.sources.publishing import resolve_published_path, publishing
from gridshare.sources.schemas import MATRIX, ddl
from gridshare.sources.tables import union_with_label

SALT_COLUMN = "_lane"
LAYOUT_METADATA_FILE = "_layout.json"


@dataclass(frozen=True)
class MatrixStore:
    """Reads and writes the bucketed matrix table at ``path``."""

    spark: SparkSession
    path: str

    def has(self, scenario: str) -> bool:
        return bool(self._layout(scenario))

    def load(self, scenario: str, matrix: DataFrame, buckets: int = 0) -> None:
        """Overwrite one scenario. ``buckets`` defaults to the existing bucket count, or else to one per task."""
        bucket_counts = (
            read_metadata(self.spark, path)["buckets"]
            for path in glob(self.spark, f"{self.path}/*=*/{LAYOUT_METADATA_FILE}")
        )
        buckets = buckets or next(bucket_counts, get_parallelism(self.spark))
        # Fewer than 2 * buckets destinations can exceed this threshold, so the collect is bounded.
        hot_key_counts = (
            matrix.groupBy("to_id")
            .count()
            .filter(f"2 * {buckets} * count > {matrix.count()}")
            .dropna()
        )
        hot_keys = sorted(row.to_id for row in hot_key_counts.collect())
        salt = F.when(
            F.col("to_id").isin(hot_keys), F.pmod(F.xxhash64("from_id"), F.lit(buckets))
        ).otherwise(0)
        salted_df = matrix.select(
            *MATRIX, salt.cast("int").alias(SALT_COLUMN)
        ).repartition(buckets, "to_id", SALT_COLUMN)
        with publishing(
            self.spark, self._folder(scenario)
        ) as staging_dir, self._passing_name() as table_name:
            writer = salted_df.write.bucketBy(buckets, "to_id", SALT_COLUMN).sortBy(
                "to_id", SALT_COLUMN
            )
            writer.saveAsTable(table_name, "parquet", path=self._qualified(staging_dir))
            write_text(
                self.spark,
                f"{staging_dir}/{LAYOUT_METADATA_FILE}",
                json.dumps({"buckets": buckets, "hubs": hot_keys}),
            )

    def read(self, scenarios: Iterable[str] = SCENARIOS) -> DataFrame:
        """Read ``scenario``, the matrix columns and ``_lane``, whose metadata lists hot keys for ``salt_destinations``."""
        layouts = {scenario: self._layout(scenario) for scenario in scenarios}
        if missing := [scenario for scenario, layout in layouts.items() if not layout]:
            raise FileNotFoundError(f"{self.path} lacks the scenarios {missing}")
        hot_keys = sorted(
            {key for layout in layouts.values() for key in layout["hubs"]}
        )
        salt_metadata = {
            "hubs": hot_keys,
            "lanes": max(layout["buckets"] for layout in layouts.values()),
        }

        def read_with_metadata(scenario: str) -> DataFrame:
            """Read one scenario. Adding metadata re-aliases both keys, which a union needs to preserve bucketing."""
            df = self._bucketed(scenario, layouts[scenario]["buckets"])
            return df.withMetadata("to_id", {"bucketed": True}).withMetadata(
                SALT_COLUMN, salt_metadata
            )

        return union_with_label(
            {scenario: read_with_metadata(scenario) for scenario in layouts}, "scenario"
        )

    def _folder(self, scenario: str) -> str:
        return f"{self.path}/scenario={scenario}"

    def _layout(self, scenario: str) -> dict:
        return read_metadata(
            self.spark,
            f"{resolve_published_path(self.spark, self._folder(scenario))}/{LAYOUT_METADATA_FILE}",
        )

    def _qualified(self, folder: str) -> str:
        """Fully qualify the path, since the catalog resolves relative paths against its warehouse directory."""
        return unquote(qualify_uri(self.spark, folder))

    def _bucketed(self, scenario: str, buckets: int) -> DataFrame:
        location = json.dumps(
            self._qualified(resolve_published_path(self.spark, self._folder(scenario)))
        )
        with self._passing_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({ddl(MATRIX)}, {SALT_COLUMN} int) USING parquet "
                f"CLUSTERED BY (to_id, {SALT_COLUMN}) SORTED BY (to_id, {SALT_COLUMN}) INTO {buckets} BUCKETS LOCATION {location}"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog entry. Dropping the external table keeps its files."""
        table_name = f"gridshare_matrix_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def salt_destinations(destinations: DataFrame, od_pairs: DataFrame) -> DataFrame:
    """Add the ``_lane`` salt for joining to the stored ``od_pairs``, replicating hot keys for every salt value."""
    salt_metadata = od_pairs.schema[SALT_COLUMN].metadata
    max_salt = F.when(
        F.col("to_id").isin(salt_metadata["hubs"]), salt_metadata["lanes"] - 1
    ).otherwise(0)
    return destinations.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )
