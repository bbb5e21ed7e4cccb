"""A ``TagIndex`` persisted in Z-ordered files, so that a batch of points reads only the files for its area.

Z-ordering interleaves the bits of a cell's column and row, which clusters neighbouring cells in a few files. The
directory contains ``tiles``, the quadtree splits in ``cuts``, and a metadata file with each file's Z-value range.
"""

import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.arrays import expand
from gridshare.operators.groups import summarize
from gridshare.operators.quadtree import Quadtree
from gridshare.operators.spatial import TagIndex
from gridshare.operators.tag_codes import TagCodec
from gridshare.operators.tiling import cell_index, with_cell, z_order
from gridshare.sources.files import write_text
from gridshare.sources.manifest import read_metadata
from gridshare.sources.publishing import publishing
from gridshare.sources.tables import write_files

INDEX_METADATA_FILE = "_index.json"
TILES_PER_FILE = 500_000


class StoredIndex:
    """Opens the index at ``path``, building it first if it is missing or its ``sources`` have changed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        build: Callable[[], TagIndex],
        sources: Mapping[str, object],
        tiles_per_file: int = TILES_PER_FILE,
    ) -> None:
        self.spark, self.path = spark, path
        self._note = read_metadata(spark, f"{path}/{INDEX_METADATA_FILE}")
        if self._note.get("sources") != sources:
            with publishing(spark, path) as staging_path:
                self._note = _write_index(build(), staging_path, tiles_per_file) | {
                    "sources": sources
                }
                write_text(
                    spark,
                    f"{staging_path}/{INDEX_METADATA_FILE}",
                    json.dumps(self._note),
                )

    def whole(self) -> TagIndex:
        """Load the full index."""
        return self._index(self._tiles(f"{self.path}/tiles"))

    def near(self, points: DataFrame) -> TagIndex:
        """Load the index pruned to materialized ``points``, without opening other files or shuffling other cells."""
        file_names, min_z, max_z = (
            self._note["files"][column] for column in ("name", "first", "last")
        )

        def find_matching_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = np.searchsorted(max_z, batch["z"])
                end = np.searchsorted(min_z, batch["z"], "right")
                point_idx, offset = expand(end - start)
                yield pa.record_batch({"file": np.unique(start[point_idx] + offset)})

        cell_size = self._note["cell_size"]
        z_values = points.selectExpr(
            f"{z_order(cell_index('x', cell_size), cell_index('y', cell_size))} AS z"
        ).dropna()
        matching_files = (
            z_values.mapInArrow(find_matching_files, "file long").distinct().collect()
        )
        tiles = self._tiles(
            *(
                f"{self.path}/tiles/{file_names[file_idx]}"
                for (file_idx,) in matching_files
            )
        )
        return self._index(
            tiles.join(
                with_cell(points, cell_size).select("_cell"), "_cell", "left_semi"
            )
        )

    def _tiles(self, *paths: str) -> DataFrame:
        schema = self._note["schema"]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.spark.createDataFrame([], schema)
        )

    def _index(self, tiles: DataFrame) -> TagIndex:
        metadata = self._note
        splits = [
            self.spark.read.parquet(f"{self.path}/cuts/{pass_idx}")
            for pass_idx in range(metadata["passes"])
        ]
        codecs = {layer_id: TagCodec(labels) for layer_id, labels in metadata["codes"]}
        return TagIndex(
            tiles.hint("merge"),
            Quadtree(splits, metadata["cell_size"]),
            metadata["reductions"],
            codecs,
        )


def _write_index(index: TagIndex, path: str, tiles_per_file: int) -> dict:
    """Write the index tables and return their metadata. Only one row per file is collected to the driver."""
    tiles_with_z = index.tiles.withColumn("_z", F.expr(z_order("_column", "_row")))
    ordered = tiles_with_z.repartitionByRange("_z").sortWithinPartitions("_z")
    tiles = write_files(ordered, f"{path}/tiles", maxRecordsPerFile=tiles_per_file)
    for pass_idx, splits in enumerate(index.quadtree.cuts):
        write_files(splits, f"{path}/cuts/{pass_idx}")
    file_stats = summarize(
        tiles, ["_metadata.file_name AS name"], {"first": "min(_z)", "last": "max(_z)"}
    )
    return {
        "schema": tiles.schema.toDDL(),
        "cell_size": index.quadtree.cell_size,
        "passes": len(index.quadtree.cuts),
        "reductions": dict(index.reductions),
        "codes": [(layer_id, codec.labels) for layer_id, codec in index.codes.items()],
        "files": file_stats.orderBy("first", "last").toArrow().to_pydict(),
    }
