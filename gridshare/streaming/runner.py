"""Shared streaming helpers. Each job processes the available files, stops, and later resumes from its checkpoint."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.sources.keyed_table import KeyedTable
from gridshare.sources.tables import Scratch

FILES_PER_BATCH = 1000


def run_available(
    stream: DataFrame,
    table: KeyedTable,
    transform_batch: Callable[
        [DataFrame, int, Scratch], DataFrame
    ] = lambda batch, *_: batch,
) -> DataFrame:
    """Upsert each micro-batch's changes into ``table`` until all available input is processed, and return the table.

    The checkpoint is stored next to the table. An interrupted batch is replayed on restart, so upserting the output
    of ``transform_batch`` must be idempotent. The batch's scratch storage is cleaned up after the upsert.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            table.upsert(transform_batch(batch, batch_id, scratch))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}_progress"
    )
    query = writer.foreachBatch(upsert_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        upsert_batch(table.spark.createDataFrame([], stream.schema), -1)
    return table.read()


def collapse_duplicates(stream: DataFrame) -> DataFrame:
    """Collapse identical rows within each Arrow batch into one row, with their count in ``copies``.

    Streaming deduplication shuffles every row, so this map-side aggregation limits skew from heavily duplicated rows.
    """

    def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return stream.mapInArrow(count_copies, f"{stream.schema.toDDL()}, copies long")
