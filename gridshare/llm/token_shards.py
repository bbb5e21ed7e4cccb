"""Store a corpus as a single stream of token ids, in shards that are each compressed into a Re-Pair grammar.

A stream is a directory of two Parquet tables, published together once both are complete.

``shards``
    One row per shard of whole documents: its ``part``, its ``offset`` within that part, ``n_tokens``, the ``doc_ids``
    and ``doc_tokens`` of its documents, and the four binary columns of ``Grammar.to_bytes``.
``parts``
    One row per write task: its partition id (``part``) and the stream offset of its first token (``start``).
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.arrays import chunk_ranges
from gridshare.llm.batches import BATCH_BYTES, map_texts, split_text_batches
from gridshare.llm.grammar import Grammar
from gridshare.llm.tokenizing import BatchEncoder
from gridshare.operators.groups import summarize
from gridshare.operators.ordering import sort_keys
from gridshare.sources.publishing import publishing
from gridshare.sources.tables import write_files

_GRAMMAR_COLUMNS = ("terminals", "rules", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)


def write_token_stream(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Any existing stream is overwritten. A null text is treated as empty, so it yields only ``end_id``. Null document
    ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved. A shard ends with the
    document that reaches ``shard_tokens``, so a document never spans shards, however long it is. Empty input produces
    an empty stream, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, offset = BatchEncoder(tokenizer_json), 0
        # Larger batches contain more repeated words for the encoder to deduplicate.
        for batch in split_text_batches(batches, BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            for start, end in chunk_ranges(doc_tokens, shard_tokens):
                ids = np.insert(
                    encoded[start:end].flatten().to_numpy(),
                    np.cumsum(doc_tokens[start:end] - 1),
                    end_id,
                )
                metadata = {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, end - start], batch["doc_id"][start:end]
                    ),
                    "doc_tokens": [doc_tokens[start:end]],
                }
                grammar = Grammar.compress(ids).to_bytes()
                yield pa.record_batch(
                    metadata | {name: [grammar[name]] for name in _GRAMMAR_COLUMNS}
                )
                offset += len(ids)

    order = sort_keys(["doc_id", "xxhash64(text)"])
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    shards = map_texts(
        ordered.withColumn("part", F.spark_partition_id()), build_shards, _SHARD_SCHEMA
    )
    with publishing(docs.sparkSession, path) as staging_path:
        sizes = summarize(
            write_files(shards, f"{staging_path}/shards"),
            ["part"],
            {"size": "sum(n_tokens)"},
        )
        write_files(
            sizes.selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS start"),
            f"{staging_path}/parts",
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shards(batches):
            sizes = shard["doc_tokens"].flatten().to_numpy()
            ends = np.cumsum(sizes)
            ids = [
                token_ids.tobytes()
                for token_ids in np.split(grammar.expand(0, ends[-1]), ends[:-1])
            ]
            start = shard["start"][0].as_py() + ends - sizes
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].flatten(),
                    "start": start,
                    "n_tokens": sizes,
                    "ids": ids,
                }
            )

    return map_texts(
        _read_shards_with_offsets(spark, path),
        decompress,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shards(batches):
            shard_start = shard["start"][0].as_py()
            size = shard["n_tokens"][0].as_py()
            ids = grammar.expand(
                max(start - shard_start, 0), min(stop - shard_start, size)
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.astype(np.int64)]}
            )

    parts = spark.read.parquet(f"{path}/parts").filter(f"start < {stop}")
    first_part, last_part = parts.selectExpr(
        f"max(if(start <= {start}, part, 0))", "max(part)"
    ).first()
    shards = _read_shards_with_offsets(spark, path).filter(
        F.col("part").between(first_part, last_part)
    )
    overlapping_shards = shards.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return map_texts(overlapping_shards, decompress, "start bigint, ids array<bigint>")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return (
        spark.read.parquet(f"{path}/shards")
        .join(parts, "part")
        .withColumn("start", F.expr("start + offset"))
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1), Grammar.from_bytes(
                *(batch[name][row].as_py() for name in _GRAMMAR_COLUMNS)
            )
