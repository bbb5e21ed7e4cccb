"""Process an Arrow batch of texts as one byte buffer, so tokenizing and hashing take a few NumPy calls per batch."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gridshare.functions.arrays import expand, chunk_ranges, find_run_starts

# Intermediate arrays use tens of bytes per byte of text. At this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 18

# The JVM and Python hold several copies of each batch, so Spark's 64 MB default strains memory on small executors.
BATCH_BYTES = 1 << 23
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_EVERY_EIGHTH_BIT = np.uint64(0x0101010101010101)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows. Sets the session's Arrow batch size to ``BATCH_BYTES`` if not configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    @wraps(func)
    def map_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain this memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_and_release_memory, schema)


def chunk_text_ranges(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges of about ``target_bytes`` each, without splitting any text."""
    return chunk_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound per-task memory."""
    for batch in batches:
        for start, end in chunk_text_ranges(batch["text"], target_bytes):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline after each. Return the buffer and the start offsets plus a final end offset."""
    return b"\n".join([*texts, b""]), np.cumsum([0, *(len(text) + 1 for text in texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    long_span_idx, block_idx = expand((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[long_span_idx]
    offsets = 8 * (block_idx + 1)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_blocks ^ mix64(offsets.astype(np.uint64))))
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(3 * ngram_hashes + hashes[offset : offset + num_ngrams])
    return ngram_hashes


def distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit values within each group. Return the values in group order and the count per group."""
    keys = group_ids.astype(np.uint64) << 32
    keys |= values
    keys.sort()
    is_new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_new[1:])
    keys = keys.compress(is_new)
    group_offsets = np.searchsorted(
        keys, np.arange(num_groups + 1, dtype=np.uint64) << 32
    )
    return keys & np.uint64(0xFFFFFFFF), np.diff(group_offsets)


def compute_simhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute a signed SimHash for each run of ``counts`` hashes. A bit is set if over half of the hashes set it."""
    # Each 64-bit word packs eight one-byte counters, so chunks are limited to 255 hashes to avoid overflow.
    group_ids, chunk_idx = expand(-(-counts // 255))
    starts = (np.cumsum(counts) - counts)[group_ids] + 255 * chunk_idx
    counters = np.stack(
        [
            np.add.reduceat((hashes >> bit) & _EVERY_EIGHTH_BIT, starts)
            for bit in range(8)
        ],
        axis=1,
    )
    chunk_bit_counts = (
        counters.view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64)
    )
    bit_counts = np.zeros((len(counts), 64), np.int64)
    bit_counts[counts > 0] = np.add.reduceat(
        chunk_bit_counts, find_run_starts(group_ids), dtype=np.int64
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values``, with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), values)
