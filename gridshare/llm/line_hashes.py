"""Line SimHashes and a pigeonhole self-join that connects similar fingerprints without enumerating all pairs.

Each 256-bit fingerprint contains 24 blocks of 10 bits. Two fingerprints within Hamming distance 22 share at least two
whole blocks, so joining on every pair of blocks is guaranteed to find them. At larger distances, recall is
probabilistic: 99% at 32 bits, 83% at 48 bits and 39% at 64 bits, beyond which lines are not considered similar.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions.arrays import chunk_ranges, find_run_starts
from gridshare.llm.batches import SLICE_BYTES, map_texts, mix64
from gridshare.llm.linking import SpanningForest
from gridshare.operators.graph import find_connected_components
from gridshare.operators.groups import summarize
from gridshare.session import freeing_shuffles, get_parallelism
from gridshare.sources.tables import Scratch, union_all

FINGERPRINT_BITS = 256
NUM_BLOCKS = 24
BLOCK_BITS = 10
MAX_DISTANCE = 64

# Number of blocks to partition fingerprints by in one shuffle. Shuffle files are freed before the next pass.
BLOCKS_PER_PASS = 4

# Number of blocks in the initial pass. Later passes treat each resulting connected component as a single line.
FIRST_BLOCKS = 2

_NGRAM_BUCKETS = 512
_BLOCKS_PER_WORD = 64 // BLOCK_BITS
_RECORD_DTYPE = np.dtype(
    [("words", "<u8", FINGERPRINT_BITS // 64), ("cluster", "<i8"), ("size", "<i4")]
)
_PAGE_BITS = 10
_RECORDS_PER_TASK = 500_000

# Prefilter batch size, chosen so that the keys fit in the CPU cache.
_RECORDS_PER_SCREEN = 8192

# Once a record has this many candidates in one bucket, linking it directly is cheaper than prefiltering it.
_LARGE_BUCKET_SIZE = 64

# Once at most this fraction of the keys still has candidates, their records bypass the prefilter.
_UNSCREENED_SHARE = 0.001

# Trigram weights depend only on line length. Caching them for every length up to this one takes 8 MB.
_MAX_CACHED_SIZE = 4096

# A trigram weight is at most 8 in magnitude, so up to this length a line's dot product with a hyperplane fits 13 bits.
_MAX_SHORT_SIZE = 511
_PACKING_MULTIPLIERS = 2.0 ** np.array([39, 26, 13, 0])


def compute_line_fingerprints(lines: Sequence[bytes]) -> pa.Array:
    """Compute each line's SimHash: the signs of its byte trigram counts' dot products with 256 fixed hyperplanes.

    Trigrams are weighted positively in the first half of a line and negatively in the second, with a linear ramp in
    between. This cancels out the language's background frequencies, so unrelated lines differ in half of their bits.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    packed = np.empty((len(lines), FINGERPRINT_BITS // 8), np.uint8)
    is_short = sizes <= _MAX_SHORT_SIZE
    for rows, project in (
        (np.flatnonzero(is_short), _project_short_to_bits),
        (np.flatnonzero(~is_short), _project_to_bits),
    ):
        for start, end in chunk_ranges(
            sizes[rows] + _NGRAM_BUCKETS // 8, SLICE_BYTES // 4
        ):
            packed[rows[start:end]] = project(
                _count_trigrams([lines[row] for row in rows[start:end].tolist()])
            )
    return pa.Array.from_buffers(
        pa.binary(FINGERPRINT_BITS // 8), len(lines), [None, pa.py_buffer(packed)]
    ).cast(pa.binary())


def to_uint64_words(fingerprints: pa.Array) -> np.ndarray:
    """Convert a fingerprint column to a matrix with one row of 64-bit words per fingerprint."""
    fixed_width = pa.concat_arrays(
        [fingerprints.cast(pa.binary(FINGERPRINT_BITS // 8))]
    )
    return np.frombuffer(
        fixed_width.buffers()[1], "<u8", len(fixed_width) * FINGERPRINT_BITS // 64
    ).reshape(-1, FINGERPRINT_BITS // 64)


def hamming_distances(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between the fingerprints at each pair of indices in ``a`` and ``b``."""
    diff_bits = words.take(a, axis=0)
    diff_bits ^= words.take(b, axis=0)
    counts = np.bitwise_count(diff_bits).view(np.uint32).ravel()
    partial_sums = (counts & 0x00FF00FF) + (counts >> 8 & 0x00FF00FF)
    return (partial_sums & 0xFFFF) + (partial_sums >> 16)


def build_similarity_forest(
    lines: DataFrame, min_size_ratio: float, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect lines with similar fingerprints.

    ``lines`` (``line_id``, ``fingerprint``, ``size``) must already be materialized. Two lines match if they share two
    blocks, differ in at most ``MAX_DISTANCE`` bits and satisfy ``min_size_ratio``. Spark partitions lines by the first
    of the two blocks, and each task joins on the second, emitting fewer edges than it has lines.

    Near-duplicates collide in almost every block. To avoid reconnecting them for each block, edges from the initial
    blocks are contracted into clusters, and the remaining blocks emit only edges between different clusters.
    """
    spark = lines.sparkSession
    num_lines = lines.count()
    num_shards = min(max(math.ceil(2 * num_lines / tile_rows), 4), 1 << BLOCK_BITS)

    def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
        a, b = _link_by_blocks(
            _deserialize_records(tile["records"]), key[0].as_py(), min_size_ratio
        )
        return pa.table({"a": a, "b": b})

    def find_edges(
        packed: DataFrame, blocks: Sequence[int], partition_counts: np.ndarray
    ) -> DataFrame:
        keys = ["block", "shard", "tile"]
        num_tasks = max(
            math.ceil(len(blocks) * num_lines / _RECORDS_PER_TASK),
            get_parallelism(spark),
        )
        tiles = (
            _assign_records_to_tiles(packed, blocks, partition_counts)
            .repartition(num_tasks, *keys)
            .groupBy(*keys)
        )
        # Storing without a shuffle keeps each tile's edges co-located, so a single task can contract them all.
        return scratch.store(tiles.applyInArrow(link_tile, "a bigint, b bigint"))

    with freeing_shuffles(spark), Scratch() as pass_scratch:
        packed = pass_scratch.store(_pack_records(lines))
        partition_counts = _count_shard_partitions(packed, num_shards, tile_rows)
        clusters = find_connected_components(
            find_edges(packed, range(FIRST_BLOCKS), partition_counts)
        )
        intra_cluster_edges = clusters.filter("component != node").selectExpr(
            "component AS a", "node AS b"
        )
        packed = pass_scratch.replace(_relabel_clusters(packed, intra_cluster_edges))
        inter_cluster_edges = [
            find_edges(packed, blocks, partition_counts)
            for blocks in batched(range(FIRST_BLOCKS, NUM_BLOCKS), BLOCKS_PER_PASS)
        ]
    return intra_cluster_edges.union(
        scratch.store(union_all(inter_cluster_edges).distinct())
    )


def _count_trigrams(lines: Sequence[bytes]) -> np.ndarray:
    sizes = [*map(len, lines)]
    data = b" ".join([b"", *lines, b"  "])
    weights = b"".join(
        [
            (_cached_trigram_weights if size <= _MAX_CACHED_SIZE else _trigram_weights)(
                size
            )
            for size in sizes
        ]
    )
    hashes = np.ndarray(len(weights), "<u4", data, strides=(1,)).copy()
    hashes <<= np.uint32(8)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - _NGRAM_BUCKETS.bit_length())
    signed_weights = np.frombuffer(weights, np.int8) * (
        1 - 2 * (hashes.astype(np.int8) & 1)
    )
    hashes >>= np.uint32(1)
    hashes += np.repeat(
        np.arange(len(lines), dtype=np.uint32) * _NGRAM_BUCKETS, np.add(sizes, 1)
    )
    counts = np.zeros(_NGRAM_BUCKETS * len(lines), np.int32)
    np.add.at(counts, hashes, signed_weights.astype(np.int32))
    return counts.reshape(-1, _NGRAM_BUCKETS)


def _project_to_bits(counts: np.ndarray) -> np.ndarray:
    return np.packbits(counts.astype(np.float32) @ _hyperplanes() > 0, axis=1)


def _project_short_to_bits(counts: np.ndarray) -> np.ndarray:
    """Compute ``_project_to_bits`` for short lines at half the cost.

    Their dot products are small enough to pack four into one double without losing precision.
    """
    products = (counts.astype(np.float64) @ _packed_hyperplanes()).astype(np.int64)
    low_bit_mask = int(_PACKING_MULTIPLIERS.sum())
    signs = (products + 4095 * low_bit_mask) >> 12 & low_bit_mask
    signs |= signs >> 12
    nibbles = (signs | signs >> 24).astype(np.uint8) & 15
    return nibbles[:, ::2] << 4 | nibbles[:, 1::2]


def _trigram_weights(size: int) -> bytes:
    """Return the int8 trigram weights for a line of ``size`` bytes, plus a zero for the trigram past its end."""
    return (
        np.clip(np.rint(32 - np.arange(size) * (64 / max(size, 1))), -8, 8)
        .astype(np.int8)
        .tobytes()
        + b"\0"
    )


@cache
def _cached_trigram_weights(size: int) -> bytes:
    return _trigram_weights(size)


@cache
def _hyperplanes() -> np.ndarray:
    """Return the projection matrix. Entries are 1 or -1, so products with integer counts are platform-independent."""
    signs = (
        mix64(
            np.arange(1, _NGRAM_BUCKETS * FINGERPRINT_BITS + 1, dtype=np.uint64)
            * np.uint64(0x9E3779B97F4A7C15)
        )
        >> 63
    )
    return 2 * signs.astype(np.float32).reshape(_NGRAM_BUCKETS, FINGERPRINT_BITS) - 1


@cache
def _packed_hyperplanes() -> np.ndarray:
    return (
        _hyperplanes().reshape(_NGRAM_BUCKETS, -1, len(_PACKING_MULTIPLIERS))
        @ _PACKING_MULTIPLIERS
    )


def _extract_block(words: np.ndarray, block: int) -> np.ndarray:
    """Extract one block from each fingerprint by reading the two bytes that contain it."""
    word, block_in_word = divmod(block, _BLOCKS_PER_WORD)
    byte, shift = divmod(64 * word + BLOCK_BITS * block_in_word, 8)
    byte_pairs = words.view(np.uint8)[:, byte : byte + 2].view("<u2")[:, 0].copy()
    return byte_pairs >> shift & (1 << BLOCK_BITS) - 1


def _pack_records(lines: DataFrame) -> DataFrame:
    """Pack consecutive lines from the same ``page`` of ids into binary ``records``, each line in its own cluster.

    When lines are ordered by id, this avoids the overhead of one row per line in every later pass.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), _RECORD_DTYPE)
            records["words"] = to_uint64_words(batch["fingerprint"])
            records["cluster"], records["size"] = batch["line_id"], batch["size"]
            pages = records["cluster"] >> _PAGE_BITS
            starts = np.flatnonzero(np.diff(pages, prepend=pages[:1] - 1))
            yield pa.record_batch(
                {"page": pages[starts], "records": _serialize_records(records, starts)}
            )

    return map_texts(
        lines.select("fingerprint", "line_id", "size"),
        pack,
        "page bigint, records binary",
    )


def _relabel_clusters(packed: DataFrame, intra_cluster_edges: DataFrame) -> DataFrame:
    """Return the packed ``records`` with each line ``b`` reassigned to cluster ``a``."""

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, (a, b) = (
                _deserialize_records(batch["records"]).copy(),
                batch["moves"].flatten().flatten(),
            )
            ids = pa.array(records["cluster"])
            records["cluster"] = pc.coalesce(a.take(pc.index_in(ids, b)), ids)
            counts = (
                pc.binary_length(batch["records"]).to_numpy() // _RECORD_DTYPE.itemsize
            )
            yield pa.record_batch(
                {"records": _serialize_records(records, np.cumsum(counts) - counts)}
            )

    reassignments = summarize(
        intra_cluster_edges,
        [f"shiftright(b, {_PAGE_BITS}) AS page"],
        {"moves": "collect_list(struct(a, b))"},
    )
    return map_texts(
        packed.join(reassignments, "page", "left"), relabel, "records binary"
    )


def _serialize_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(records)).astype(np.int32) * np.int32(
        _RECORD_DTYPE.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(records)]
    )


def _deserialize_records(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), _RECORD_DTYPE)


def _count_shard_partitions(
    packed: DataFrame, num_shards: int, tile_rows: int
) -> np.ndarray:
    """Return the number of partitions needed per block and shard so that any two partitions fit in one tile."""
    shard_lookup = np.arange(1 << BLOCK_BITS) % num_shards

    def count_lines_per_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((NUM_BLOCKS, num_shards), np.int64)
        for batch in batches:
            words = _deserialize_records(batch["records"])["words"]
            counts += [
                np.bincount(
                    shard_lookup.take(_extract_block(words, block)),
                    minlength=num_shards,
                )
                for block in range(NUM_BLOCKS)
            ]
        yield pa.record_batch({"slot": np.arange(counts.size), "lines": counts.ravel()})

    partial_counts = map_texts(
        packed, count_lines_per_shard, "slot bigint, lines bigint"
    )
    partition_counts = np.ones(NUM_BLOCKS * num_shards, np.int64)
    for slot, size in (
        summarize(partial_counts, ["slot"], {"lines": "sum(lines)"})
        .filter(f"lines > {tile_rows}")
        .collect()
    ):
        partition_counts[slot] = math.ceil(2 * size / tile_rows)
    return partition_counts.reshape(NUM_BLOCKS, num_shards)


def _assign_records_to_tiles(
    packed: DataFrame, blocks: Sequence[int], partition_counts: np.ndarray
) -> DataFrame:
    """Partition each batch's records and emit one row per partition and destination tile."""
    shard_lookup = np.arange(1 << BLOCK_BITS) % partition_counts.shape[1]

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _deserialize_records(batch["records"])
            for block in blocks:
                # Partition ids are consecutive across all shards.
                shard_ends = np.cumsum(partition_counts[block])
                shard_starts = shard_ends - partition_counts[block]
                block_values = _extract_block(records["words"], block)
                partition_ids = shard_starts.astype(np.min_scalar_type(shard_ends[-1]))[
                    shard_lookup
                ].take(block_values)
                if partition_counts[block].max() > 1:
                    salt = (
                        mix64(
                            records["words"][:, 0]
                            + np.arange(len(records), dtype=np.uint64)
                        )
                        >> 1
                    )
                    partition_ids += (
                        salt.view(np.int64)
                        % partition_counts[block, shard_lookup].take(block_values)
                    ).astype(partition_ids.dtype)
                counts = np.bincount(partition_ids)
                nonempty_ids = np.flatnonzero(counts)
                shard = np.searchsorted(shard_ends, nonempty_ids, "right")
                columns = [
                    np.full(len(nonempty_ids), block),
                    shard,
                    nonempty_ids - shard_starts[shard],
                    partition_counts[block, shard],
                ]
                blobs = _serialize_records(
                    records.take(np.argsort(partition_ids, kind="stable")),
                    (np.cumsum(counts) - counts)[nonempty_ids],
                )
                yield pa.record_batch(
                    [*columns, blobs], ["block", "shard", "part", "parts", "records"]
                )

    schema = "block bigint, shard bigint, part bigint, parts bigint, records binary"
    paired = map_texts(packed, partition_records, schema).withColumn(
        "other", F.expr("explode(sequence(0L, parts - 1))")
    )
    tile_expr = "least(part, other) * parts + greatest(part, other) AS tile"
    return paired.filter("part != other OR parts = 1").selectExpr(
        "block", "shard", tile_expr, "records"
    )


def _link_by_blocks(
    records: np.ndarray, block: int, min_size_ratio: float
) -> np.ndarray:
    """Self-join records on ``block`` paired with each secondary block, and return the edges between clusters.

    The secondary blocks are the next half of all blocks in cyclic order, so every block pair is covered exactly once.
    """
    secondary_blocks = [
        (block + offset) % NUM_BLOCKS
        for offset in range(1, NUM_BLOCKS // 2 + (block < NUM_BLOCKS // 2))
    ]
    block_values, sizes = _extract_block(records["words"], block), records["size"]
    # 16-bit keys sort in linear time.
    order = np.lexsort(
        [key.astype(np.uint16) for key in (sizes, sizes >> 16, block_values)]
    )
    records, block_values = records.take(order), block_values.take(order).astype(
        np.int64
    )
    max_sizes = np.minimum(records["size"] / min_size_ratio + 1e-6, 2**31).astype(
        np.int64
    )
    window_ends = np.searchsorted(
        block_values << 32 | records["size"], block_values << 32 | max_sizes, "right"
    )

    starts = np.append(find_run_starts(block_values), len(records))
    is_candidate = np.zeros(len(records), bool)
    for start, end in (
        starts[[*run_range]]
        for run_range in chunk_ranges(np.diff(starts), _RECORDS_PER_SCREEN)
    ):
        for block_batch in batched(
            secondary_blocks,
            math.ceil(NUM_BLOCKS * _RECORDS_PER_SCREEN / (end - start)),
        ):
            is_candidate[start:end] |= _flag_link_candidates(
                records[start:end], window_ends[start:end] - start, block_batch
            )
    candidates = np.flatnonzero(is_candidate)

    words = records["words"][candidates]
    clusters = records["cluster"][candidates]
    window_ends = np.searchsorted(candidates, window_ends[candidates])
    forest, block_values = (
        SpanningForest.of_groups(clusters),
        block_values[candidates] << BLOCK_BITS,
    )
    for secondary_block in secondary_blocks:
        forest.link_buckets(
            block_values | _extract_block(words, secondary_block),
            window_ends,
            lambda a, b: hamming_distances(words, a, b) <= MAX_DISTANCE,
        )
    return np.sort(clusters[forest.links], axis=0)


def _flag_link_candidates(
    records: np.ndarray, window_ends: np.ndarray, secondary_blocks: Sequence[int]
) -> np.ndarray:
    """Flag both records of every similar pair that spans two clusters, with few false positives.

    A pair must share one of the ``secondary_blocks``, and the later record's index must be below the earlier record's
    entry in ``window_ends``, which must be non-decreasing. Most records have no such match, and a single sort of
    compact keys rules them out.
    """
    words = np.ascontiguousarray(records["words"])
    clusters = records["cluster"]
    index_bits = len(records).bit_length()
    key_dtype = (
        np.uint32
        if (len(secondary_blocks) << BLOCK_BITS + index_bits) < 2**32
        else np.uint64
    )
    keys = np.stack(
        [_extract_block(words, block) for block in secondary_blocks], dtype=key_dtype
    )
    keys <<= index_bits
    keys |= np.arange(len(records), dtype=key_dtype)
    keys.sort(axis=1)
    keys |= (
        np.arange(len(secondary_blocks), dtype=key_dtype)[:, None]
        << BLOCK_BITS + index_bits
    )
    keys = np.append(
        keys, np.full(_LARGE_BUCKET_SIZE, np.iinfo(key_dtype).max, key_dtype)
    )
    record_indices = (keys[:-_LARGE_BUCKET_SIZE] & (1 << index_bits) - 1).astype(
        np.int64
    )
    key_limits = keys[:-_LARGE_BUCKET_SIZE] + (
        window_ends - np.arange(len(records))
    ).astype(key_dtype).take(record_indices)

    is_candidate = np.zeros(len(records), bool)
    has_neighbour = keys[1 : 1 - _LARGE_BUCKET_SIZE] < key_limits
    in_large_bucket = keys[_LARGE_BUCKET_SIZE:] < key_limits
    if in_large_bucket.any():
        large_bucket_positions = np.flatnonzero(in_large_bucket)
        run_ends = large_bucket_positions[
            np.diff(large_bucket_positions, append=-1) != 1
        ]
        is_candidate[record_indices[large_bucket_positions]] = is_candidate[
            record_indices[run_ends[:, None] + np.arange(_LARGE_BUCKET_SIZE + 1)]
        ] = True
    active = np.flatnonzero(has_neighbour & ~in_large_bucket)
    for offset in range(1, _LARGE_BUCKET_SIZE):
        a = record_indices.take(active)
        b = record_indices[offset:].take(active)
        if len(active) <= _UNSCREENED_SHARE * len(record_indices):
            # Any record paired at a larger offset is also in one of these remaining pairs or in a large bucket.
            is_candidate[a] = is_candidate[b] = True
            break
        matches = np.flatnonzero(hamming_distances(words, a, b) <= MAX_DISTANCE)
        matches = matches[clusters[a[matches]] != clusters[b[matches]]]
        is_candidate[a[matches]] = is_candidate[b[matches]] = True
        active = active.compress(
            keys[offset + 1 :].take(active) < key_limits.take(active)
        )
    return is_candidate
