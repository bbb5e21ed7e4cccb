"""Approximate nearest neighbour search by cosine similarity, using multi-probe cross-polytope LSH.

Each vector is pseudo-rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the
nearest signed axis. Each hash table combines a few such hashes into a bucket id. A query probes its closest buckets,
and the candidates in them are reranked by exact cosine similarity.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions.arrays import expand
from gridshare.operators.groups import summarize
from gridshare.operators.ordering import top_n_per_group, first_per_group
from gridshare.sources.tables import materialize, union_all

log = logging.getLogger(__name__)

# Multiplier applied to the probe count when retrying queries with too few results.
_WIDENING = 16

_ROWS_PER_STEP = 1024
_SCORES_PER_STEP = 1 << 21
_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
)


def search_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 8,
    target_recall: float = 0.97,
    tuning_queries: int = 256,
    bucket_rows: int = 256,
    tile_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. A query never matches its own id, and ties go to the smaller
    id. Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite value.
    Duplicate ids keep the embedding that sorts first. Shorter vectors are zero-padded. If either input is empty, the
    result is empty.

    The number of hash bits is chosen to keep the mean bucket size within ``bucket_rows``. The probe count is the lowest
    that reaches ``target_recall`` on a sample of at most ``tuning_queries``, measured against a brute-force search.
    Queries with fewer than ``k`` results are retried with more probes until they have ``k`` or all buckets are probed.
    Skewed buckets with over ``tile_rows`` vectors or queries are split across tasks and still searched in full.
    """
    # Only the first k duplicates of an embedding can be returned; keep one extra in case the query is among them.
    valid_vectors = materialize(
        top_n_per_group(
            _select_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1, "copy"
        ).drop("copy")
    )
    pending_queries = materialize(_select_valid_vectors(queries))
    n_vectors, width = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    width = max(
        width,
        pending_queries.selectExpr("coalesce(max(size(embedding)), 1)").first()[0],
    )
    lsh = CrossPolytopeHashing(
        width, math.ceil(math.log2(max(n_vectors / bucket_rows, 1))), tables
    )
    n_probes = _tune_probes(
        valid_vectors, pending_queries, lsh, k, target_recall, tuning_queries
    )

    bucketed_vectors = _assign_buckets(valid_vectors, lsh, 1)
    results = []
    matches = materialize(
        _search_buckets(
            bucketed_vectors,
            _assign_buckets(pending_queries, lsh, n_probes),
            lsh.width,
            k,
            tile_rows,
        )
    )
    while n_probes < lsh.buckets:
        completed_ids = matches.filter(f"rank = {k}").select("query_id")
        pending_queries = materialize(
            pending_queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if pending_queries.isEmpty():
            break
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        n_probes = min(_WIDENING * n_probes, lsh.buckets)
        bucketed_queries = materialize(_assign_buckets(pending_queries, lsh, n_probes))
        matches = materialize(
            _search_buckets(
                bucketed_vectors.join(bucketed_queries, "bucket", "left_semi"),
                bucketed_queries,
                lsh.width,
                k,
                tile_rows,
            )
        )
    return union_all([*results, matches])


def _search_buckets(
    bucketed_vectors: DataFrame,
    bucketed_queries: DataFrame,
    width: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return the top ``k`` vectors in each query's probed buckets, ranked by exact cosine similarity."""
    skewed_buckets = materialize(
        _find_skewed_buckets(bucketed_vectors, bucketed_queries, tile_rows)
    )

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, candidate_idx, scores = _find_top_k_matches(
            queries, candidates, width, k
        )
        ids = {
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": candidates["vec_id"].take(candidate_idx),
        }
        return pa.table(ids | {"score": scores})

    tile_keys = ["bucket", "query_part", "vector_part"]
    matches = (
        _assign_salted_tiles(bucketed_queries, skewed_buckets, "query", "vector")
        .groupBy(*tile_keys)
        .cogroup(
            _assign_salted_tiles(
                bucketed_vectors, skewed_buckets, "vector", "query"
            ).groupBy(*tile_keys)
        )
        .applyInArrow(rerank, "query_id bigint, vec_id bigint, score double")
    )
    deduplicated = summarize(matches, ["query_id", "vec_id"], {"score": "max(score)"})
    ranked = top_n_per_group(
        deduplicated, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class CrossPolytopeHashing:
    """Cross-polytope LSH. Each table has one full-dimension hash, plus more as needed to reach ``bits`` bits."""

    def __init__(self, width: int, bits: int, tables: int, seed: int = 0) -> None:
        self.width = 1 << (width - 1).bit_length()
        self.tables = tables
        bits_per_hash = self.width.bit_length()
        n_full_hashes, remaining_bits = divmod(max(bits, bits_per_hash), bits_per_hash)
        self.axes = [self.width] * n_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        self.buckets = math.prod(2 * n_axes for n_axes in self.axes)
        self.signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (tables, len(self.axes), 3, self.width, 1)
        )

    def closeness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the projections of the rotated vectors onto every signed axis, for each hash in the table."""
        for n_axes, sign_flips in zip(self.axes, self.signs[table]):
            rotated = vectors.T
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T

    def probe(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the ids of each vector's closest buckets, its own bucket first. Ids are unique across tables."""
        buckets = np.full((len(vectors), 1), table)
        scores = np.zeros((len(vectors), 1))
        for projections in self.closeness(vectors, table):
            combined = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(vectors), -1
            )
            top_idx = (
                combined.argmax(axis=1)[:, None]
                if n_probes == 1
                else np.argsort(-combined, stable=True)[:, :n_probes]
            )
            prefix_idx, axis = np.divmod(top_idx, projections.shape[1])
            buckets = (
                np.take_along_axis(buckets, prefix_idx, 1) * projections.shape[1] + axis
            )
            scores = np.take_along_axis(combined, top_idx, 1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, n_columns) / math.sqrt(width)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _IS_VALID_VECTOR
    )
    return first_per_group(valid_vectors, ["vec_id"], ["embedding"])


def _to_scaled_matrix(batch: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two to avoid overflow without changing cosines."""
    embeddings = pa.chunked_array(batch["embedding"]).combine_chunks()
    matrix = np.zeros((len(batch), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, width: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` matches as query indices, candidate indices and cosine similarities."""
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        left = _to_scaled_matrix(queries, width)
        right = _to_scaled_matrix(candidates, width)
        left_norms = np.sqrt((left * left).sum(axis=1))
        right_norms = np.sqrt((right * right).sum(axis=1))
        left_ids = queries["vec_id"].to_numpy()
        right_ids = candidates["vec_id"].to_numpy()
        right_normalized = right / right_norms[:, None]
        block_size = max(_SCORES_PER_STEP // len(right), 1)
        for start in range(0, len(left), block_size):
            block = slice(start, start + block_size)
            approx_scores = (left[block] / left_norms[block, None]) @ right_normalized.T
            approx_scores[left_ids[block, None] == right_ids] = -np.inf
            kth = max(len(right) - k, 0)
            query_idx, candidate_idx = np.nonzero(
                approx_scores > np.partition(approx_scores, kth)[:, kth, None] - 1e-9
            )
            query_idx += start
            # Matrix product rounding varies between blocks, so rescore with plain sums to break ties deterministically.
            scores = _dot_products(left, query_idx, right, candidate_idx) / (
                left_norms[query_idx] * right_norms[candidate_idx]
            )
            top_idx = np.lexsort((right_ids[candidate_idx], -scores, query_idx))[
                expand(np.bincount(query_idx))[1] < k
            ]
            matches.append(
                (query_idx[top_idx], candidate_idx[top_idx], scores[top_idx])
            )
    return tuple(map(np.concatenate, zip(*matches)))


def _dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each row pair's dot product in chunks to bound memory, since all pairs of near-duplicates may tie."""
    products = np.empty(len(left_idx))
    for start in range(0, len(products), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        products[chunk] = (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
    return products


def _tune_probes(
    vectors: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopeHashing,
    k: int,
    target_recall: float,
    sample_size: int,
) -> int:
    """Return the minimum number of probes per table that reaches ``target_recall`` on a sample of the queries."""
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, candidate_idx, scores = _find_top_k_matches(
                sample, batch, lsh.width, k
            )
            yield batch.take(candidate_idx).append_column(
                "query", pa.array(query_idx)
            ).append_column("score", pa.array(scores))

    scored = vectors.mapInArrow(
        search_brute_force, f"{vectors.schema.toDDL()}, query bigint, score double"
    )
    ground_truth = top_n_per_group(
        scored, ["query"], ["score DESC", "vec_id"], k, "rank"
    ).toArrow()
    if not len(ground_truth):
        return 1
    sample_idx = ground_truth["query"].to_numpy()
    query_matrix = _to_scaled_matrix(sample, lsh.width)
    neighbour_matrix = _to_scaled_matrix(ground_truth, lsh.width)
    neighbour_buckets = [
        lsh.probe(neighbour_matrix, table, 1) for table in range(lsh.tables)
    ]
    n_probes, required_probes = 1, np.inf
    while required_probes > n_probes:
        n_probes *= 2
        hits = np.any(
            [
                lsh.probe(query_matrix, table, n_probes)[sample_idx] == buckets
                for table, buckets in enumerate(neighbour_buckets)
            ],
            axis=0,
        )
        probes_to_hit = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
        required_probes = np.quantile(
            probes_to_hit, target_recall, method="inverted_cdf"
        )
    log.info(
        "%d of %d buckets give a recall of %.3f on the sample",
        required_probes,
        lsh.buckets,
        np.mean(probes_to_hit <= required_probes),
    )
    return int(required_probes)


def _assign_buckets(
    df: DataFrame, lsh: CrossPolytopeHashing, n_probes: int
) -> DataFrame:
    """Replicate each row once per hash table and probe, adding a ``bucket`` column."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_ROWS_PER_STEP // n_probes, 16)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                vectors = _to_scaled_matrix(chunk, lsh.width)
                repeated = chunk.take(np.repeat(np.arange(len(chunk)), n_probes))
                for table in range(lsh.tables):
                    yield repeated.append_column(
                        "bucket", pa.array(lsh.probe(vectors, table, n_probes).ravel())
                    )

    return df.mapInArrow(hash_batches, f"{df.schema.toDDL()}, bucket bigint")


def _find_skewed_buckets(
    bucketed_vectors: DataFrame, bucketed_queries: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the buckets with over ``tile_rows`` vectors or queries, with the number of splits for each side."""
    combined = bucketed_vectors.selectExpr("bucket", "false AS is_query").union(
        bucketed_queries.selectExpr("bucket", "true")
    )
    split_counts = {
        "vector_parts": f"greatest(ceil(count_if(NOT is_query) / {tile_rows}), 1)",
        "query_parts": f"greatest(ceil(count_if(is_query) / {tile_rows}), 1)",
    }
    return summarize(combined, ["bucket"], split_counts).filter(
        "vector_parts > 1 OR query_parts > 1"
    )


def _assign_salted_tiles(
    df: DataFrame, skewed_buckets: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt each row into one split of ``side`` and replicate it across all splits of ``other_side``."""
    return df.join(skewed_buckets, "bucket", "left").selectExpr(
        "bucket AS bucket",
        "vec_id AS vec_id",
        "embedding AS embedding",
        f"pmod(xxhash64(vec_id), coalesce({side}_parts, 1)) AS {side}_part",
        f"explode(sequence(0L, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
    )
