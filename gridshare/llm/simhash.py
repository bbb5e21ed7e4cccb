"""Find near-duplicate documents with SimHash and an exact search of a distributed vantage-point tree.

Each tree level partitions fingerprints by their Hamming distance to a vantage point. Over all 64 bits nearly every
distance is close to 32, so the triangle inequality would prune almost nothing. Each level therefore measures the
distance on a separate block of bits, which makes the lower bounds of successive levels additive.

Two linked fingerprints have a midpoint within half the distance threshold of both. Each fingerprint is assigned to
every branch whose lower bound is within half the threshold, so every linked pair shares its midpoint's leaf.
The nodes at a chosen depth are the shards, which overlap at their boundaries; tasks search the subtrees below them.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gridshare.llm.batches import (
    to_utf8_bytes,
    compute_simhashes,
    map_texts,
    split_text_batches,
)
from gridshare.llm.corpus import DOC_KEY_TYPE, select_keyed_texts, wrap_distinct_docs
from gridshare.llm.linking import SpanningForest, assign_tiles
from gridshare.operators.graph import with_component
from gridshare.operators.groups import summarize
from gridshare.session import get_parallelism
from gridshare.sources.tables import materialize

HASH_SEED = 42
SHARD_SIZE = 1_000_000

_BITS_PER_BLOCK = 3
_NUM_BLOCKS = 64 // _BITS_PER_BLOCK
_LEAF_SIZE = 512
_ROWS_PER_COMPARISON = 128

# Once all blocks are used, the bits are permuted into new blocks and the bounds reset.
# This is only worthwhile for nodes with more fingerprints than this.
_WORTH_NEW_BLOCKS = 50_000

# Matches up to 1 MB of text, extended to the end of its last word.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null and blank texts have fingerprint zero
    and are linked like any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Texts are never truncated, empty input returns no rows, and other columns are ignored,
    regardless of their names.
    """
    fingerprints, groups = _group_fingerprints(
        docs, shingle_words, max_distance, shard_size
    )
    representatives = summarize(
        groups, ["component"], {"component_id": "min(leader).doc_key.doc_id"}
    )
    component_ids = materialize(
        groups.join(materialize(representatives), "component").select(
            "fingerprint", "component_id"
        )
    )
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the full row with the minimum id (nulls last) in each group from ``find_near_duplicate_groups``."""
    _, groups = _group_fingerprints(docs, shingle_words, max_distance, shard_size)
    representatives = summarize(
        groups, ["component"], {"doc_key": "min(leader).doc_key"}
    )
    return (
        wrap_distinct_docs(docs)
        .join(materialize(representatives), "doc_key")
        .select("doc.*")
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct fingerprints with their ``leader`` and ``component``."""
    fingerprints = materialize(simhashes(docs, shingle_words))
    leader_sql = "min(struct(doc_key.doc_id IS NULL AS unnamed, doc_key))"
    distinct = materialize(
        summarize(fingerprints, ["fingerprint"], {"leader": leader_sql})
    )
    links = find_hamming_links(distinct.select("fingerprint"), max_distance, shard_size)
    return fingerprints, with_component(distinct, "fingerprint", links, "component")


def simhashes(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_key`` and ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts, and
    a text with fewer than ``shingle_words`` words is a single shingle.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            hashes = [
                _hash_shingles(text.lower(), shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            fingerprints = compute_simhashes(
                np.concatenate(hashes),
                np.array([len(doc_hashes) for doc_hashes in hashes]),
            )
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "fingerprint": fingerprints}
            )

    return map_texts(
        select_keyed_texts(docs),
        compute_fingerprints,
        f"doc_key {DOC_KEY_TYPE}, fingerprint bigint",
    )


def _hash_shingles(text: bytes, size: int) -> np.ndarray:
    words = chain.from_iterable(
        chunk[0].split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    shingles = zip(
        *(
            islice(word_iter, offset, None)
            for offset, word_iter in enumerate(tee(words, size))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    if not len(hashes) and (short_shingle := text.split()):
        return np.array(
            [xxhash.xxh64_intdigest(b" ".join(short_shingle), HASH_SEED)], np.uint64
        )
    return hashes


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges form exactly the same connected components as the full set of pairs within ``max_distance``.
    """
    tree = VantageTree(max_distance)
    depth = tree.shard_depth(
        fingerprints.count(), shard_size, get_parallelism(fingerprints.sparkSession)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, values, slack = tree.descend(
                batch["fingerprint"].to_numpy().view(np.uint64), depth
            )
            yield pa.record_batch(
                {"shard": shard, "fingerprint": values.view(np.int64), "slack": slack}
            )

    def search_shard(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy()
        # Sort so that the links are deterministic across task retries.
        order = np.argsort(values)
        a, b = values[order][
            tree.search(
                values[order].view(np.uint64), shard["slack"].to_numpy()[order], depth
            )
        ]
        return pa.table({"a": a, "b": b})

    entries = fingerprints.mapInArrow(
        assign_shards, "shard int, fingerprint bigint, slack tinyint"
    )
    tiles = assign_tiles(entries, ["shard"], "fingerprint", shard_size)
    return tiles.groupBy("shard", "tile").applyInArrow(
        search_shard, "a bigint, b bigint"
    )


class VantageTree:
    """A tree with one bit block and vantage point per level. A fixed seed gives every task the same tree.

    A fingerprint's *slack* at a node is half of ``max_distance``, rounded up, minus the triangle inequality bounds
    accumulated on the path to that node.
    """

    def __init__(self, max_distance: int) -> None:
        self.max_distance = max_distance
        self.reach = math.ceil(max_distance / 2)
        rng = np.random.default_rng(HASH_SEED)
        bits = np.concatenate(
            [rng.permutation(64)[: _NUM_BLOCKS * _BITS_PER_BLOCK] for _ in range(2)]
        ).astype(np.uint64)
        self.blocks = np.bitwise_or.reduce(
            np.uint64(1) << bits.reshape(-1, _BITS_PER_BLOCK), axis=1
        )
        self.vantage_points = rng.integers(0, 1 << 64, len(self.blocks), np.uint64)

    def shard_depth(
        self, num_fingerprints: int, shard_size: int, num_tasks: int
    ) -> int:
        """Return the minimum depth with several nodes per task and an expected node size of at most ``shard_size``."""
        for depth in range(_NUM_BLOCKS):
            replication_factor = sum(
                math.comb(depth, crossings) for crossings in range(self.reach + 1)
            )
            if (
                2**depth >= 4 * num_tasks
                and num_fingerprints * replication_factor <= shard_size * 2**depth
            ):
                return depth
        return _NUM_BLOCKS

    def descend(
        self, values: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route each fingerprint to all of its nodes at ``depth``, returning node, fingerprint and slack arrays."""
        node = np.zeros(len(values), np.int32)
        slack = np.full(len(values), self.reach, np.int8)
        for level in range(depth):
            child_slacks = self._branch(values, slack, level)
            branch, indices = np.nonzero(child_slacks >= 0)
            node = 2 * node[indices] + branch.astype(np.int32)
            values = values[indices]
            slack = child_slacks[branch, indices]
        return node, values, slack

    def search(self, values: np.ndarray, slack: np.ndarray, depth: int) -> np.ndarray:
        """Return a spanning forest of the matches below a node at ``depth``, as two rows of indices into ``values``."""
        forest = SpanningForest(len(values))
        stack = [(np.arange(len(values)), slack, depth)]
        while stack:
            members, slack, level = stack.pop()
            if level == len(self.blocks) or len(members) <= (
                _WORTH_NEW_BLOCKS if level == _NUM_BLOCKS else _LEAF_SIZE
            ):
                self._search_leaf(values, members, forest)
            else:
                for child_slack in self._branch(values[members], slack, level):
                    stack.append(
                        (
                            members[child_slack >= 0],
                            child_slack[child_slack >= 0],
                            level + 1,
                        )
                    )
        return forest.links

    def _branch(self, values: np.ndarray, slack: np.ndarray, level: int) -> np.ndarray:
        """Return the slack inside and outside the vantage point's radius. Negative slack prunes the branch."""
        radius = _BITS_PER_BLOCK // 2
        distance = np.bitwise_count(
            (values ^ self.vantage_points[level]) & self.blocks[level]
        ).view(np.int8)
        bounds = np.maximum(np.stack([distance - radius, radius + 1 - distance]), 0)
        return (self.reach if level == _NUM_BLOCKS else slack) - bounds

    def _search_leaf(
        self, values: np.ndarray, members: np.ndarray, forest: SpanningForest
    ) -> None:
        """Add a leaf's matching pairs to ``forest``.

        Candidates are members whose full 64-bit distances to the first member differ by at most ``max_distance``.
        """
        distance = np.bitwise_count(values[members] ^ values[members[:1]])
        order = np.argsort(distance, kind="stable")
        members = members[order]
        distance = distance[order]
        leaf_values = values[members]
        for start in range(0, len(members), _ROWS_PER_COMPARISON):
            rows = slice(start, start + _ROWS_PER_COMPARISON)
            columns = slice(
                start,
                np.searchsorted(
                    distance, distance[rows][-1] + self.max_distance, "right"
                ),
            )
            is_match = (
                np.bitwise_count(leaf_values[rows, None] ^ leaf_values[columns])
                <= self.max_distance
            )
            if np.count_nonzero(is_match) > len(is_match):
                roots = forest.roots(members[columns])
                a, b = np.divmod(
                    np.flatnonzero(is_match & (roots[: len(is_match), None] != roots)),
                    len(roots),
                )
                forest.offer(members[start + a], members[start + b])
