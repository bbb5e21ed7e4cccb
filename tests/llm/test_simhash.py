import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from gridshare.llm import simhash
from gridshare.llm.jobs import group_near_duplicates
from gridshare.llm.linking import SpanningForest, assign_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    connected_components,
    random_text,
    read_rows,
    words,
)


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def brute_force(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = connected_components(len(rows), find_near_duplicate_pairs(fingerprints, 4))
    return [
        (doc_id, fingerprint, rows[root][0])
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]


def chained_fingerprints(count, max_distance):
    """Generate fingerprints by random walks with steps at, or one bit above, the Hamming distance threshold."""
    rng = random.Random(max_distance)
    fingerprints = []
    for i in range(count):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
        )
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if i % 10 else rng.getrandbits(64)
        )
    return np.unique(np.array([*fingerprints, *range(300)], np.uint64))


@pytest.mark.parametrize(
    ("distance", "depth"), [(0, 3), (1, 3), (3, 4), (4, 0), (4, 5), (6, 2)]
)
def test_vantage_tree_components_match_brute_force(distance, depth):
    fingerprints = chained_fingerprints(2000, distance)
    tree = simhash.VantageTree(distance)
    shard_ids, entries, slack = tree.descend(fingerprints, depth)
    edges = []
    for mask in (shard_ids == shard_id for shard_id in np.unique(shard_ids)):
        edges += np.searchsorted(
            fingerprints, entries[mask][tree.search(entries[mask], slack[mask], depth)]
        ).T.tolist()
    assert connected_components(len(fingerprints), edges) == connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )


def test_search_creates_new_blocks_when_node_exhausts_them(monkeypatch):
    monkeypatch.setattr(simhash, "_WORTH_NEW_BLOCKS", 100)
    fingerprints = chained_fingerprints(1500, 4)
    edges = (
        simhash.VantageTree(4)
        .search(fingerprints, np.zeros(len(fingerprints), np.int8), 21)
        .T.tolist()
    )
    assert connected_components(len(fingerprints), edges) == connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, 4)
    )


def test_distance_bounds_prune_most_branches():
    fingerprints = np.random.default_rng(0).integers(0, 1 << 64, 1000, np.uint64)
    assert len(simhash.VantageTree(4).descend(fingerprints, 20)[0]) < 150 * len(
        fingerprints
    )


@given(
    st.lists(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
)
def test_spanning_forest_preserves_connected_components(edge_batches):
    forest = SpanningForest(20)
    input_edges = [edge for batch in edge_batches for edge in batch]
    for batch in edge_batches:
        forest.offer(*np.array(batch).T)
    forest_edges = list(map(tuple, forest.links.T.tolist()))
    roots = connected_components(20, input_edges)
    assert (
        set(forest_edges) <= set(input_edges)
        and connected_components(20, forest_edges) == roots
        and len(forest_edges) == 20 - len(set(roots))
    )


def test_tiles_have_bounded_size_and_cover_all_bucket_pairs(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS bucket")
    tiles = (
        assign_tiles(df, ["bucket"], "id", 50)
        .groupBy("bucket", "tile")
        .agg({"id": "collect_list"})
        .collect()
    )
    assert max(len(members) for *_, members in tiles) < 75
    assert (
        len({(a, b) for *_, members in tiles for a in members for b in members})
        == 200 * 200 + 100
    )


def test_grouping_and_deduplication_handle_edge_cases(spark):
    rng = random.Random(0)
    tokens = words(rng, 600)
    rows = [
        *EDGE_CASE_ROWS,
        (9100, random_text(rng, 200_000)),
        (9101, "A  TEXT\twithout an id at all"),
    ]
    for i in range(150):
        tokens[rng.randrange(600)] = "changed"
        rows.append((1000 - i, " ".join(tokens) if i % 3 else random_text(rng, i // 9)))
    docs = documents(spark, rows)
    expected = brute_force(rows)
    actual = simhash.find_near_duplicate_groups(docs, shard_size=20).collect()
    assert in_order(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == in_order(expected)

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = [
        (group_id,) for group_id in {group_id for *_, group_id in expected}
    ]
    assert in_order(deduped_df.select("doc_id").collect()) == in_order(
        [*representatives, (9005,)]
    )


def test_empty_corpus_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_region):
    expected = brute_force(read_rows(medium_region, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert in_order(group_near_duplicates(spark, medium_region).collect()) == in_order(
        expected
    )
