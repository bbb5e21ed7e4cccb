import random
import re
import string
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshare.llm import line_dedup, line_hashes
from gridshare.llm.edit_distance import EditSimilarityMatcher, within_band, within_edits
from gridshare.llm.jobs import deduplicate_lines
from gridshare.llm.line_dedup import drop_duplicate_lines
from gridshare.llm.line_hashes import (
    MAX_DISTANCE,
    build_similarity_forest,
    compute_line_fingerprints,
)
from gridshare.llm.linking import SpanningForest
from gridshare.sources.tables import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    connected_components,
    random_text,
    read_rows,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def is_similar(a, b, percent):
    """Check edit similarity. An edit changes at most three trigrams, so a trigram prefilter rejects most pairs cheaply."""
    max_edits = (100 - percent) * max(len(a), len(b)) // 100
    missing_trigrams = max(
        sum(text[i : i + 3] not in other for i in range(len(text) - 2))
        for text, other in ((a, b), (b, a))
    )
    return (
        abs(len(a) - len(b)) <= max_edits
        and missing_trigrams <= 3 * max_edits
        and edit_distance(a, b) <= max_edits
    )


def normalize_line(line):
    return re.sub(
        f"[{re.escape(string.punctuation + string.whitespace)}]+", " ", line.lower()
    ).strip(" ")


def are_near_duplicates(left, right):
    """Return whether two fingerprints share at least two blocks and have a Hamming distance of at most MAX_DISTANCE."""
    diff_bits = int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
    matching_blocks = sum(
        not diff_bits >> (64 * word + 10 * block) & 1023
        for word in range(4)
        for block in range(6)
    )
    return matching_blocks >= 2 and diff_bits.bit_count() <= MAX_DISTANCE


def brute_force(rows, percent, exact=True):
    raw_lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    lines = [normalize_line(line) for _, line in raw_lines]
    fingerprints = compute_line_fingerprints(
        [line.encode() for line in lines]
    ).to_pylist()
    edges = [
        (a, b)
        for a, b in combinations(range(len(raw_lines)), 2)
        if lines[a]
        and (exact or are_near_duplicates(fingerprints[a], fingerprints[b]))
        and is_similar(lines[a], lines[b], percent)
    ]
    deduplicated = [
        raw_lines[line_id]
        for line_id, component_id in enumerate(
            connected_components(len(raw_lines), edges)
        )
        if line_id == component_id
    ]
    return [
        (
            doc_id,
            "\n".join(
                line for line_doc_id, line in deduplicated if line_doc_id == doc_id
            ),
        )
        for doc_id, _ in rows
    ]


@given(
    st.lists(
        st.tuples(
            *[st.sampled_from(["", "a", "b😀", "abcabd" * 3, "the same long stretch"])]
            * 2
        ),
        max_size=8,
    )
)
def test_edit_distance_threshold_is_exact(fragment_pairs):
    a, b = ("".join(pair[side] for pair in fragment_pairs) for side in (0, 1))
    assert within_edits(a, b, edit_distance(a, b)) and not within_edits(
        a, b, edit_distance(a, b) - 1
    )


@pytest.mark.parametrize("min_stride", [1, 5, 32])
def test_banded_check_matches_full_edit_distance(min_stride):
    rng = random.Random(min_stride)
    for _ in range(150):
        a = b = "".join(rng.choices("abc😀", k=rng.randrange(90)))
        for _ in range(rng.randrange(6)):
            pos = rng.randint(0, len(b))
            b = (
                b[:pos]
                + "".join(rng.choices("abd", k=rng.choice([0, 1, 12])))
                + b[pos + rng.choice([0, 1, 12]) :]
            )
        distance = edit_distance(a, b)
        for max_edits in (0, distance - 1, distance, distance + 1, 200):
            assert within_band(a, b, max_edits, min_stride) == (distance <= max_edits)


@pytest.mark.parametrize("percent", [50, 80])
def test_batched_similarity_matches_per_pair_results(percent):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                "ab😀", [9, 1, 1], k=rng.choice([0, 5, 63, 64, 65, 130, 256, 300])
            )
        )
        for _ in range(90)
    ]
    pairs = list(combinations(texts, 2))
    expected = [
        within_edits(a, b, (100 - percent) * max(len(a), len(b)) // 100)
        for a, b in pairs
    ]
    assert (
        EditSimilarityMatcher(texts, percent / 100)(
            *np.triu_indices(len(texts), 1)
        ).tolist()
        == expected
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 60)), min_size=25, max_size=60
    ),
    st.integers(1, 60),
)
def test_bucket_linking_matches_all_pairs_components(members, window_size):
    buckets, values = np.array(members).T
    forest = SpanningForest(len(members))
    indices = np.arange(len(members))
    forest.link_buckets(
        buckets, indices + window_size, lambda a, b: abs(values[a] - values[b]) < 3
    )
    pairs = combinations(range(len(members)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if buckets[a] == buckets[b]
        and b < a + window_size
        and abs(values[a] - values[b]) < 3
    ]
    assert connected_components(len(members), forest.links.T) == connected_components(
        len(members), edges
    )


def test_fingerprints_within_22_bits_are_always_linked(spark):
    rng, rows = random.Random(0), []
    block_offsets = [64 * word + 10 * block for word in range(4) for block in range(6)]
    for pair_index, unchanged_offsets in enumerate(combinations(block_offsets, 2)):
        bits, flip_mask = rng.getrandbits(256), sum(
            1 << offset for offset in block_offsets if offset not in unchanged_offsets
        )
        rows += [
            (
                2 * pair_index + side,
                (bits ^ flip_mask * side).to_bytes(32, "little"),
                50,
            )
            for side in (0, 1)
        ]
    lines = spark.createDataFrame(rows, "line_id long, fingerprint binary, size int")
    with Scratch() as scratch:
        assert sorted(build_similarity_forest(lines, 0.8, 1000, scratch).collect()) == [
            (n, n + 1) for n in range(0, len(rows), 2)
        ]


def test_large_near_duplicate_cluster_is_not_relinked_in_every_block(spark):
    rng = random.Random(4)
    bits = rng.getrandbits(256)
    variants = [
        bits ^ sum(1 << pos for pos in rng.sample(range(256), 8)) for _ in range(3000)
    ]
    rows = [
        (line_id, variant.to_bytes(32, "little"), 50)
        for line_id, variant in enumerate(variants)
    ]
    lines = spark.createDataFrame(rows, "line_id long, fingerprint binary, size int")
    with Scratch() as scratch:
        edges = build_similarity_forest(lines, 0.8, 1000, scratch).collect()
    assert set(connected_components(len(rows), edges)) == {0}
    assert len(edges) < 1.5 * len(rows)


@pytest.mark.parametrize(
    ("exact", "percent", "tile"), [(False, 80, 20_000), (False, 97, 8), (True, 96, 40)]
)
def test_matches_brute_force(spark, exact, percent, tile):
    rng = random.Random(0)
    lines = [random_text(rng, 14) for _ in range(8)]
    for _ in range(120):
        # Inject typos to create near-duplicates.
        line = rng.choice(lines)
        pos = rng.randrange(len(line))
        lines.append(
            line[:pos] + rng.choice(["", "q", line[pos].upper(), "!"]) + line[pos + 1 :]
        )
    rows = [
        (doc_id, "\n".join(rng.choices([*lines, "", "--"], k=5)))
        for doc_id in range(40)
    ]
    result = drop_duplicate_lines(
        documents(spark, rows), percent / 100, exact, tile, tile
    )
    assert in_order(result.select("doc_id", "text").collect()) == in_order(
        brute_force(rows, percent, exact)
    )


def test_exact_mode_finds_similar_lines_regardless_of_fingerprint_distance(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(60):
        # Pair each synthetic line with a copy that has 20% replaced or removed, or one typo per 20 characters.
        line = random_text(rng, rng.choice([2, 4, 8, 16, 32, 64]))
        max_edits = len(line) // 5
        with_typos = "".join(
            "q" if pos % 20 == 3 else char for pos, char in enumerate(line)
        )
        variants = [
            line[:max_edits] + "q" * max_edits + line[2 * max_edits :],
            line[max_edits:],
            with_typos,
        ]
        rows += [(doc_id, line), (100 + doc_id, variants[doc_id % 3])]
    expected = brute_force(rows, 80)
    assert sum(not text for _, text in expected) > 50
    result = drop_duplicate_lines(documents(spark, rows), exact=True)
    assert in_order(result.select("doc_id", "text").collect()) == in_order(expected)


def test_templated_text_sends_at_most_one_row_per_line_to_verification(
    spark, monkeypatch
):
    rng = random.Random(3)
    input_counts = []
    verify = line_dedup.similar_forest
    # Synthetic template whose random reference IDs put each pair just below the similarity threshold.
    template = "Thank you for your order, which will be shipped as soon as we can. Your reference is"
    rows = [
        (doc_id, f"{template} {rng.getrandbits(160):040x}") for doc_id in range(2000)
    ]
    rows.append((2000, rows[7][1][:-3]))
    monkeypatch.setattr(
        line_dedup,
        "similar_forest",
        lambda df, *args: input_counts.append(df.count()) or verify(df, *args),
    )
    assert drop_duplicate_lines(documents(spark, rows)).filter(
        "n_removed > 0"
    ).collect() == [(2000, "", 1, 1)]
    assert 1000 < input_counts[0] <= len(rows)


def test_job_reaches_90_percent_recall_against_exact_edit_distance(
    spark, medium_region
):
    texts = [text for (text,) in read_rows(medium_region, "documents", "text")]
    lines = sorted(
        {normalize_line(line) for text in texts for line in text.split("\n")} - {""}
    )
    # Similar lines share roughly 40% or more of their trigrams; hash collisions can only overestimate the overlap.
    trigram_counts = np.zeros((len(lines), 4096), np.int16)
    for line_counts, line in zip(trigram_counts, lines):
        np.add.at(
            line_counts,
            [zlib.crc32(line[i : i + 3].encode()) % 4096 for i in range(len(line) - 2)],
            1,
        )
    sizes, edges = np.array(list(map(len, lines))), []
    for a, size in enumerate(sizes):
        candidates = np.flatnonzero((sizes <= size) & (sizes >= size - size // 5))
        buckets = np.flatnonzero(trigram_counts[a])
        overlap = np.minimum(
            trigram_counts[np.ix_(candidates, buckets)], trigram_counts[a, buckets]
        ).sum(axis=1)
        candidates = candidates[
            (overlap >= size - 2 - 3 * (size // 5)) & (candidates != a)
        ]
        edges += [
            (a, b) for b in candidates if within_edits(lines[a], lines[b], size // 5)
        ]
    components = dict(zip(lines, connected_components(len(lines), edges)))

    output_lines = [
        normalize_line(line)
        for row in deduplicate_lines(spark, medium_region).collect()
        for line in row.text.split("\n")
    ]
    output_lines = list(filter(None, output_lines))
    assert len(output_lines) == len(set(output_lines)) and {
        components[line] for line in output_lines
    } == set(components.values())
    assert (
        len(lines) - len(output_lines)
        >= 0.9 * (len(lines) - len(set(components.values())))
        > 200
    )


def test_matches_expected_output_with_edge_cases(spark):
    long_line = random_text(random.Random(1), 100_000)
    rows = [
        (2, "ALL rights, reserved!\n\n---\nSomething new"),
        (1, "Hello\nAll rights reserved.\n\n---\nhello"),
        (3, "hello"),
        (4, long_line),
        (5, f"x{long_line}x\nthe end"),
    ]
    expected = [
        (2, "\n---\nSomething new", 4, 1),
        (1, "Hello\nAll rights reserved.\n\n---", 5, 1),
        (3, "", 1, 1),
    ]
    expected += [(4, long_line, 1, 0), (5, "the end", 2, 1)]
    expected += [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert in_order(
        drop_duplicate_lines(documents(spark, rows + EDGE_CASE_ROWS)).collect()
    ) == in_order(expected)


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_long_unrelated_lines_are_rejected_in_batch_without_false_negatives(
    monkeypatch,
):
    rng = random.Random(5)
    texts = []
    compared_pairs = []
    for pair_index in range(300):
        # Pair each synthetic line with an unrelated line or a copy shifted, truncated or padded to near the edit limit.
        line, unrelated = ("".join(rng.choices("abcdeŧ😀 ", k=1000)) for _ in range(2))
        edits = rng.randint(198, 202)
        shift = edits // 2
        variants = [
            "q" * shift + line[:-shift],
            line[shift:] + "q" * shift,
            line[edits:],
            "q" * (edits + 50) + line,
        ]
        texts += [line, unrelated if pair_index < 100 else variants[pair_index % 4]]
    pairs = list(zip(texts[::2], texts[1::2]))
    expected = [within_edits(a, b, max(len(a), len(b)) // 5) for a, b in pairs]

    def within_edits_spy(a, b, max_edits):
        compared_pairs.append((a, b))
        return within_edits(a, b, max_edits)

    monkeypatch.setattr("gridshare.llm.edit_distance.within_edits", within_edits_spy)
    assert (
        EditSimilarityMatcher(texts, 0.8)(
            np.arange(0, 600, 2), np.arange(1, 600, 2)
        ).tolist()
        == expected
    )
    assert sum(expected) > 100 and not set(compared_pairs) & set(pairs[:100])


@pytest.mark.parametrize(
    "letters",
    ["ab\0😀 ", [chr(0x4E00 + offset) for offset in range(300)]],
    ids=["few", "many"],
)
def test_lines_near_the_edit_limit_are_compared_in_batch(monkeypatch, letters):
    rng, texts = random.Random(6), []
    for size in [*range(20), 63, 64, 65, 127, 128, 129, *range(260, 400, 7)]:
        # Pair each synthetic line with a copy whose number of random typos is close to the edit limit.
        line = variant = "".join(rng.choices(letters, k=size))
        for _ in range(size // rng.choice([3, 4, 5])):
            pos = rng.randint(0, len(variant))
            variant = (
                variant[:pos]
                + rng.choice(["q", ""])
                + variant[pos + rng.choice([0, 1, 1]) :]
            )
        texts += [line, variant]
    expected = [
        edit_distance(a, b) <= max(len(a), len(b)) // 5
        for a, b in zip(texts[::2], texts[1::2])
    ]
    monkeypatch.setattr(
        "gridshare.llm.edit_distance.within_edits",
        lambda *_: pytest.fail("measured one by one"),
    )
    a = np.arange(0, len(texts), 2)
    assert (
        EditSimilarityMatcher(texts, 0.8)(a, a + 1).tolist()
        == EditSimilarityMatcher(texts, 0.8)(a + 1, a).tolist()
        == expected
    )
    assert 10 < sum(expected) < len(expected) - 5


@pytest.mark.parametrize("block_values", [1, 3, 64])
def test_prefilter_drops_unmatched_lines_and_preserves_components(
    monkeypatch, block_values
):
    rng = np.random.default_rng(7)
    input_counts = []
    original_of_groups = SpanningForest.of_groups
    bits = rng.random((20_000, 256)) < 0.5
    sizes = rng.integers(50, 100, 20_000)
    bits[:, :10] = rng.integers(0, block_values, (20_000, 1)) >> np.arange(10) & 1
    # Create pairs near the maximum Hamming distance and a near-duplicate cluster, each matching on the first block.
    bits[:400] = bits[400:800] ^ (rng.random((400, 256)) < 0.23) & (
        np.arange(256) >= 10
    )
    bits[800:1100] = bits[800] ^ (rng.random((300, 256)) < 0.01) & (
        np.arange(256) >= 10
    )
    records = np.zeros(len(bits), line_hashes._RECORD_DTYPE)
    records["words"] = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    records["cluster"], records["size"] = np.arange(len(bits)), sizes

    a, b = np.triu_indices(1100, 1)
    diff_bits = bits[a] ^ bits[b]
    block_matches = [
        ~diff_bits[:, 64 * word + 10 * block :][:, :10].any(axis=1)
        for word in range(4)
        for block in range(6)
    ]
    has_similar_length = 5 * np.minimum(sizes[a], sizes[b]) >= 4 * np.maximum(
        sizes[a], sizes[b]
    )
    is_match = (
        block_matches[0]
        & np.any(block_matches[1:13], axis=0)
        & (diff_bits.sum(axis=1) <= MAX_DISTANCE)
        & has_similar_length
    )
    monkeypatch.setattr(
        SpanningForest,
        "of_groups",
        lambda groups: input_counts.append(len(groups)) or original_of_groups(groups),
    )
    edges = line_hashes._link_by_blocks(records, 0, 0.8)
    assert connected_components(len(bits), edges.T) == connected_components(
        len(bits), zip(a[is_match], b[is_match])
    )
    assert is_match[a < 400].sum() > 40 and sum(input_counts) < len(bits) // 10


def test_duplicate_lines_are_kept_only_if_blank_after_normalization(spark):
    chars = [*map(chr, range(128)), "\x85", "\xa0", "\u2028", "—", "😀"]
    lines = [2 * char for char in chars if char != "\n"]
    blank_lines = [line for line in lines if not normalize_line(line)]
    result = drop_duplicate_lines(
        documents(spark, [(doc_id, "\n".join(lines)) for doc_id in (1, 2)])
    )
    assert result.filter("doc_id = 2").collect() == [
        (2, "\n".join(blank_lines), len(lines), len(lines) - len(blank_lines))
    ]
