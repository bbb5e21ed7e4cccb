import math
import random
import re

import pytest

from gridshare.llm.decontamination import (
    CONTAMINATION_SQL,
    detect_contamination,
    drop_contaminated,
)
from gridshare.llm.jobs import find_contamination
from tests.compare import assert_same_table, run_query
from tests.llm.corpora import EDGE_CASE_ROWS, documents, in_order, random_text

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items, containment=1.0):
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = split(text), set(), set()
        for item_id, item in items:
            window_size = min(len(item := split(item)), 13)
            ngram_size = min(window_size, 4)
            for window in (
                item[offset : offset + window_size]
                for offset in range(len(item) - window_size + 1)
                if window_size
            ):
                for start in range(len(tokens) - window_size + 1):
                    ngram_offsets = range(window_size - ngram_size + 1)
                    overlap = sum(
                        tokens[start + i : start + i + ngram_size]
                        == window[i : i + ngram_size]
                        for i in ngram_offsets
                    )
                    if overlap >= math.ceil(containment * len(ngram_offsets)):
                        hit_positions.update(range(start, start + window_size))
                        matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(tokens), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS passage"
    )


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_matches_brute_force_on_small_vocabulary(spark, containment):
    rng = random.Random(0)

    def make_text(count):
        return "".join(
            rng.choice(["a", "A", "b", "É"]) + rng.choice([" ", ",\n", "_"])
            for _ in range(count)
        )

    items = [
        (i, make_text(count))
        for i, count in enumerate([0, 3, 4, 5, 8, 12, 13, 14, 20, 20, 20])
    ]
    items += [(None, "an id"), (2, "twice"), (11, None), items[8], (12, items[9][1])]
    rows = [(i, make_text(rng.randrange(40))) for i in range(30)]
    rows += [
        (100 + i, make_text(i) + item[: rng.randint(20, 60)] + make_text(3))
        for i, item in items[:11]
    ]
    result = detect_contamination(
        documents(spark, rows + EDGE_CASE_ROWS),
        benchmark(spark, items),
        min_containment=containment,
    )
    assert in_order(result.select(COLUMNS).collect()) == in_order(
        brute_force(rows + EDGE_CASE_ROWS, items, containment)
    )


def test_drops_documents_with_at_least_five_percent_word_overlap(spark):
    rng = random.Random(1)
    item = random_text(rng, 13)
    rows = [
        (1, f"{random_text(rng, 247)} {item}"),
        (2, f"{item} {random_text(rng, 248)}"),
        (None, item),
        (3, item),
        (3, "clean"),
    ]
    rows += [(4, f"{random_text(rng, 200_000)} {item}"), (5, item.rsplit(" ", 1)[0])]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    result = detect_contamination(docs, benchmark(spark, [(7, item)]))
    assert result.filter("doc_id = 4").select(COLUMNS).first() == (
        4,
        200_013,
        13,
        ["7"],
        False,
    )
    clean_docs = drop_contaminated(docs, result)
    assert clean_docs.columns == docs.columns
    assert in_order(clean_docs.select("doc_id", "text").collect()) == in_order(
        [rows[1], *rows[4:], *EDGE_CASE_ROWS]
    )


def test_handles_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    result = detect_contamination(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    )
    assert in_order(result.select(COLUMNS).collect()) == in_order(
        brute_force(EDGE_CASE_ROWS, [])
    )


def test_matches_reference_sql(spark, small_region):
    assert_same_table(
        find_contamination(spark, small_region).toArrow(),
        run_query(CONTAMINATION_SQL, small_region),
    )
