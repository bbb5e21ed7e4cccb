"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu ö ña".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "doc doc_key text_hash fingerprint component score label position shingle rate copies spans part".split()

# Covers a null id, a null text, blank texts, an exact duplicate row and a duplicate id with different texts.
EDGE_CASE_ROWS = [
    (None, "a text without an id at all"),
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "this very row is there twice"),
    (9004, "this very row is there twice"),
    (9005, "one text under the shared id"),
    (9005, "quite another 😀 İ ß text below it"),
]


def words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int, syllables=SYLLABLES) -> str:
    return " ".join(words(rng, count, syllables))


def documents(spark, rows):
    """Build a multi-partition DataFrame of ids and texts, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in COLLIDING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def in_order(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(folder) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
