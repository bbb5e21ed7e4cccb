"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window is represented as a set of shingles
ordered by ascending corpus frequency. Any text span that meets the containment threshold must contain one of the
first few shingles, called the window's prefix. For full containment, the prefix is just the rarest shingle. Candidates
are generated by joining on prefix shingles, pruned with length and position filters, and verified by comparing words.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.llm.batches import (
    to_utf8_bytes,
    hash_ngrams,
    hash_spans,
    join_texts,
    map_texts,
    split_text_batches,
)
from gridshare.llm.corpus import DOC_KEY_TYPE, doc_key, select_keyed_texts
from gridshare.llm.hash_filter import HashFilter, hash_filter
from gridshare.operators.groups import summarize
from gridshare.sources.tables import Scratch, materialize

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_BYTE_NORMALISATION_TABLE = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()

# DuckDB reference query for ``detect_contamination`` with default arguments. Compares every window at every position.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_id, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', NULL, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, row_id, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE kind = 'item' AND len(words) > 0
), passages AS MATERIALIZED (
    SELECT kind, row_id, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN sizes ON kind = 'document' OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.row_id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM passages d JOIN passages i USING (passage) WHERE d.kind = 'document' AND i.kind = 'item'
), hits AS (
    SELECT row_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_id) WHERE kind = 'document'
"""


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 4,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of a ``benchmark`` text, or the whole text if it is shorter. It matches a document span of the
    same length if at least a ``min_containment`` fraction of its shingles (all by default) appear at the same
    positions. Words inside a match are hits, and a document is contaminated if at least ``min_hit_percent`` percent
    of its words are hits.

    ``item_ids`` are sorted as strings. Null texts have no words, and duplicate rows each produce an output row. An id
    shared by several items counts once, and items with a null id produce hits but are not listed.
    Texts are never truncated. An empty corpus returns no rows, an empty benchmark produces no hits, and other
    columns are ignored regardless of name.
    """
    with Scratch() as scratch:
        item_windows = scratch.store(
            _build_benchmark_windows(benchmark, window_words, shingle_words)
        )
        windows = item_windows.select("passage", "length", "shingles").distinct()
        shingles = scratch.store(
            windows.selectExpr(
                "passage",
                "length",
                "size(shingles) AS n_shingles",
                "posexplode(shingles) AS (lead, shingle)",
            )
        )
        # A window with fewer than shingle_words words is treated as a single, shorter shingle.
        sizes = [
            size
            for (size,) in shingles.selectExpr(f"least(length, {shingle_words})")
            .distinct()
            .collect()
        ]
        with hash_filter(shingles, "shingle") as benchmark_filter:
            frequencies = scratch.store(_count_shingles(docs, sizes, benchmark_filter))
        prefixes = scratch.store(
            _select_prefix_shingles(shingles, frequencies, min_containment)
        )
        with hash_filter(prefixes, "shingle") as prefix_filter:
            probes = materialize(
                _build_probes(docs, sizes, prefix_filter, window_words, shingle_words)
            )
        occurrences = scratch.store(
            _find_window_occurrences(probes.filter("shingle IS NOT NULL"), prefixes)
        )
        hits = materialize(_aggregate_hits(occurrences, item_windows))

    docs_with_hits = probes.filter("shingle IS NULL").join(hits, "doc_key", "left")
    return docs_with_hits.selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce(100 * n_hit >= {min_hit_percent} * n_words, false) AS contaminated",
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents flagged in ``findings``, the output of ``detect_contamination``, preserving all columns."""
    contaminated_keys = materialize(
        findings.filter("contaminated").select("doc_key").distinct()
    )
    return docs.join(
        contaminated_keys, doc_key() == contaminated_keys["doc_key"], "left_anti"
    )


class _TokenizedBatch:
    """A batch of texts tokenized into words, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = join_texts(to_utf8_bytes(texts))
        self._data = data.translate(_BYTE_NORMALISATION_TABLE)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._data, np.uint8) != ord(" "), prepend=False)
        )
        self._starts = word_boundaries[::2].copy()
        self._ends = word_boundaries[1::2].copy()
        self._hashes = hash_spans(self._data, self._starts, self._ends)
        self.borders = np.searchsorted(self._starts, offsets)

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, including shingles that cross text boundaries."""
        return hash_ngrams(self._hashes, size).view(np.int64)

    def passing_shingles(
        self, size: int, shingle_filter: HashFilter
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each shingle that passes the filter."""
        shingles = self.shingles(size)
        starts = shingle_filter.passing(shingles)
        text_idx = np.searchsorted(self.borders, starts, "right") - 1
        in_bounds = starts + size <= self.borders[text_idx + 1]
        return text_idx[in_bounds], starts[in_bounds], shingles[starts[in_bounds]]

    def passage(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, joined by single spaces."""
        return b" ".join(self._data[self._starts[start] : self._ends[end - 1]].split())


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _TokenizedBatch(batch["text"])
            shingles = {
                size: words.shingles(size) for size in range(1, shingle_words + 1)
            }
            windows = []
            for item_idx, (item_start, item_end) in enumerate(
                zip(words.borders, words.borders[1:])
            ):
                length = min(item_end - item_start, window_words)
                size = min(length, shingle_words)
                for start in range(item_start, item_end - length + 1) if length else ():
                    window_shingles = shingles[size][start : start + length - size + 1]
                    windows.append(
                        (
                            item_idx,
                            words.passage(start, start + length),
                            length,
                            window_shingles,
                        )
                    )
            if windows:
                item_indices, passages, lengths, shingle_sets = zip(*windows)
                columns = [
                    batch["item_id"].take(item_indices),
                    pa.array(passages, pa.string()),
                    lengths,
                    shingle_sets,
                ]
                yield pa.record_batch(
                    columns, ["item_id", "passage", "length", "shingles"]
                )

    items = benchmark.selectExpr("string(item_id) AS item_id", "text")
    return map_texts(
        items,
        extract_windows,
        "item_id string, passage string, length bigint, shingles array<bigint>",
    )


def _count_shingles(
    docs: DataFrame, sizes: Sequence[int], shingle_filter: HashFilter
) -> DataFrame:
    """Compute the corpus frequency of each ``shingle`` that passes the filter."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _TokenizedBatch(batch["text"])
            for size in sizes:
                shingle, frequency = np.unique_counts(
                    words.passing_shingles(size, shingle_filter)[2]
                )
                yield pa.record_batch({"shingle": shingle, "frequency": frequency})

    counts = map_texts(
        docs.select("text"), count_per_batch, "shingle bigint, frequency bigint"
    )
    return summarize(counts, ["shingle"], {"frequency": "sum(frequency)"})


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select the k + 1 rarest shingles of each window, where k is the number of mismatches allowed."""
    ranked = shingles.join(frequencies, "shingle", "left").selectExpr(
        "*",
        f"int(ceil({min_containment} * n_shingles)) AS required",
        "row_number() OVER (PARTITION BY passage ORDER BY frequency NULLS FIRST, shingle, lead) AS rarity",
    )
    return ranked.filter("rarity <= n_shingles - required + 1 AND frequency > 0").drop(
        "rarity", "frequency"
    )


def _build_probes(
    docs: DataFrame,
    sizes: Sequence[int],
    shingle_filter: HashFilter,
    window_words: int,
    shingle_words: int,
) -> DataFrame:
    """Emit a null-``shingle`` row per document, plus a row with context for each shingle that passes the filter."""

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = [
            "doc_key",
            "n_words",
            "shingle",
            "position",
            "context_start",
            "context",
        ]
        for batch in split_text_batches(batches):
            words = _TokenizedBatch(batch["text"])
            n_words = np.diff(words.borders)
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch(
                [batch["doc_key"], n_words, *null_columns], column_names
            )
            for size in sizes:
                text_idx, word_idx, shingle = words.passing_shingles(
                    size, shingle_filter
                )
                context_words = window_words - size if size == shingle_words else 0
                text_start = words.borders[text_idx]
                start = np.maximum(word_idx - context_words, text_start)
                end = np.minimum(
                    word_idx + size + context_words, words.borders[text_idx + 1]
                )
                context = pa.array(map(words.passage, start, end), pa.string())
                columns = [
                    batch["doc_key"].take(text_idx),
                    n_words[text_idx],
                    shingle,
                    word_idx - text_start,
                    start - text_start,
                    context,
                ]
                yield pa.record_batch(columns, column_names)

    fields_ddl = "n_words bigint, shingle bigint, position bigint, context_start bigint, context string"
    return map_texts(
        select_keyed_texts(docs),
        extract_probes,
        f"doc_key {DOC_KEY_TYPE}, {fields_ddl}",
    )


def _find_window_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find the occurrences of each window. A shingle's offset in its window determines the only span to verify."""
    candidates = probes.join(prefixes, "shingle").filter(
        "length <= n_words AND lead <= position AND length - lead <= n_words - position"
    )
    aligned = candidates.selectExpr(
        "*",
        "position - lead AS start",
        "split(passage, ' ') AS wanted",
        "slice(split(context, ' '), int(position - lead - context_start) + 1, int(length)) AS found",
        "int(length) - n_shingles + 1 AS size",
    )
    overlap_expr = "size(filter(sequence(1, n_shingles), at -> slice(found, at, size) = slice(wanted, at, size)))"
    verified = aligned.filter(
        f"if(required = n_shingles, found = wanted, {overlap_expr} >= required)"
    )
    return verified.select("doc_key", "start", "length", "passage").distinct()


def _aggregate_hits(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Count the word positions covered by matches in each document and collect the matching benchmark item ids."""
    window_spec = "PARTITION BY doc_key ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prev_max_end = f"max(start + length) OVER ({window_spec})"
    new_hit_counts = occurrences.selectExpr(
        "doc_key",
        f"greatest(start + length - greatest(start, {prev_max_end}), 0) AS words",
    )
    item_matches = occurrences.join(
        item_windows.select("passage", "item_id").distinct(), "passage"
    )
    item_ids = summarize(
        item_matches, ["doc_key"], {"item_ids": "sort_array(collect_set(item_id))"}
    )
    return summarize(new_hit_counts, ["doc_key"], {"n_hit": "sum(words)"}).join(
        item_ids, "doc_key"
    )
