"""Count the terms in a corpus, and use prefix pruning to find those with a minimum document frequency per language.

A term is a run of bytes other than ASCII controls, spaces, digits and punctuation, with ASCII letters lowercased.

A term's document frequency never exceeds that of its prefixes. Prefixes are therefore counted level by level, doubling
in length each time, and all terms with an infrequent prefix are pruned together. One scan serves all levels: among a
document's terms with a common prefix, only the first in sort order represents it, so sums count each document once.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridshare.functions.arrays import find_run_starts
from gridshare.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    distinct_by_group,
    join_texts,
    map_texts,
    split_text_batches,
)
from gridshare.operators.groups import summarize
from gridshare.sources.tables import Scratch, materialize, union_all

FIRST_PREFIX_BYTES = 4

# The bytes of text a task tokenizes at a time, and the rows of partial counts it buffers before flushing.
TERM_SLICE_BYTES = 1 << 22
MAX_PARTIAL_COUNT_ROWS = 1_000_000

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


class _Occurrences(NamedTuple):
    """The sorted distinct ``terms`` of a batch, with the ``row`` index and ``term`` index of each occurrence."""

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray


def find_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang``, ``term`` (UTF-8) and ``n_docs`` for terms in at least ``min_documents`` rows of a language."""
    with Scratch() as scratch:
        candidates, complete_terms = (
            scratch.store(compute_partial_prefix_counts(docs)),
            [],
        )
        for level in count():
            prefix_bytes = FIRST_PREFIX_BYTES << level
            frequent = scratch.store(
                count_documents_by_prefix(candidates, level).filter(
                    f"n_docs >= {min_documents}"
                )
            )
            complete_terms.append(frequent.filter(f"length(prefix) < {prefix_bytes}"))
            pending_prefixes = frequent.filter(f"length(prefix) = {prefix_bytes}")
            if pending_prefixes.isEmpty():
                return materialize(
                    union_all(complete_terms).withColumnRenamed("prefix", "term")
                )
            long_terms = _with_prefix(
                candidates.filter(f"length(term) >= {prefix_bytes}"), level
            )
            candidates = scratch.store(
                long_terms.join(pending_prefixes, ["lang", "prefix"], "left_semi").drop(
                    "prefix"
                )
            )


def compute_partial_prefix_counts(docs: DataFrame) -> DataFrame:
    """Return partial document counts (``n_docs``) by ``lang``, ``term`` and ``first_level``.

    ``first_level`` is the level from which the term represents its prefixes in those documents.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _aggregate_batches(
            batches, _count_first_prefix_levels, ["lang", "term", "first_level"]
        ):
            yield from table.to_batches()

    texts = docs.selectExpr("coalesce(lang, '') AS lang", "text")
    return map_texts(
        texts,
        count_partition,
        "lang string, term binary, first_level tinyint, n_docs bigint",
    )


def count_documents_by_prefix(partial_counts: DataFrame, level: int) -> DataFrame:
    """Count distinct documents (``n_docs``) by ``lang`` and ``prefix``.

    A prefix shorter than the level's prefix length is a complete term.
    """
    representatives = _with_prefix(
        partial_counts.filter(f"first_level <= {level}"), level
    )
    return summarize(representatives, ["lang", "prefix"], {"n_docs": "sum(n_docs)"})


def count_terms_by_source(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) of each language's ``terms`` by ``lang`` and ``source``, omitting zero counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _aggregate_batches(
            batches, _count_term_occurrences, ["lang", "term", "source"]
        ):
            yield _group_by_term(table)

    texts = docs.selectExpr(
        "coalesce(lang, '') AS lang", "coalesce(source, '') AS source", "text"
    )
    partial_counts = map_texts(
        texts,
        count_partition,
        "lang string, term binary, sources array<struct<source: string, uses: bigint>>",
    )
    matched = partial_counts.repartition("lang", "term").join(
        terms.hint("merge"), ["lang", "term"], "left_semi"
    )
    exploded = matched.selectExpr("lang", "term", "inline(sources)")
    return summarize(exploded, ["lang", "term", "source"], {"uses": "sum(uses)"})


def _with_prefix(partial_counts: DataFrame, level: int) -> DataFrame:
    return partial_counts.selectExpr(
        "*", f"substring(term, 1, {FIRST_PREFIX_BYTES << level}) AS prefix"
    )


def _aggregate_batches(
    batches: Iterator[pa.RecordBatch],
    count_batch: Callable[[pa.RecordBatch], pa.Table],
    keys: Sequence[str],
) -> Iterator[pa.Table]:
    """Apply ``count_batch`` to each slice and sum the last column by ``keys``, flushing as needed to bound memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        names = tables[0].column_names
        return (
            pa.concat_tables(tables)
            .group_by(keys, False)
            .aggregate([(names[-1], "sum")])
            .rename_columns(names)
        )

    buffered = []
    for batch in split_text_batches(batches, TERM_SLICE_BYTES):
        buffered.append(count_batch(batch))
        if sum(map(len, buffered)) >= MAX_PARTIAL_COUNT_ROWS:
            yield merge_counts(buffered)
            buffered = []
    if any(map(len, buffered)):
        yield merge_counts(buffered)


def _extract_occurrences(texts: pa.Array) -> _Occurrences:
    joined, text_starts = join_texts(to_utf8_bytes(texts))
    data = np.frombuffer(joined.lower(), np.uint8)
    is_term_byte = _IS_TERM_BYTE.take(data)
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.compress(is_term_byte))]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    return _Occurrences(
        encoded.dictionary.take(order),
        row_ids,
        np.argsort(order).take(encoded.indices.to_numpy()),
    )


def _count_first_prefix_levels(batch: pa.RecordBatch) -> pa.Table:
    """Count a batch's documents by ``lang``, ``term`` and ``first_level``.

    ``first_level`` is the first level at which a term's prefix differs from that of the document's previous term in
    sort order.
    """
    terms, row_ids, term_ids = _extract_occurrences(batch["text"])
    term_ids, sizes = distinct_by_group(row_ids, term_ids.astype(np.uint64), len(batch))
    row_ids = np.repeat(np.arange(len(batch)), sizes)
    term_ids = term_ids.view(np.int64)
    first_level = np.zeros(len(term_ids), np.int64)
    level = 0
    tied_indices = np.flatnonzero(row_ids[1:] == row_ids[:-1]) + 1
    while len(tied_indices):
        prefix_ids = (
            pc.binary_slice(terms, 0, FIRST_PREFIX_BYTES << level)
            .dictionary_encode()
            .indices.to_numpy()
        )
        tied_indices = tied_indices.compress(
            prefix_ids.take(term_ids.take(tied_indices))
            == prefix_ids.take(term_ids.take(tied_indices - 1))
        )
        level += 1
        first_level[tied_indices] = level
    encoded_levels = pa.array(range(level + 1), pa.int8()), first_level
    return _count_by_keys(
        {
            "lang": _dictionary_encode(batch["lang"], row_ids),
            "term": (terms, term_ids),
            "first_level": encoded_levels,
        },
        "n_docs",
    )


def _count_term_occurrences(batch: pa.RecordBatch) -> pa.Table:
    terms, row_ids, term_ids = _extract_occurrences(batch["text"])
    keys = {
        "lang": _dictionary_encode(batch["lang"], row_ids),
        "term": (terms, term_ids),
        "source": _dictionary_encode(batch["source"], row_ids),
    }
    return _count_by_keys(keys, "uses")


def _dictionary_encode(
    column: pa.Array, row_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    encoded = column.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().take(row_ids)


def _count_by_keys(
    keys: dict[str, tuple[pa.Array, np.ndarray]], count_column: str
) -> pa.Table:
    """Count rows by dictionary-encoded key columns, each given as a pair of distinct values and indices."""
    sizes = [max(len(values), 1) for values, _ in keys.values()]
    distinct, counts = np.unique_counts(
        np.ravel_multi_index([indices for _, indices in keys.values()], sizes)
    )
    key_indices = np.unravel_index(distinct, sizes)
    return pa.table(
        {
            key: values.take(indices)
            for (key, (values, _)), indices in zip(keys.items(), key_indices)
        }
        | {count_column: counts}
    )


def _group_by_term(term_counts: pa.Table) -> pa.RecordBatch:
    """Collect the per-source counts into one row per language and term, so that the term is shuffled only once."""
    lang, term, source, counts = (
        column.combine_chunks() for column in term_counts.columns
    )
    lang_ids, term_ids = (
        column.dictionary_encode().indices.to_numpy().astype(np.int64)
        for column in (lang, term)
    )
    key = lang_ids << 32 | term_ids
    order = np.argsort(key, kind="stable")
    starts = find_run_starts(key[order])
    sources = pa.StructArray.from_arrays(
        [source.take(order), counts.take(order)], ["source", "uses"]
    )
    source_lists = to_list_array(sources, np.diff(starts, append=len(order)))
    return pa.record_batch(
        {
            "lang": lang.take(order[starts]),
            "term": term.take(order[starts]),
            "sources": source_lists,
        }
    )
