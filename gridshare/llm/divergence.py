"""Compute chi-square divergence between the term distributions of each language's sources, in exact integers.

Term counts are sparse, so the sum for a source pair is never computed term by term. It starts from a baseline that
assumes every term is absent from both sources, then adds one-sided corrections derived from each source's term count
histogram. Only terms present in both sources need a final correction, which tasks pre-aggregate per pair before
shuffling.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshare.functions.arrays import expand, find_run_starts
from gridshare.llm.terms import find_frequent_terms, count_terms_by_source
from gridshare.operators.groups import summarize
from gridshare.operators.ordering import top_n_per_group
from gridshare.session import get_parallelism
from gridshare.sources.tables import Scratch, materialize

# Fixed-point scale for representing probabilities as integers.
SCALE = 1_000_000_000

# Approximate number of term count rows that a task compares at a time.
SHARD_ROWS = 250_000

# DuckDB reference query for ``compute_source_divergence`` with default arguments, computed term by term.
SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + {SCALE}::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
        1 + {SCALE}::HUGEINT * (count(doc) + 1) // sum(count(doc) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Compute pairwise divergences and the most overrepresented terms for the sources of each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. A language's vocabulary is the V terms
    that appear in at least ``min_documents`` of its documents. In a source or language with N total occurrences of
    these terms, a term with count c has the smoothed probability 1 + floor(SCALE (c + 1) / (N + V)). The chi-square
    contribution of source probability p against reference probability q is floor((p - q)^2 / q). Part ``pair`` sums
    the contributions over the vocabulary against each other source. Part ``term`` lists the ``top_terms`` terms most
    overrepresented relative to the language, with their contributions. Ranks start at 1 and follow descending value,
    with ties broken by item in ascending UTF-8 order.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and sources with no terms are still paired. Texts and
    terms are never truncated. Duplicate rows count as separate documents. Empty input returns no rows. Other columns
    are ignored regardless of name, and ``shard_rows`` never affects results.
    """
    with Scratch() as scratch:
        counts = scratch.store(
            count_terms_by_source(docs, find_frequent_terms(docs, min_documents))
        )
        terms = scratch.store(
            summarize(counts, ["lang", "term"], {"lang_uses": "sum(uses)"})
        )
        langs = scratch.store(
            summarize(
                terms,
                ["lang"],
                {"n_terms": "count(*)", "lang_total": "sum(lang_uses + 1)"},
            )
        )
        histogram = scratch.store(
            summarize(counts, ["lang", "source", "uses"], {"terms": "count(*)"})
        )
        sources = scratch.store(_sources(docs, histogram, langs))
        source_probs = counts.join(sources, ["lang", "source"]).selectExpr(
            "*", f"{_share('uses', 'total')} AS p"
        )

        n_shards = max(math.ceil(counts.count() / shard_rows), 1)
        pairs = _compute_pair_divergences(
            sources, histogram, _compute_shared_term_corrections(source_probs, n_shards)
        )
        rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
        ranked = pairs.selectExpr(
            "lang", "source", "'pair' AS part", "item", "value", rank_expr
        )
        return materialize(
            ranked.unionByName(
                _rank_overused_terms(source_probs, terms.join(langs, "lang"), top_terms)
            )
        )


def _share(count: str, total: str) -> str:
    return f"1 + ({SCALE} * cast({count} + 1 AS decimal(20, 0))) div {total}"


def _chi_square_term(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _sources(docs: DataFrame, histogram: DataFrame, langs: DataFrame) -> DataFrame:
    """Return each source with its language's ``n_terms``, its smoothed ``total`` and ``absent``-term probability."""
    source_totals = summarize(
        histogram, ["lang", "source"], {"all_uses": "sum(uses * terms)"}
    )
    return (
        docs.selectExpr("coalesce(lang, '') AS lang", "coalesce(source, '') AS source")
        .distinct()
        .join(source_totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0)
        .selectExpr(
            "lang", "source", "n_terms", "greatest(all_uses + n_terms, 1) AS total"
        )
        .selectExpr("*", f"{_share('0', 'total')} AS absent")
    )


def _rank_overused_terms(
    source_probs: DataFrame, terms: DataFrame, top_terms: int
) -> DataFrame:
    lang_probs = terms.selectExpr(
        "lang", "term", f"{_share('lang_uses', 'lang_total')} AS q"
    ).hint("merge")
    overused = source_probs.join(lang_probs, ["lang", "term"]).filter("p > q")
    scores = overused.selectExpr(
        "lang",
        "source",
        "'term' AS part",
        "string(term) AS item",
        f"{_chi_square_term('p', 'q')} AS value",
    )
    return top_n_per_group(
        scores, ["lang", "source"], ["value DESC", "item"], top_terms, "rank"
    )


def _compute_pair_divergences(
    sources: DataFrame, histogram: DataFrame, corrections: DataFrame
) -> DataFrame:
    other_sources = sources.selectExpr("lang", "source AS other", "absent AS q")
    baseline = sources.join(other_sources, "lang").selectExpr(
        "lang",
        "source",
        "other AS item",
        f"n_terms * {_chi_square_term('absent', 'q')} AS value",
    )
    forward_delta = (
        f"terms * ({_chi_square_term('p', 'q')} - {_chi_square_term('absent', 'q')})"
    )
    reverse_delta = (
        f"terms * ({_chi_square_term('q', 'p')} - {_chi_square_term('q', 'absent')})"
    )
    one_sided = (
        histogram.join(sources, ["lang", "source"])
        .selectExpr("*", f"{_share('uses', 'total')} AS p")
        .join(other_sources, "lang")
        .selectExpr(
            "lang",
            f"stack(2, source, other, {forward_delta}, other, source, {reverse_delta}) AS (source, item, value)",
        )
    )
    contributions = (
        baseline.unionByName(one_sided)
        .unionByName(corrections)
        .filter("source != item")
    )
    return summarize(contributions, ["lang", "source", "item"], {"value": "sum(value)"})


def _compute_shared_term_corrections(
    source_probs: DataFrame, n_shards: int
) -> DataFrame:
    """Compute each pair's correction for terms present in both sources, on top of the one-sided corrections."""

    def compute_corrections(key: tuple, shard: pa.Table) -> pa.Table:
        sources, terms = (
            shard[name].combine_chunks().dictionary_encode()
            for name in ("source", "term")
        )
        columns = sources.indices, terms.indices, shard["p"], shard["absent"]
        source, item, value = map(
            np.concatenate,
            zip(*_iter_source_corrections(*(column.to_numpy() for column in columns))),
        )
        pair_columns = {
            "source": sources.dictionary.take(source),
            "item": sources.dictionary.take(item),
        }
        return pa.table(
            {"lang": pa.repeat(key[0], len(value))} | pair_columns | {"value": value}
        )

    sharded = source_probs.selectExpr(
        "lang",
        "source",
        "term",
        "p",
        "absent",
        f"pmod(xxhash64(term), {n_shards}) AS shard",
    )
    grouped = sharded.repartition(
        get_parallelism(source_probs.sparkSession), "lang", "shard"
    ).groupBy("lang", "shard")
    return grouped.applyInArrow(
        compute_corrections, "lang string, source string, item string, value bigint"
    )


def _iter_source_corrections(
    source: np.ndarray, term: np.ndarray, p: np.ndarray, absent: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (source, other source, correction) arrays one source at a time, so memory is bounded by the shard size."""

    def chi_square(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.square(observed - expected) // expected

    order = np.argsort(term, kind="stable")
    source = source[order]
    term = term[order]
    p = p[order]
    absent = absent[order]
    term_starts = find_run_starts(term)
    sources_per_term = np.bincount(term)
    rows_by_source = np.split(
        np.argsort(source, kind="stable"), np.cumsum(np.bincount(source))[:-1]
    )
    for source_id, rows in enumerate(rows_by_source):
        row_idx, offsets = expand(sources_per_term[term[rows]])
        other_rows = term_starts[term[rows]][row_idx] + offsets
        p_source = p[rows][row_idx]
        p_absent = absent[rows[0]]
        q, q_absent = p[other_rows], absent[other_rows]
        delta = (
            chi_square(p_source, q)
            - chi_square(p_source, q_absent)
            - chi_square(p_absent, q)
            + chi_square(p_absent, q_absent)
        )
        totals = np.zeros(len(rows_by_source), np.int64)
        np.add.at(totals, source[other_rows], delta)
        other_ids = np.flatnonzero(totals)
        yield np.full(len(other_ids), source_id), other_ids, totals[other_ids]
