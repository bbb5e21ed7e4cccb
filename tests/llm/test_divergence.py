import random
import re
from collections import Counter

import pytest

from gridshare.llm.divergence import SOURCE_DIVERGENCE_SQL, compute_source_divergence
from gridshare.llm.jobs import audit_sources
from gridshare.llm.terms import (
    FIRST_PREFIX_BYTES,
    find_frequent_terms,
    count_documents_by_prefix,
    compute_partial_prefix_counts,
)
from tests.compare import assert_same_table, run_query
from tests.llm.corpora import EDGE_CASE_ROWS, in_order, random_text


def corpus(spark, rows):
    docs = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).repartition(3)
    return docs.selectExpr(
        "*",
        *(
            f"0 AS {name}"
            for name in ("term", "uses", "prefix", "item", "value", "rank", "p")
        ),
    )


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_synthetic_rows():
    rng = random.Random(0)
    langs = ["en", "de", None, ""]
    sources = ["hot"] * 3 + ["b", "é", "z", None]
    texts = [random_text(rng, rng.randint(1, 60)).title() for _ in range(150)] + [
        text for _, text in EDGE_CASE_ROWS
    ] * 3
    texts += [
        "abcd abcde abcdefgh abcdefghi ÄB äb a1b " + "y" * 100 + suffix
        for suffix in ("", "", "", "a", "b")
    ] * 3
    rows = [(rng.choice(langs), rng.choice(sources), text) for text in texts]
    return rows + [
        ("en", "silent", "1 2 3"),
        ("en", "b", "ba de " * 300_000),
        ("xx", "a", "one"),
        ("xx", "b", None),
    ]


def brute_force(rows, min_documents, top_terms):
    rows = [
        (lang or "", source or "", extract_terms(text)) for lang, source, text in rows
    ]
    for lang in {row[0] for row in rows}:
        lang_rows = [row[1:] for row in rows if row[0] == lang]
        doc_freqs = Counter(term for _, terms in lang_rows for term in set(terms))
        vocabulary = [
            term for term, count in doc_freqs.items() if count >= min_documents
        ]
        term_counts = {
            name: Counter(
                t
                for source, terms in lang_rows
                if name in (source, None)
                for t in terms
            )
            for name, _ in lang_rows
        }
        term_counts[None] = sum(term_counts.values(), Counter())
        totals = {
            name: sum(counts[term] + 1 for term in vocabulary)
            for name, counts in term_counts.items()
        }
        p = {
            name: {
                term: 1 + 10**9 * (term_counts[name][term] + 1) // totals[name]
                for term in vocabulary
            }
            for name in term_counts
        }
        sources = term_counts.keys() - {None}
        for source in sources:
            chi_square = {
                name: {
                    term: (p[source][term] - q[term]) ** 2 // q[term]
                    for term in vocabulary
                }
                for name, q in p.items()
            }
            pairs = [
                (-sum(chi_square[other].values()), other.encode())
                for other in sources - {source}
            ]
            overrepresented = [
                (-chi_square[None][term], term)
                for term in vocabulary
                if term_counts[source][term] and p[source][term] > p[None][term]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(overrepresented)[:top_terms]),
            ):
                for rank, (value, item) in enumerate(items, 1):
                    yield lang, source, part, item.decode(), -value, rank


def test_distinct_document_counts_are_exact_at_every_prefix_level(spark):
    rows = make_synthetic_rows()
    partial_counts = compute_partial_prefix_counts(corpus(spark, rows))
    for level in range(3):
        width = FIRST_PREFIX_BYTES << level
        expected = Counter(
            (lang or "", prefix)
            for lang, _, text in rows
            for prefix in {t[:width] for t in extract_terms(text)}
        )
        assert {
            (lang, bytes(prefix)): n
            for lang, prefix, n in count_documents_by_prefix(
                partial_counts, level
            ).collect()
        } == expected


def test_rare_terms_sharing_a_prefix_in_one_document_are_pruned(spark):
    rows = [
        ("en", "a", "rareA rareB rareC rareD common"),
        ("en", "a", "Common commonplace"),
        ("de", "a", "common"),
    ]
    assert find_frequent_terms(corpus(spark, rows), 2).collect() == [
        ("en", b"common", 2)
    ]


@pytest.mark.parametrize(
    ("min_documents", "top_terms", "shard_rows"), [(3, 200, 250_000), (1, 4, 100)]
)
def test_matches_brute_force_with_edge_cases(
    spark, min_documents, top_terms, shard_rows
):
    rows = make_synthetic_rows()
    result = compute_source_divergence(
        corpus(spark, rows), min_documents, top_terms, shard_rows
    )
    assert in_order(result.collect()) == in_order(
        brute_force(rows, min_documents, top_terms)
    )


def test_empty_input(spark):
    result = compute_source_divergence(corpus(spark, []))
    assert result.collect() == [] and result.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_job_matches_reference_sql(spark, medium_region):
    assert_same_table(
        audit_sources(spark, medium_region).toArrow(),
        run_query(SOURCE_DIVERGENCE_SQL, medium_region),
    )
