"""Detect personal data (PII) with weak supervision, using only built-in Spark functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on them.
Expectation-maximisation estimates each labeling function's accuracy from the votes, and the resulting labels train
the final classifier.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.llm.corpus import select_keyed_texts
from gridshare.llm.personal_data_rules import (
    KINDS,
    PROPOSERS,
    features,
    build_labeling_functions,
    passes_check,
)
from gridshare.llm.weak_labels import fit_weak_classifier
from gridshare.operators.groups import summarize
from gridshare.sources.tables import materialize

log = logging.getLogger(__name__)

# Characters of context on each side of a span that are available to the labeling functions.
CONTEXT_CHARS = 32

KIND_ORDER = f"array_position(array{KINDS!r}, kind)"


def detect_pii_spans(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return one row per PII span: ``doc_key``, ``kind``, ``start``, ``end``, ``probability`` and ``is_base``.

    Offsets are in code points, 0-based and end-exclusive. Base spans are the e-mail addresses, IP addresses, card
    numbers and international phone numbers that pass validation; they are always kept, even if they overlap.
    Other spans must reach ``min_probability`` and must not overlap a base span or an accepted span that starts earlier.
    Null and empty texts have no spans, and duplicate rows count once. Texts of any length are scanned in full, in
    linear time. Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    vote_cols = build_labeling_functions()
    feature_cols = features()
    checked = _find_candidate_spans(docs).withColumn("passes_check", passes_check())
    featurized = checked.withColumns(
        vote_cols | feature_cols | {"is_base": F.expr("is_base AND passes_check")}
    )
    candidates = materialize(
        featurized.select(
            "doc_key", "kind", "start", "end", "is_base", *vote_cols, *feature_cols
        )
    )
    classifier = fit_weak_classifier(candidates, list(vote_cols), list(feature_cols))
    log.info("Estimated accuracies: %s", classifier.accuracies)
    scored = candidates.withColumn("probability", classifier.probability())
    accepted = scored.filter(f"is_base OR probability >= {min_probability}")
    return _drop_overlapping_spans(accepted).select(
        "doc_key", "kind", "start", "end", "probability", "is_base"
    )


def collect_spans_by_doc(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each input row's ``doc_key`` and ``doc_id``, with a ``spans`` array sorted by start, then by kind."""
    sorted_spans_expr = f"sort_array(collect_list(struct(start, {KIND_ORDER} AS kind_order, end, kind, is_base)))"
    spans_by_doc = materialize(
        summarize(spans, ["doc_key"], {"spans": sorted_spans_expr})
    )
    joined = (
        select_keyed_texts(docs).select("doc_key").join(spans_by_doc, "doc_key", "left")
    )
    return joined.selectExpr(
        "doc_key", "doc_key.doc_id", "coalesce(spans, array()) AS spans"
    )


def _find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract the leftmost non-overlapping matches of each pattern, with their offsets and context.

    Each text is split on its matches. The gaps provide the context, and a running sum of gap and match lengths gives
    the offsets.
    """
    prefilter_cols = {
        rule.needles: f"has_needle{index}" for index, rule in enumerate(PROPOSERS)
    }
    texts = select_keyed_texts(docs).withColumns(
        {
            col_name: reduce(or_, map(F.col("text").contains, substrings))
            for substrings, col_name in prefilter_cols.items()
        }
    )
    match_exprs = (
        F.when(
            F.col(prefilter_cols[rule.needles]),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        )
        for rule in PROPOSERS
    )
    extracted = texts.select(
        "doc_key",
        "text",
        F.posexplode(F.array(*match_exprs)).alias("proposer", "spans"),
    )
    gap_exprs = (
        F.when(F.col("proposer") == index, F.split("text", rule.pattern))
        for index, rule in enumerate(PROPOSERS)
    )
    matched = extracted.filter("size(spans) > 0").select(
        "doc_key", "proposer", "spans", F.coalesce(*gap_exprs).alias("gaps")
    )
    exploded = matched.selectExpr(
        "doc_key", "proposer", "gaps", "posexplode(spans) AS (index, span)"
    ).selectExpr(
        "doc_key",
        "proposer",
        "index",
        "span",
        "length(gaps[index]) AS gap",
        f"right(gaps[index], {CONTEXT_CHARS}) AS before",
        f"left(gaps[index + 1], {CONTEXT_CHARS}) AS after",
    )
    with_offsets = exploded.distinct().selectExpr(
        "*",
        "sum(gap + length(span)) OVER (PARTITION BY doc_key, proposer ORDER BY index) AS end",
    )
    return with_offsets.withColumns(
        {
            "start": F.expr("end - length(span)"),
            "kind": F.lit([rule.kind for rule in PROPOSERS])[F.col("proposer")],
            "is_base": F.lit([rule.is_base for rule in PROPOSERS])[F.col("proposer")],
        }
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    preceding_window = f"ORDER BY start, is_base DESC, end DESC, {KIND_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_bounds = spans.selectExpr(
        "*",
        f"max(end) OVER (PARTITION BY doc_key {preceding_window}) AS taken_until",
        "min(if(is_base, start, NULL)) OVER (PARTITION BY doc_key ORDER BY start DESC) AS next_base",
    )
    return with_bounds.filter(
        "is_base OR (coalesce(taken_until, 0) <= start AND end <= coalesce(next_base, end))"
    )
