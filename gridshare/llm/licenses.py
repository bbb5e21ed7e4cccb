"""License detection with ordered signature rules, using only Spark SQL expressions and no shuffle.

Each text is split into overlapping passages of words. A keyword prefilter selects the rules to evaluate on each
passage. Overlapping detections are then resolved within the passage, whose margins are wide enough to include every
match that could affect the result. Runtime is therefore linear in text length.
"""

import json
import string
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.llm.license_rules import CONFIDENCE, MAX_RULE_WORDS, Rule, default_rules

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE_WORDS = 1024

# Allow for a chain of three matches: a detection can be suppressed by an overlapping one that is nested in a third.
_PASSAGE_MARGIN_WORDS = 3 * MAX_RULE_WORDS

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_RULE_TYPE = "struct<rule: int, label: string, kind: string, priority: int, confidence: double, regex: string>"

# DuckDB query for each document's word count and base phrase offsets.
BASE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM placed
), phrases(phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
), found AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ordered ``detections``, sorted distinct ``labels`` and a ``score`` for each row.

    A detection has zero-based word offsets ``start`` and ``end`` (exclusive), a ``rule`` index, ``label``, ``kind``,
    ``priority`` and ``confidence``. Nested detections are dropped first; for identical spans, the earlier rule is kept.
    Remaining detections that overlap one of higher priority are then dropped. Base phrases are always kept. The score
    is the maximum confidence, or 0 if there are no detections.

    Null or empty texts have no words. Long texts are scanned in full, and ``passage_words`` never affects the results.
    Rows are processed independently, so null IDs and duplicate rows are preserved, and empty input yields no rows.
    Other columns are ignored, regardless of their names.
    """
    tokenized = docs.select(
        "doc_id", _split_words(F.coalesce("text", F.lit(""))).alias("words")
    )
    rules_by_keyword = _build_keyword_map(default_rules() if rules is None else rules)
    passage_starts = F.sequence(F.lit(0), F.size("words"), F.lit(passage_words))
    detections = F.transform(
        passage_starts,
        lambda start: _scan_passage(
            F.col("words"), start, passage_words, rules_by_keyword
        ),
    )
    scanned = tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.flatten(detections).alias("detections"),
    )
    return scanned.selectExpr(
        "*",
        "array_sort(array_distinct(detections.label)) AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def _split_words(text: Column) -> Column:
    """Lowercase A-Z and tokenize into ``WORD_PATTERN`` matches. Splitting is much cheaper than regex extraction."""
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _build_keyword_map(rules: Sequence[Rule]) -> Column:
    """Build a constant map from each keyword to its rules.

    In each rule's regex, group 1 runs from the start of the match to the end of the text, and group 2 is the match.
    """
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        fields = {
            "rule": index,
            "label": rule.label,
            "kind": rule.kind,
            "priority": rule.priority,
            "confidence": CONFIDENCE[rule.kind],
            "regex": f"(?s) (?=(({rule.pattern}) .*))",
        }
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(fields)
    return F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )


def _scan_passage(
    words: Column, start: Column, size: int, rules_by_keyword: Column
) -> Column:
    """Return the resolved detections that begin in the word range ``[start, start + size)``."""
    margin_start = F.greatest(start - _PASSAGE_MARGIN_WORDS, F.lit(0))

    def detect(passage: Column) -> Column:
        keywords = F.array_intersect(passage, F.map_keys(rules_by_keyword))
        candidate_rules = F.array_distinct(
            F.flatten(F.transform(keywords, lambda keyword: rules_by_keyword[keyword]))
        )
        return _evaluate_once(
            candidate_rules,
            lambda rules: F.when(
                F.size(rules) > 0, _match_rules(passage, margin_start, rules)
            ).otherwise(F.array()),
        )

    detections = _evaluate_once(
        F.slice(
            words, margin_start + 1, start - margin_start + size + _PASSAGE_MARGIN_WORDS
        ),
        detect,
    )
    return F.sort_array(
        F.filter(
            _evaluate_once(detections, _resolve_detections),
            lambda detection: detection.start.between(start, start + size - 1),
        )
    )


def _match_rules(passage: Column, offset: Column, rules: Column) -> Column:
    """Return one detection for each rule and each word offset at which it matches the passage."""

    def match_rule(text: Column, rule: Column) -> Column:
        def build_detection(suffix: Column, match: Column) -> Column:
            start = offset + F.size(passage) - _count_spaces(suffix)
            fields = (
                rule[name].alias(name)
                for name in ("rule", "label", "kind", "priority", "confidence")
            )
            return F.struct(
                start.alias("start"),
                (start + _count_spaces(match) + 1).alias("end"),
                *fields,
            )

        detections = F.zip_with(
            *(F.regexp_extract_all(text, rule.regex, group) for group in (1, 2)),
            build_detection,
        )
        return F.when(F.regexp_like(text, rule.regex), detections).otherwise(F.array())

    padded_text = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
    return _evaluate_once(
        padded_text,
        lambda text: F.flatten(F.transform(rules, lambda rule: match_rule(text, rule))),
    )


def _resolve_detections(found: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        takes_precedence = (outer.end - outer.start > inner.end - inner.start) | (
            outer.rule < inner.rule
        )
        return (
            (outer.start <= inner.start) & (inner.end <= outer.end) & takes_precedence
        )

    def outranks(detection: Column, other: Column) -> Column:
        return (
            (detection.priority > other.priority)
            & (detection.start < other.end)
            & (other.start < detection.end)
        )

    def drop_suppressed(
        candidates: Column, suppresses: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            candidates,
            lambda detection: ~F.exists(
                candidates, lambda other: suppresses(other, detection)
            ),
        )

    resolved = _evaluate_once(
        drop_suppressed(found, contains),
        lambda outermost: drop_suppressed(outermost, outranks),
    )
    non_base = F.filter(
        resolved,
        lambda detection: detection.label.isNotNull() & (detection.kind != "base"),
    )
    return F.concat(
        F.filter(found, lambda detection: detection.kind == "base"), non_base
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]
