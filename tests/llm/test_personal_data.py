"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from gridshare.llm import personal_data
from gridshare.llm.corpus import select_keyed_texts
from gridshare.llm.jobs import find_personal_data
from gridshare.llm.personal_data import detect_pii_spans, collect_spans_by_doc
from gridshare.llm.personal_data_rules import GIVEN_NAMES
from gridshare.llm.weak_labels import estimate_accuracies, fit_weak_classifier
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    random_text,
    read_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    passes_luhn = (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and passes_luhn,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    valid_spans = (
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    )
    return sorted(valid_spans, key=lambda span: span[1])


def detect_spans(spark, rows):
    docs = documents(spark, rows)
    texts = dict(select_keyed_texts(docs).collect())
    return [
        (texts[row.doc_key], row.spans)
        for row in collect_spans_by_doc(docs, detect_pii_spans(docs)).collect()
    ]


def test_substring_prefilter_keeps_obfuscated_emails(spark, monkeypatch):
    def bracket_variants(*spellings):
        return [
            f"{left}{word}{right}"
            for word in spellings
            for left, right in ("[]", "()", "{}")
        ]

    # Build every obfuscated variant of one synthetic email address.
    at_variants = [
        "@",
        " @ ",
        " at ",
        " AT ",
        *bracket_variants("at", "At", "aT", "AT"),
    ]
    dot_variants = [".", " dot ", " DOT ", *bracket_variants("dot", "Dot", "DOT")]
    rows = list(
        enumerate(
            f"mail: jane{at}example{dot}com"
            for at in at_variants
            for dot in dot_variants
        )
    )
    prefiltered = detect_spans(spark, rows)
    monkeypatch.setattr(
        personal_data,
        "PROPOSERS",
        [proposer._replace(needles=("",)) for proposer in personal_data.PROPOSERS],
    )
    assert in_order(prefiltered) == in_order(detect_spans(spark, rows))
    assert all(
        [(span.start, span.end) for span in spans] == [(6, len(text))]
        for text, spans in prefiltered
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"@@...+-_ ()é😀\n", "a", "b.c", "1", "25", "0255", "256", "1.2.3.4"]
    fragments += ["4111111111111111", "4242 4242", "+49"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(1500)]
    rows += [
        (-1, "a@b.c_d@e.f"),
        (-2, "+378282246310005@10.0.0.1"),
        (-2, "+378282246310005@10.0.0.1"),
        *EDGE_CASE_ROWS,
    ]
    results = detect_spans(spark, rows)
    assert len(results) == len(rows)
    for text, spans in results:
        assert [
            (span.kind, span.start, span.end) for span in spans if span.is_base
        ] == reference_spans(text)
        for added_span in (span for span in spans if not span.is_base):
            assert (
                sum(
                    span.start < added_span.end and added_span.start < span.end
                    for span in spans
                )
                == 1
            )


def test_long_runs_avoid_quadratic_time_and_stack_overflow(spark):
    repeat_units = [
        "a",
        "1",
        "1 ",
        "1.",
        "a.",
        "a-",
        "+1",
        "a dot ",
        "Anna ",
        "a:",
        "a@",
    ]
    text = (
        "\n".join(unit * 30_000 for unit in repeat_units)
        + " x@"
        + "b." * 30_000
        + "org"
    )
    [(_, spans)] = detect_spans(spark, [(1, text)])
    assert (spans[-1].kind, spans[-1].end - spans[-1].start, spans[-1].end) == (
        "email",
        60_005,
        len(text),
    )


def test_classifier_detects_pii_missed_by_regexes_without_false_positives(spark):
    annotated_texts = [
        "Please call <phone|(415) 555-0132> after six.",
        "Write to <email|jo.bloggs [at] example [dot] org> today.",
        "Dear <name|Maria Lindqvist>, thank you.",
        "It was signed by <name|Dr. Okonkwo> herself.",
        "They live at <address|221 Elm Tree Street> now.",
        "SSN: <id|123-45-6789>",
        "Credit card: <card|4111 1111 1111 1112>",
        "The client <ip|2001:db8::8a2e:370:7334> logged in.",
        'api_key = "<secret|sk-madeUp0123456789abcdefgh>"',
        "Order number 415-555-0132 has shipped.",
        "Serial 9000 1234 5678 9013 weighs 120 555 1234 kg.",
        "We met at 12:30:45 in the year 1999.",
        "See commit 0123456789abcdef0123456789abcdef01234567 for that.",
        "Fill in 000-000-0000 if unknown.",
        random_text(random.Random(0), 500).title(),
    ]
    expected = {
        re.sub(r"<\w+\|(.*?)>", r"\1", text): re.findall(r"<(\w+)\|(.*?)>", text)
        for text in annotated_texts
    }
    results = detect_spans(spark, list(enumerate(expected)))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in results
    } == expected


def test_detects_unlisted_person_names_and_ignores_place_names(spark):
    rng = random.Random(0)
    given_names = (
        "Priya Wei Amara Oluwaseun Ingrid Tariq Yuki Siobhan Dmitri Émile".split()
    )
    surnames = [
        "Raman",
        "Zhang",
        "Okafor",
        "O'Leary",
        "McAllister",
        "van Dijk",
        "Haddad-Reyes",
        "K. Tanaka",
        "Nowak",
    ]
    places = [
        "George Washington Bridge",
        "Victoria Station",
        "Martin Luther Church",
        "Buenos Aires",
        "Golden Gate",
    ]
    person_templates = [
        "Dear {}, welcome.",
        "My name is {}.",
        "Yesterday {} said no.",
        "It was signed by {} today.",
    ]
    person_templates += [
        "Our patient {} was born in May.",
        "Best regards,\n{}",
        "{}, aged 41, agreed.",
        "We all like {}.",
    ]
    place_templates = [
        "They crossed the {} at noon.",
        "{} is busy.",
        "A friend lives near {} now.",
        "We all like {}.",
    ]
    examples = [
        (
            rng.choice(person_templates),
            f"{rng.choice(given_names)} {rng.choice(surnames)}",
        )
        for _ in range(300)
    ]
    examples += [
        (rng.choice(place_templates).format(rng.choice(places)), None)
        for _ in range(300)
    ]
    texts = [
        f"{i}: {template.format(name)}" for i, (template, name) in enumerate(examples)
    ]
    expected = {(text, name) for text, (_, name) in zip(texts, examples) if name}
    results = detect_spans(spark, list(enumerate(texts)))
    detected = {
        (text, text[span.start : span.end]) for text, spans in results for span in spans
    }
    assert not set(given_names) & set(GIVEN_NAMES)
    assert len(detected & expected) >= 0.95 * len(detected) and len(
        detected & expected
    ) >= 0.85 * len(expected)


def test_estimates_labeling_function_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.93, 0.85, 0.62, 0.6, 0.58])
    labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    assert estimate_accuracies(votes, np.ones(20_000), 0.3) == pytest.approx(
        accuracies, abs=0.02
    )

    vote_cols = list("abcde")
    votes_df = spark.createDataFrame(
        np.column_stack([votes, labels]).tolist(), [*vote_cols, "truth"]
    )
    predictions = votes_df.select(
        fit_weak_classifier(votes_df, vote_cols, []).probability() > 0.5, "truth"
    ).collect()
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (labels > 0))
    assert (
        np.mean([predicted == (label > 0) for predicted, label in predictions])
        > majority_vote_accuracy + 0.03
    )


def test_empty_corpus_returns_no_spans(spark):
    assert detect_spans(spark, []) == []


def test_sample_corpus_matches_reference(spark, medium_region):
    expected = []
    texts = dict(read_rows(medium_region, "documents", "doc_id", "text"))
    for doc_id, text in texts.items():
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized.count, PATTERNS),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    rows = find_personal_data(spark, medium_region).collect()
    assert in_order(row[:-1] for row in rows) == in_order(expected)
    assert all(re.search("[0-9]", texts[row.doc_id]) for row in rows if row.spans)
