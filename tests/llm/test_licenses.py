import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridshare.llm.jobs import find_licenses
from gridshare.llm.license_rules import MAX_RULE_WORDS, default_rules, parse_rules
from gridshare.llm.licenses import BASE_PHRASES_SQL, WORD_PATTERN, scan_licenses
from tests.compare import assert_same_table, run_query
from tests.llm.corpora import EDGE_CASE_ROWS, documents, in_order, random_text

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by\n * the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "It is distributed under the GPL v3.": ["gpl-3"],
    "It is distributed under the GPL.": ["gpl"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "© 2020 Beispiel. Alle Rechte vorbehalten. TOUS DROITS RÉSERVÉS": [
        "all-rights-reserved"
    ],
    "This is not licensed under the GPLv3, but is GPL-compatible.": [],
    "This is not released under the MIT license.": ["mit"],
    "Er kam mit einer Lizenz, and an Apache helicopter from MIT.": [],
    "thunder the mit licenses; ÇC BY NC; apache license version 20": ["apache"],
}


def brute_force(text):
    """Match every rule at every word position, without keyword prefiltering or splitting the text into passages."""
    words = re.findall(
        WORD_PATTERN,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    normalized_text = f" {' '.join(words)} "
    rules = default_rules()
    matches = [
        (
            start := normalized_text.count(" ", 0, match.start()),
            start + match[1].count(" ") + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?=({rule.pattern}) )", normalized_text)
    ]
    outermost = [
        a
        for a in matches
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (b[:2] != a[:2] or b[2] < a[2])
            for b in matches
        )
    ]
    highest_priority = {
        a
        for a in outermost
        if not any(
            b[0] < a[1] and a[0] < b[1] and rules[b[2]].priority > rules[a[2]].priority
            for b in outermost
        )
    }
    detections = [
        a
        for a in matches
        if rules[a[2]].kind == "base" or (a in highest_priority and rules[a[2]].label)
    ]
    return len(words), sorted(detections)


def test_default_rules_have_over_250_patterns_without_duplicates():
    assert len({rule.pattern for rule in default_rules()}) == len(default_rules()) > 250


@settings(max_examples=1500)
@given(st.data())
def test_every_match_contains_a_keyword_and_fits_the_word_limit(data):
    rule = data.draw(st.sampled_from(default_rules()))
    words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
    assert (
        set(words) & set(rule.keywords) and len(words) <= MAX_RULE_WORDS and all(words)
    )


def test_assigns_expected_labels_to_notices(spark):
    result = scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    assert {list(NOTICES)[row.doc_id]: row.labels for row in result} == NOTICES
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in result)


@pytest.mark.parametrize("passage_words", [7, 1024])
def test_matches_brute_force_with_edge_cases(spark, passage_words):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *(random_text(rng, size) for size in (1, 3, 150)),
        "license",
        "under the",
        "version 2",
        " ",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for doc_id in range(25)
    ] + EDGE_CASE_ROWS
    result = scan_licenses(
        documents(spark, rows), passage_words=passage_words
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [tuple(detection[:3]) for detection in row.detections],
        )
        for row in result
    ]
    assert in_order(actual) == in_order(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    rows = [
        (code, chr(code).join(["", "CC", "BY", "", "NC", ""]))
        for code in (*range(256), 0x2028, 0x212A, 0x1F600)
    ]
    result = scan_licenses(documents(spark, rows)).collect()
    delimiters = {code for code in range(128) if not chr(code).isalnum()}
    assert {row.doc_id: (row.n_words, row.labels) for row in result} == {
        code: (3, ["cc-by-nc"]) if code in delimiters else (1, []) for code, _ in rows
    }


def test_scans_long_text_without_truncation(spark):
    text = (
        ("word " * 997 + "CC BY-NC ") * 500 + "x" * 1_000_000 + " under the MIT license"
    )
    row = scan_licenses(documents(spark, [(1, text)])).first()
    assert [detection.start for detection in row.detections] == [
        *range(997, 500_000, 1000),
        500_001,
    ]


def test_custom_rules_and_empty_input(spark):
    rules = parse_rules(
        "[name]\nhouse  HOUSE <license> <v>2\n[hint]\nvague  HOUSE <license>"
    )
    rows = [
        (1, "the House Licence v2"),
        (2, "a house license"),
        (3, "under the MIT license"),
    ]
    labels = dict(
        scan_licenses(documents(spark, rows), rules)
        .select("doc_id", "labels")
        .collect()
    )
    assert labels == {1: ["house"], 2: ["vague"], 3: []}
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="keyword"):
        parse_rules("[name]\nhouse  house license")


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, medium_region):
    result = find_licenses(spark, medium_region)
    assert_same_table(
        result.drop("labels", "score").toArrow(),
        run_query(BASE_PHRASES_SQL, medium_region),
    )
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
