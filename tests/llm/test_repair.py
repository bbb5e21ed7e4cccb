"""All chat turns in these tests are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshare.llm.repair import repair_conversations, compute_transcript_digests
from gridshare.llm.repair_plans import (
    FAULTS,
    ROLES,
    SYMBOLS,
    EditCosts,
    find_min_cost_audits,
    re_pair_compress,
    compute_transfer_matrices,
)
from tests.llm.corpora import in_order

ROLE_NAMES = {"u": "user", "a": "assistant"}


def row_edits(role_initial, fault):
    """Return (audit code, cost, resulting role initial) for each edit allowed on a row."""
    truncation_cost = 5 * (fault == "truncated")
    retaining_edits = [
        ("K", truncation_cost, role_initial),
        ("R", 1 + truncation_cost, "u"),
        ("R", 1 + truncation_cost, "a"),
    ]
    return [("D", 2, "")] + retaining_edits * (fault in ("sound", "truncated"))


INSERTS = [
    ("I" * len(roles), 5 * len(roles), roles) for roles in ("", "u", "a", "ua", "au")
]


def edit_choices(rows):
    return [
        INSERTS,
        *(choices for row in rows for choices in (row_edits(*row), INSERTS)),
    ]


def brute_force_repair(rows):
    """Return the minimum (cost, audit) over all valid edit sequences for (role initial, fault) rows."""
    candidates = (tuple(zip(*edits)) for edits in product(*edit_choices(rows)))
    is_valid_order = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(audit))
        for audit, costs, roles in candidates
        if is_valid_order("".join(roles))
    )


def dynamic_programming_repair(rows):
    """Return the minimum (cost, audit, role initials), working backwards and keeping the best plan per leading role."""
    plans = [(0, "", "")]
    for choices in reversed(edit_choices(rows)):
        candidates = [
            (edit_cost + cost, edit + audit, edit_roles + roles)
            for edit, edit_cost, edit_roles in choices
            for cost, audit, roles in plans
        ]
        valid_plans = [
            plan for plan in candidates if re.fullmatch("s(ua)+|a?(ua)*", plan[2])
        ]
        plans = list(
            {plan[2][:1]: plan for plan in sorted(valid_plans, reverse=True)}.values()
        )
    return min(plan for plan in plans if not plan[2].startswith("a"))


def reference_repair(rows):
    """Return the report and repaired (role, text, edit) rows for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages, faults = [row[2:] for row in rows], []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:i],
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), "sound")
        )
    initials = [role[:1] or "?" for role, _ in messages]
    turns = {turn for has_turn, turn, *_ in rows if has_turn}
    cost, audit, roles = dynamic_programming_repair(list(zip(initials, faults)))
    message_iter, repaired = iter(messages), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            repaired.append(
                (role if edit == "K" else ROLE_NAMES[roles[len(repaired)]], text, edit)
            )
    missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    return (
        missing_turns,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
    ), repaired


def conversations(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns_df.selectExpr(
        "*",
        *(
            f"0 AS {name}"
            for name in ("content", "fault", "place", "copies", "edit", "audit")
        ),
    )


def decode_symbols(symbols):
    return [
        (ROLES[SYMBOLS.index(symbol) % 4], FAULTS[SYMBOLS.index(symbol) // 4])
        for symbol in symbols
    ]


@given(st.text(SYMBOLS, min_size=1, max_size=2))
def test_dynamic_programming_matches_brute_force(symbols):
    assert dynamic_programming_repair(decode_symbols(symbols))[
        :2
    ] == brute_force_repair(decode_symbols(symbols))


@given(
    st.lists(
        st.text(SYMBOLS[:9], min_size=1, max_size=12)
        | st.sampled_from(["12" * 9, "1" * 9]),
        min_size=1,
    )
)
def test_transfer_matrices_yield_min_cost_audit(segments):
    cost, audits = find_min_cost_audits(
        compute_transfer_matrices(segments, EditCosts()), EditCosts()
    )
    assert (cost, "".join(audits)) == dynamic_programming_repair(
        decode_symbols("".join(segments))
    )[:2]
    assert [len(audit.replace("I", "")) for audit in audits] == list(map(len, segments))


def test_re_pair_shares_rules_and_compresses_long_conversations():
    sequences = ["0" + "12" * 1024, "12" * 512, "7"]
    rules, compressed = re_pair_compress(sequences)
    expansions = list(SYMBOLS)
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        "".join(expansions[symbol] for symbol in symbols) for symbols in compressed
    ] == sequences
    assert len(rules) + sum(map(len, compressed)) < 20 and set(compressed[0]) & set(
        compressed[1]
    )


@pytest.mark.parametrize("segment_rows", [3, 4096])
def test_repair_matches_reference_on_edge_cases(spark, many_partitions, segment_rows):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = ["Hi.", "Why? \n", "cut off", "", " \t\v", None, "né 😀!", "Hi. "]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 3]),
            rng.choice(roles),
            rng.choice([*texts, *[f"No {turn}."] * 9]),
        )
        for conv_id, num_turns in [
            (None, 5),
            (99, 400),
            *((i, i % 9 + 1) for i in range(40)),
        ]
        for turn in range(num_turns)
    ]
    rows += rows[::7] + [
        (100, 0, "user", "long " * 400_000),
        (100, 5, "assistant", "Yes." + " " * 2_000_000),
    ]
    expected = {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in {r[0] for r in rows}
    }

    result = repair_conversations(conversations(spark, rows), segment_rows=segment_rows)
    assert in_order(result.report.collect()) == in_order(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    expected_turns = [
        (conv_id, turn, *row)
        for conv_id, (_, repaired) in expected.items()
        for turn, row in enumerate(repaired)
    ]
    assert in_order(result.turns.collect()) == in_order(expected_turns)


def test_known_example_with_default_and_custom_costs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Anyone?"),
    ]
    default_result = repair_conversations(conversations(spark, rows))
    assert default_result.report.collect() == [(1, 2, 0, 0, 0, 1, 1, "KKR")]
    transcript = b"system:Be brief.\nuser:Hello?\nassistant:Anyone?"
    assert compute_transcript_digests(default_result.turns).collect() == [
        (1, hashlib.sha256(transcript).hexdigest())
    ]
    custom_costs = EditCosts(rerole=9, delete=9, insert=1)
    assert find_min_cost_audits(
        compute_transfer_matrices(["011"], custom_costs), custom_costs
    ) == (2, ["KKIKI"])


def test_empty_input_produces_empty_output(spark):
    result = repair_conversations(conversations(spark, []))
    assert (
        result.report.collect()
        == compute_transcript_digests(result.turns).collect()
        == []
    )
