"""Find the minimum-cost edits that make roles match ``(s?(ua)+)?``, using min-plus algebra over a grammar.

Each row is encoded as one symbol for its role and fault. For every pair of role automaton states before and after a
symbol sequence, a *transfer matrix* holds the minimum cost and its audit: an edit script of D (delete), I (insert),
K (keep) and R (rerole). Re-Pair compresses the sequences of many conversations into one grammar. Each rule's matrix is
the product of the matrices of its two symbols, so a repeated substring is solved only once. Audits are stored as
ropes, which a product concatenates without copying.

Audits for the same start state and sequence are never prefixes of each other. A matrix row can therefore keep its
entries sorted by audit, and ties are broken by that order without ever traversing a rope.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from gridshare.functions.arrays import find_run_starts

ROLES = "suao"
FAULTS = ("sound", "truncated", "blank", "duplicate")

# Symbols are ordered by fault, then by role: system, user, assistant, other.
SYMBOLS = "0123456789abcdef"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

type Rope = str | tuple[Rope, Rope]


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated row. The keep edit itself is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class TransferEntry(NamedTuple):
    """The minimum-cost path through a symbol sequence that ends in state ``after``."""

    after: int
    cost: int
    audit: Rope


# One row per start state, with its entries sorted by audit.
type Transfer = Sequence[Sequence[TransferEntry]]


def compute_transfer_matrices(
    sequences: Sequence[str], costs: EditCosts
) -> list[Transfer]:
    """Compute the transfer matrix of each non-empty symbol sequence, using one shared grammar."""
    rules, compressed = re_pair_compress(sequences)
    matrices = [_row_transfer(role, fault, costs) for fault in FAULTS for role in ROLES]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    return [
        reduce(product, (matrices[symbol] for symbol in symbols))
        for symbols in compressed
    ]


def re_pair_compress(
    sequences: Sequence[str],
) -> tuple[list[list[int]], list[list[int]]]:
    """Compress the sequences with Re-Pair, returning the rules and the rewritten sequences.

    Each rule is a pair of earlier symbols, and rule ids start at ``len(SYMBOLS)``. Each pass replaces the repeated
    pairs that are more frequent than the two pairs they overlap.
    """
    if not sequences:
        return [], []
    sequence_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    symbols = np.searchsorted(
        list(SYMBOLS.encode()), np.frombuffer("".join(sequences).encode(), np.uint8)
    )
    rules = []
    while True:
        pairs = np.where(
            sequence_ids[:-1] == sequence_ids[1:], symbols[:-1] << 32 | symbols[1:], -1
        )
        distinct, pair_ids, counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        rank = np.where(
            (counts > 1) & (distinct >= 0),
            counts * len(distinct) + np.arange(len(distinct)),
            0,
        )[pair_ids]
        # Pairs overlap in a run of one symbol, so only every other pair may be replaced.
        starts = find_run_starts(pair_ids)
        rank[
            (
                np.arange(len(pair_ids))
                - np.repeat(starts, np.diff(starts, append=len(pair_ids)))
            )
            % 2
            == 1
        ] = 0
        padded = np.pad(rank, 1)
        positions = np.flatnonzero((rank > padded[:-2]) & (rank > padded[2:]))
        if not len(positions):
            return rules, [
                compressed.tolist()
                for compressed in np.split(symbols, find_run_starts(sequence_ids)[1:])
            ]
        selected_pairs, rule_indices = np.unique(pairs[positions], return_inverse=True)
        symbols[positions] = len(SYMBOLS) + len(rules) + rule_indices
        rules += np.column_stack(np.divmod(selected_pairs, 1 << 32)).tolist()
        symbols, sequence_ids = np.delete(symbols, positions + 1), np.delete(
            sequence_ids, positions + 1
        )


def product(first: Transfer, second: Transfer) -> Transfer:
    """Return the min-plus product: the transfer matrix of one sequence followed by another."""
    return [
        _min_cost_per_state(
            TransferEntry(b.after, a.cost + b.cost, (a.audit, b.audit))
            for a in row
            for b in second[a.after]
        )
        for row in first
    ]


def find_min_cost_audits(
    transfers: Iterable[Transfer], costs: EditCosts
) -> tuple[int, list[str]]:
    """Return a conversation's minimum cost and each segment's audit. The last audit includes any trailing inserts."""
    (paths,) = reduce(product, transfers, [[TransferEntry(START, 0, "")]])
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    end_state, cost, rope = min(
        paths, key=lambda path: path.cost + costs.insert * missing_turns[path.after]
    )
    audits = []
    while rope:
        rope, segment_audit = rope
        audits.append(flatten(segment_audit))
    audits[0] += "I" * missing_turns[end_state]
    return cost + costs.insert * missing_turns[end_state], audits[::-1]


def flatten(rope: Rope) -> str:
    """Flatten a rope into a string."""
    leaves, stack = [], [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            leaves.append(node)
        else:
            stack += reversed(node)
    return "".join(leaves)


def _min_cost_per_state(paths: Iterable[TransferEntry]) -> list[TransferEntry]:
    """Given paths sorted by audit, return the first minimum-cost path to each state, preserving that order."""
    best = {}
    for path in paths:
        if path.after not in best or path.cost < best[path.after].cost:
            best.pop(path.after, None)
            best[path.after] = path
    return list(best.values())


def _row_transfer(role: str, fault: str, costs: EditCosts) -> Transfer:
    """Build the transfer matrix of a single row: an optional insert, followed by an edit of the row.

    At most one turn is inserted, since inserting two leads back to the same choices.
    """
    penalty = costs.truncated if fault == "truncated" else 0

    def iter_paths(state: int) -> Iterator[TransferEntry]:
        for inserted in ("", "I"):
            cost = costs.insert * len(inserted)
            expected_role, next_state = (
                ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)
            )
            yield TransferEntry(state, cost + costs.delete, inserted + "D")
            if fault in ("sound", "truncated"):
                yield TransferEntry(
                    next_state, cost + penalty + costs.rerole, inserted + "R"
                )
                if role == expected_role or (role, state) == ("s", START):
                    yield TransferEntry(
                        next_state if role == expected_role else AFTER_SYSTEM,
                        cost + penalty,
                        inserted + "K",
                    )
            state = next_state

    return [
        _min_cost_per_state(sorted(iter_paths(state), key=lambda path: path.audit))
        for state in STATES
    ]
