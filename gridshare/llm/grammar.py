"""Re-Pair compression of a token ID sequence into a grammar that supports random-access range decoding."""

from dataclasses import dataclass

import numpy as np

# A rule takes the space of four symbols, so a pair must occur at least five times to save space.
MIN_PAIR_COUNT = 5

# Compression stops once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.01

_SLOT_BITS = 19
_MAX_UINT16_SYMBOLS = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols. The lowest symbols map to the token IDs in ``terminals``. The rest are
    nonterminals, each with a pair of earlier symbols in ``rules`` and an expanded token count in ``lengths``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Iteratively replace frequent pairs with new symbols until the gain falls below ``MIN_GAIN``.

        More than 65,536 symbols require 32-bit storage, so the grammar at that limit is returned if it is smaller.
        """
        is_present = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
        rules, lengths, uint16_snapshots = (
            [np.empty((0, 2), np.uint32)],
            np.ones(len(terminals), np.uint32),
            [],
        )

        def snapshot_grammar() -> Grammar:
            return cls(
                terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
            )

        while len(sequence) > MIN_PAIR_COUNT:
            prev_length = len(sequence)
            free_symbols = _MAX_UINT16_SYMBOLS - len(lengths)
            sequence, pairs = _replace_pairs(
                sequence,
                len(lengths),
                free_symbols if free_symbols > 0 else prev_length,
            )
            rules.append(pairs)
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
            if len(pairs) == free_symbols > 0:
                uint16_snapshots.append(snapshot_grammar())
            elif len(sequence) > (1 - MIN_GAIN) * prev_length:
                break
        return min(
            [*uint16_snapshots, snapshot_grammar()],
            key=lambda grammar: sum(map(len, grammar.to_bytes().values())),
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token IDs in ``[start, stop)``, using the stored lengths to skip symbols outside the range."""
        lengths = np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])
        left, right = np.concatenate(
            [np.zeros((len(self.terminals), 2), np.int64), self.rules]
        ).T.copy()
        ends = np.cumsum(lengths.take(self.sequence))
        overlapping = slice(
            np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        )
        symbols = self.sequence[overlapping].astype(np.int64)
        offsets = ends[overlapping] - lengths[symbols] - start
        # Each symbol is written at its start offset, then overwritten by its left child until a terminal remains.
        # The two padding slots absorb out-of-range writes.
        decoded = np.zeros(stop - start + 2, np.int64)
        while len(symbols):
            decoded.put(offsets + 1, symbols, mode="clip")
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            symbols = symbols[nonterminal_indices]
            offsets = offsets[nonterminal_indices]
            in_range = (offsets < stop - start) & (offsets + lengths[symbols] > 0)
            symbols = symbols[in_range]
            offsets = offsets[in_range]
            left_children = left[symbols]
            symbols = np.concatenate([left_children, right[symbols]])
            offsets = np.concatenate([offsets, offsets + lengths[left_children]])
        return self.terminals.astype("<u4").take(decoded[1:-1])

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian integers: uint16 for symbols if they fit, otherwise uint32."""
        symbol_dtype = _symbol_dtype(len(self.terminals) + len(self.lengths))
        dtypes = {
            "terminals": "<u4",
            "rules": symbol_dtype,
            "lengths": "<u4",
            "sequence": symbol_dtype,
        }
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        """Deserialize a grammar from the output of ``to_bytes``."""
        symbol_dtype = _symbol_dtype((len(terminals) + len(lengths)) // 4)
        return cls(
            np.frombuffer(terminals, "<u4"),
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(sequence, symbol_dtype),
        )


def _symbol_dtype(num_symbols: int) -> str:
    return "<u2" if num_symbols <= _MAX_UINT16_SYMBOLS else "<u4"


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs that are more frequent than both overlapping neighbours. Return the new sequence and rules."""
    pairs = np.ndarray(len(sequence) - 1, "<u8", sequence, strides=(4,)).copy()
    frequent_pairs, ranks = _rank_pairs(pairs)
    # Pairs overlap in a run of identical symbols, so only every other one can be replaced.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    ranks[repeats[(repeats - run_start) % 2 == 0]] = 0
    padded_ranks = np.pad(ranks, 1)
    positions = np.flatnonzero((ranks > padded_ranks[:-2]) & (ranks > padded_ranks[2:]))

    pair_counts = np.bincount(ranks[positions], minlength=len(frequent_pairs))
    selected_ranks = np.flatnonzero(pair_counts >= MIN_PAIR_COUNT)[::-1][:max_rules]
    symbol_by_rank = np.zeros(len(frequent_pairs), np.uint32)
    symbol_by_rank[selected_ranks] = first_symbol + np.arange(len(selected_ranks))
    symbols = symbol_by_rank.take(ranks[positions])
    positions = positions.compress(symbols > 0)
    symbols = symbols.compress(symbols > 0)
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = symbols
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), frequent_pairs[selected_ranks].view(
        np.uint32
    ).reshape(-1, 2)


def _rank_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count (from index 1) and each input pair's rank (0 if unranked).

    Ranks are looked up in a hash table. On a collision, the less frequent pair is deferred to a later pass.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return ((values * _GOLDEN_RATIO) >> (64 - _SLOT_BITS)).view(np.int64)

    unique_pairs, counts = np.unique_counts(pairs)
    unique_pairs = unique_pairs[counts >= MIN_PAIR_COUNT]
    counts = counts[counts >= MIN_PAIR_COUNT]
    frequent_pairs = np.pad(
        unique_pairs[np.lexsort((hash_to_slots(unique_pairs), counts))], (1, 0)
    )
    rank_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
    np.maximum.at(
        rank_by_slot,
        hash_to_slots(frequent_pairs),
        np.arange(len(frequent_pairs), dtype=np.int32),
    )
    ranks = rank_by_slot.take(hash_to_slots(pairs))
    ranks *= frequent_pairs.take(ranks) == pairs
    return frequent_pairs, ranks
