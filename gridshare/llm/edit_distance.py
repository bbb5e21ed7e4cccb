"""Bounded Levenshtein distance checks, optimized for near-duplicate texts."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridshare.functions.arrays import chunk_ranges

_ANCHOR_CHARS = 10

# Common prefixes and suffixes are skipped if they are shorter than this.
_END_CHARS = 256

# Pairs with an edit limit of at most _MAX_BAND are compared in batches, using the batch size and stride below.
_MAX_BAND = 1024
_POSITIONS_PER_BATCH = 1 << 15
_STRIDE_CHARS = 64


class EditSimilarityMatcher:
    """Check batches of text pairs, given by index, for ``1 - edit distance / longer length >= min_similarity``."""

    def __init__(self, texts: Sequence[str], min_similarity: float) -> None:
        self._texts = texts
        self._slack = 1 - min_similarity
        self._sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        # Append one stride of identical padding to every text, which does not affect edit distances.
        margin = 2 * _MAX_BAND
        padded_sizes = self._sizes + _STRIDE_CHARS
        self._starts = np.cumsum(padded_sizes) - padded_sizes + margin
        code_points = np.frombuffer(
            ("\0" * _STRIDE_CHARS).join([*texts, ""]).encode("utf-32-le"), "<u4"
        )
        in_alphabet = np.zeros(int(code_points.max(initial=0)) + 1, bool)
        in_alphabet[code_points] = True
        char_ids = np.cumsum(in_alphabet)
        self._letters = np.pad(
            char_ids.astype(np.min_scalar_type(char_ids[-1]))[code_points], margin
        )
        self._windows = sliding_window_view(self._letters, _END_CHARS)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = np.where(self._sizes[a] >= self._sizes[b], [a, b], [b, a])
        starts = self._starts[pairs]
        sizes = self._sizes[pairs]
        max_edits = np.floor(self._slack * sizes[0] + 1e-9).astype(np.int64)
        prefix_len = np.minimum(
            np.not_equal(*self._windows[starts]).argmax(axis=1), sizes[1]
        )
        starts = starts + prefix_len
        sizes = sizes - prefix_len
        suffix_len = np.not_equal(*self._windows[starts + sizes - _END_CHARS])[
            :, ::-1
        ].argmax(axis=1)
        sizes = sizes - np.minimum(suffix_len, sizes[1])

        similar = sizes[0] <= max_edits
        unresolved = ~similar & (sizes[0] - sizes[1] <= max_edits)
        batchable = np.flatnonzero(unresolved & (max_edits <= _MAX_BAND))
        batchable = batchable[np.argsort(max_edits[batchable])]
        for batch_start, batch_end in chunk_ranges(
            max_edits[batchable] + 16, _POSITIONS_PER_BATCH
        ):
            batch = batchable[batch_start:batch_end]
            similar[batch] = _batch_within_band(
                self._letters, starts[:, batch], sizes[:, batch], max_edits[batch]
            )
        for pair in np.flatnonzero(unresolved & (max_edits > _MAX_BAND)):
            similar[pair] = within_edits(
                self._texts[a[pair]], self._texts[b[pair]], int(max_edits[pair])
            )
        return similar


def _batch_within_band(
    chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Run the ``within_band`` check on a batch of span pairs in ``chars``.

    Each pair must list the longer span first, and both spans must be followed by one stride of identical characters.
    All pairs are packed into one large integer, with one bit per diagonal of each pair's band, so a single step of
    Myers' algorithm (Hyyrö's diagonal variant) advances them all. Resolved pairs are removed after each stride.
    """
    edits = sizes[0] - sizes[1]
    # Align the final cell's diagonal to the lowest bit of a byte, which then counts its zero-cost steps.
    target_byte = -(-(edits + (max_edits - edits) // 2) // 8)
    main_diag = 8 * target_byte - edits
    width = 8 * (int(max_edits.max()) // 8 + 2)
    band = np.arange(width) < width - 1
    below_diag = np.arange(width) >= main_diag[:, None]
    # Per-pair bit fields: +1 and -1 vertical deltas, band mask (excluding the carry guard bit) and target diagonal bit.
    fields = [
        below_diag & band,
        ~below_diag,
        np.broadcast_to(band, below_diag.shape),
        np.arange(width) == 8 * target_byte[:, None],
    ]
    fields = np.packbits(fields, axis=2, bitorder="little")
    longer = sliding_window_view(chars, width + _STRIDE_CHARS - 1)
    shorter = sliding_window_view(chars, _STRIDE_CHARS)

    pending, offset = np.arange(len(max_edits)), 0
    while len(pending):
        rows = sliding_window_view(
            longer[(starts[0] - main_diag)[pending] + offset], width, axis=1
        ).transpose(1, 0, 2)
        equal = np.equal(
            rows, shorter[starts[1, pending] + offset].T[:, :, None], order="C"
        )
        v_pos, v_neg, mask, target_mask = (
            int.from_bytes(bits.tobytes(), "little") for bits in fields
        )
        zero_cost_steps = 0
        for match_bits in np.packbits(equal, bitorder="little").reshape(
            _STRIDE_CHARS, -1
        ):
            matches = int.from_bytes(match_bits.tobytes(), "little") | v_neg
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos | matches) & mask
            h_pos = v_neg | mask ^ (diag_zero | v_pos)
            diag_shifted = diag_zero >> 1 & mask
            v_pos, v_neg = (
                v_pos & diag_zero | mask ^ (diag_shifted | h_pos),
                diag_shifted & h_pos,
            )
            zero_cost_steps += diag_zero & target_mask
        state = b"".join(
            bits.to_bytes(fields[0].size, "little")
            for bits in (v_pos, v_neg, zero_cost_steps)
        )
        state = np.frombuffer(state, np.uint8).reshape(3, len(pending), -1)
        offset = offset + _STRIDE_CHARS
        edits[pending] += (
            _STRIDE_CHARS - state[2, np.arange(len(pending)), target_byte[pending]]
        )
        fields[:2], active = (
            state[:2],
            ((edits <= max_edits) & (sizes[1] > offset))[pending],
        )
        fields, pending = fields[:, active], pending[active]
    return edits <= max_edits


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b``, in code points, is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    a, b = _strip_common_affixes(a, b)
    return _edit_distance_upper_bound(a, b, max_edits) <= max_edits or within_band(
        a, b, max_edits
    )


def within_band(a: str, b: str, max_edits: int, min_stride: int = 32) -> bool:
    """Return whether the edit distance is at most ``max_edits``, using Myers' bit-parallel algorithm.

    Each column of the distance matrix is encoded as bit vectors of its +1 and -1 vertical deltas. An alignment within
    the limit stays in a band of ``max_edits`` diagonals, so the vectors cover only a window of the column, which
    slides down in strides. Distances never decrease along a diagonal, so the check exits early once the final cell's
    diagonal exceeds the limit.
    """
    b, a = sorted((a, b), key=len)
    length_diff = len(a) - len(b)
    if length_diff > max_edits:
        return False
    # Cast to Python ints because these feed bit shifts, which NumPy integers would limit to 64 bits.
    band_margin = int(max_edits - length_diff) // 2
    stride = max(int(max_edits) // 8, min_stride)
    char_masks, low, high, base_distance, v_pos, v_neg = {}, 0, 0, 0, 0, 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - low) - 1
        return (
            base_distance
            + (v_pos & prefix_mask).bit_count()
            - (v_neg & prefix_mask).bit_count()
        )

    for start in range(0, len(b), stride):
        end = min(start + stride, len(b))
        shift = max(start - band_margin, 0) - low
        base_distance, low = distance_at(low + shift), low + shift
        overlap = high - low
        high = min(end + length_diff + band_margin, len(a))
        mask = (1 << high - low) - 1
        v_pos, v_neg = v_pos >> shift | mask >> overlap << overlap, v_neg >> shift
        char_masks = {char: bits >> shift for char, bits in char_masks.items()}
        for position, char in enumerate(a[low + overlap : high], overlap):
            char_masks[char] = char_masks.get(char, 0) | 1 << position

        for char in b[start:end]:
            matches = char_masks.get(char, 0) | v_neg
            diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches
            h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | 1
            v_pos, v_neg = (
                (v_pos & diag_zero) << 1 | mask ^ (diag_zero | h_pos)
            ) & mask, h_pos & diag_zero & mask
        base_distance += end - start
        if distance_at(end + length_diff) > max_edits:
            return False
    return True


def _edit_distance_upper_bound(a: str, b: str, max_edits: int) -> int:
    """Return an upper bound on edit distance by splitting at common substrings, stopping once within ``max_edits``."""
    bound, unaligned = max(len(a), len(b)), [(a, b)]
    for a, b in unaligned:
        if bound <= max_edits:
            break
        for start in (
            (len(a) // 2, len(a) // 4, 3 * len(a) // 4)
            if len(a) >= 4 * _ANCHOR_CHARS
            else ()
        ):
            radius = abs(len(a) - len(b)) + 2 * _ANCHOR_CHARS
            match_pos = b.find(
                a[start : start + _ANCHOR_CHARS],
                max(start - radius, 0),
                start + radius + _ANCHOR_CHARS,
            )
            if match_pos >= 0:
                halves = [
                    _strip_common_affixes(a[:start], b[:match_pos]),
                    _strip_common_affixes(a[start:], b[match_pos:]),
                ]
                bound += sum(max(map(len, half)) for half in halves) - max(
                    len(a), len(b)
                )
                unaligned += halves
                break
    return bound


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    min_len = min(len(a), len(b))
    prefix_len = bisect_left(
        range(1, min_len + 1), True, key=lambda size: a[:size] != b[:size]
    )
    suffix_len = bisect_left(
        range(1, min_len - prefix_len + 1),
        True,
        key=lambda size: a[-size:] != b[-size:],
    )
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]
