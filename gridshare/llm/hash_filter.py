"""A fixed-size bitmap filter for pruning rows at scan time that a downstream join would discard."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridshare.operators.groups import summarize

# 16 MB regardless of the number of hashes. Adding hashes only raises the false positive rate.
FILTER_BITS = 1 << 27


class HashFilter:
    """A single-hash Bloom filter: false positives are possible, but false negatives are not."""

    def __init__(self, bitmap: Broadcast) -> None:
        self._bitmap = bitmap

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed 64-bit hashes that the filter might contain."""
        bit_indices = hashes & (FILTER_BITS - 1)
        bitmap_bytes = self._bitmap.value[bit_indices >> 3]
        candidates = np.flatnonzero(bitmap_bytes)
        return candidates[
            (bitmap_bytes[candidates] >> (bit_indices[candidates] & 7)) & 1 == 1
        ]


@contextmanager
def hash_filter(rows: DataFrame, column: str) -> Iterator[HashFilter]:
    """Build and broadcast a filter from a column of 64-bit hashes.

    The broadcast is destroyed on exit, so materialize any results that depend on it inside the ``with`` block.
    """
    word_index_expr = f"shiftright({column} & {FILTER_BITS - 1}, 6) AS word"
    bitmap_words = summarize(
        rows, [word_index_expr], {"bits": f"bit_or(shiftleft(1L, int({column} & 63)))"}
    ).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    bitmap_broadcast = rows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
    try:
        yield HashFilter(bitmap_broadcast)
    finally:
        bitmap_broadcast.destroy()
