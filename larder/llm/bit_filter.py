"""A size-bounded broadcast filter that drops most unmatched hashes before a join."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from larder.functions.sql import named_columns

BITS_PER_HASH = 256
MAX_BITS = 2**28


@dataclass(frozen=True)
class BitFilter:
    """A bitmap indexed by the `width` most significant bits of a hash."""

    bits: Broadcast
    width: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of matching hashes, with few false positives and no false negatives."""
        slots = (hashes.view(np.uint64) >> 64 - self.width).view(np.int64)
        return np.flatnonzero(
            self.bits.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )


@contextmanager
def broadcast_bit_filter(rows: DataFrame, column: str) -> Iterator[BitFilter]:
    """Build and broadcast a filter for a column of 64-bit hashes, destroying it on exit."""
    width = (min(max(BITS_PER_HASH * rows.count(), 64), MAX_BITS) - 1).bit_length()
    nonzero_words = (
        rows.selectExpr(f"{column} >>> {64 - width} AS slot")
        .groupBy(*named_columns(word="slot >> 6"))
        .agg(*named_columns(bits="bit_or(1L << int(slot & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(2**width // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast = rows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
    try:
        yield BitFilter(broadcast, width)
    finally:
        broadcast.destroy()
