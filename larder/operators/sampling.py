"""Deterministic sampling with a bounded sample size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import SEED, number


def uniform_hash_expr(key: str) -> str:
    """Return SQL that cheaply hashes `key` to [0, 1), independently of price and split randomness."""
    return f"(shiftrightunsigned(xxhash64({key}, {SEED}), 11) / {number(2**53)})"


def sample_uniformly(
    df: DataFrame, key: str, sample_size: int, row_count: int | None = None
) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes, or all rows if there are fewer.

    If `row_count` is given, rows that hash too high to be selected are filtered during the scan, so
    tasks do not each send `sample_size` rows to the final merge.
    """
    if row_count:
        oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
        df = df.where(
            f"{uniform_hash_expr(key)} < {number(oversample_size / row_count)}"
        )
    return df.orderBy(F.expr(uniform_hash_expr(key)), key).limit(sample_size)
