"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_CELLS_PER_BATCH = 2**16

# Each cell encodes score * _SCORE_SCALE + start, so taking the max also propagates the start index.
_SCORE_SCALE = 2**31


def align(patterns: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return each pair's best local alignment score and its inclusive word range in the passage.

    Ties are broken by the earliest end position. Sequences must not be empty.
    """
    alignments = np.zeros((len(patterns), 3), np.int64)
    length_buckets = defaultdict(list)
    for i, (pattern, passage) in enumerate(zip(patterns, passages, strict=True)):
        length_buckets[len(pattern).bit_length(), len(passage).bit_length()].append(i)
    for (_, passage_bits), pair_indices in length_buckets.items():
        batch_size = max(1, MAX_CELLS_PER_BATCH >> passage_bits)
        for start in range(0, len(pair_indices), batch_size):
            batch_indices = pair_indices[start : start + batch_size]
            alignments[batch_indices] = _align_padded(
                _pad_sequences([patterns[i] for i in batch_indices], filler=0),
                _pad_sequences([passages[i] for i in batch_indices], filler=1),
            )
    return alignments


def _pad_sequences(sequences: Sequence[np.ndarray], filler: int) -> np.ndarray:
    matrix = np.full((len(sequences), max(map(len, sequences))), filler, np.int64)
    for row, sequence in zip(matrix, sequences):
        row[: len(sequence)] = sequence
    return matrix


def _align_padded(patterns: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fill the score matrices row by row, keeping only the latest row and each column's maximum."""
    zero_score_row = np.arange(passages.shape[1] + 1)
    gap_penalties = zero_score_row * GAP * _SCORE_SCALE
    row = np.tile(zero_score_row, (len(passages), 1))
    column_max = row.copy()
    for word in patterns.T:
        match_scores = np.where(
            passages == word[:, None], MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] + GAP * _SCORE_SCALE
        )
        row = (
            np.maximum.accumulate(
                np.maximum(row, zero_score_row) - gap_penalties, axis=1
            )
            + gap_penalties
        )
        np.maximum(column_max, row, out=column_max)
    ends = (column_max // _SCORE_SCALE).argmax(axis=1)
    scores, starts = np.divmod(
        column_max[np.arange(len(column_max)), ends], _SCORE_SCALE
    )
    return np.column_stack([scores, starts, ends - 1])
