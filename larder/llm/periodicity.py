"""Detect and collapse periodic runs of words, such as repetition loops in generated text.

A run of three or more periods contains a dyadic block, between half a period and a period long,
that recurs one period later. Each block's occurrences in the following window are found with range
successor queries on a wavelet tree over the suffix array. Those occurrences form an arithmetic
progression, which leaves at most four candidate periods. Each is then extended in both directions.

Runs never cross document boundaries, so this needs a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import assign
from larder.llm.documents import rename_conflicting_columns, unique_column_name
from larder.llm.suffixes import SuffixArray, WaveletTree
from larder.llm.words import WHITE_SPACE, counts_to_offsets, parts, spans

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "text string, n_words long, runs array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length (`words`) and number of periods (`repeats`) for a run to qualify."""

    words: int = 24
    repeats: int = 3

    def __post_init__(self) -> None:
        if self.repeats < 3:
            raise ValueError(
                f"A run must have at least three periods, not {self.repeats}"
            )


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse each run in `text` to its first period and add the original `n_words` and `runs`.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span,
    reported with its smallest `period`. `runs` is sorted by `start` (a zero-based word index) and
    then by period; runs may overlap or nest. A word and its preceding whitespace are removed if the
    word falls within any run after that run's first period. All other bytes are preserved.

    All rows are returned, including duplicates and rows with a null id; empty input produces empty
    output. Null text stays null and, like empty text, has no words or runs. Long texts are searched
    in full, using up to about 250 bytes of memory per word. Other columns pass through; any that
    conflict with an added column are renamed to `input_<name>`.
    """

    def collapse_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_batch(texts[batch_slice], thresholds)
                for batch_slice in parts(texts)
            ]
        )

    docs = rename_conflicting_columns(docs, "n_words", "runs")
    result_col = unique_column_name(docs, "found")
    with_result = docs.withColumn(
        result_col, F.arrow_udf(collapse_texts, _RESULT_SCHEMA)(F.expr("string(text)"))
    )
    fields = {name: f"{result_col}.{name}" for name in ("text", "n_words", "runs")}
    return assign(with_result, **fields).drop(result_col)


def find_runs(
    symbols: np.ndarray, thresholds: RunThresholds = RunThresholds()
) -> np.ndarray:
    """Return one (start, length, period) row per run in `symbols`, sorted by start, then period."""
    suffixes = SuffixArray(symbols)
    run_batches = [np.zeros((0, 3), np.int64)]
    for anchors, periods in _generate_candidates(suffixes, thresholds):
        starts = anchors - suffixes.agree_before(anchors, anchors + periods)
        lengths = (
            anchors + periods + suffixes.agree_from(anchors, anchors + periods) - starts
        )
        meets_thresholds = lengths >= np.maximum(
            thresholds.words, thresholds.repeats * periods
        )
        run_batches.append(
            np.column_stack([starts, lengths, periods])[meets_thresholds]
        )
    # Deduplicate: the same span is found from many blocks, and also with multiples of its period.
    runs = np.vstack(run_batches)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _generate_candidates(
    suffixes: SuffixArray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block start positions paired with candidate periods for runs through those blocks."""
    num_symbols = len(suffixes.order)
    min_level = max(thresholds.words // 3, 1).bit_length() - 1
    if len(suffixes.ranks) <= min_level + 1:
        return
    # Skip suffixes whose first block is unique, since they never fall in a queried range.
    ranks = suffixes.ranks[min_level][suffixes.order]
    is_repeated = np.bincount(ranks)[ranks] > 1
    tree = WaveletTree(suffixes.order[is_repeated], num_symbols)
    tree_offsets = counts_to_offsets(is_repeated)

    for level in range(min_level, len(suffixes.ranks) - 1):
        width, (block_starts, low, high) = 2**level, suffixes.repeated_blocks(level)
        low = tree_offsets[low]
        high = tree_offsets[high]
        window_end = np.minimum(block_starts + 2 * width, num_symbols)
        first = tree.successor(low, high, block_starts + width)
        second = tree.successor(low, high, first + 1)
        positions = [
            first,
            second,
            *_select_progression_candidates(
                suffixes, block_starts, first, second, second < window_end
            ),
        ]
        if level == min_level:
            # A period shorter than the block equals the distance to the block's next occurrence.
            positions.append(tree.successor(low, high, block_starts + 1))
        periods = np.array(positions) - block_starts
        in_window = (periods > 0) & (periods < window_end - block_starts)
        yield np.broadcast_to(block_starts, periods.shape)[in_window], periods[
            in_window
        ]


def _select_progression_candidates(
    suffixes: SuffixArray,
    block_starts: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    is_progression: np.ndarray,
) -> np.ndarray:
    """Return the two positions in each progression that can give a period longer than its step.

    The block itself is periodic with that step. A longer period must align the left or right
    boundary of the block's periodic region with the corresponding boundary of the progression.
    """
    positions = np.tile(block_starts, (2, 1))
    block_starts, first, second = (
        values[is_progression] for values in (block_starts, first, second)
    )
    block_pair = block_starts, block_starts + second - first
    positions[:, is_progression] = (
        first + suffixes.agree_from(first, second) - suffixes.agree_from(*block_pair),
        first
        - suffixes.agree_before(first, second)
        + suffixes.agree_before(*block_pair),
    )
    return positions


def _collapse_batch(texts: pa.Array, thresholds: RunThresholds) -> pa.StructArray:
    content, starts, ends, word_offsets = spans(texts, WHITE_SPACE)
    word_counts = np.diff(word_offsets)
    boundaries = np.append(np.column_stack([starts, ends]), len(content))
    words_and_separators = _build_string_array(pa.large_binary(), boundaries, content)
    word_ids = (
        words_and_separators.take(2 * np.arange(len(starts)))
        .dictionary_encode()
        .indices
    )
    # Give each document a disjoint symbol range so that runs cannot cross document boundaries.
    symbol_offsets = np.repeat(np.arange(len(texts)) << 32, word_counts)
    runs = find_runs(symbol_offsets + word_ids.to_numpy(), thresholds)

    run_starts, lengths, periods = runs.T
    doc_indices = np.searchsorted(word_offsets, run_starts, "right") - 1
    run_structs = pa.StructArray.from_arrays(
        [run_starts - word_offsets[doc_indices], lengths, periods], _RUN_FIELDS
    )
    return pa.StructArray.from_arrays(
        [
            _remove_spans(
                texts,
                content,
                ends[run_starts + periods - 1],
                ends[run_starts + lengths - 1],
            ),
            word_counts,
            pa.ListArray.from_arrays(
                np.searchsorted(run_starts, word_offsets), run_structs
            ),
        ],
        ["text", "n_words", "runs"],
    )


def _remove_spans(
    texts: pa.Array, content: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return `texts` with the given byte spans of `content` removed. Spans may overlap."""
    order = np.argsort(starts)
    boundaries = np.maximum.accumulate(
        np.column_stack([starts[order], ends[order]]).ravel()
    )
    lengths = np.diff(boundaries, prepend=0, append=len(content))
    retained_bytes = np.frombuffer(content, np.uint8)[
        np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    ]
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    offsets -= counts_to_offsets(lengths[1::2])[
        np.searchsorted(boundaries[1::2], offsets, "right")
    ]
    cleaned_texts = _build_string_array(
        pa.string(), offsets.astype(np.int32), retained_bytes
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, None)


def _build_string_array(
    dtype: pa.DataType, offsets: np.ndarray, content: bytes | np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)
