"""Vectorised query evaluation over the bitmaps of one block of a ranked index."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_DTYPE = np.dtype("<u8")


def find_matching_ranks(
    queries: pa.RecordBatch,
    items: pa.StructArray,
    bitmaps: pa.StructArray,
    axes: Mapping[str, str],
) -> pa.ListArray:
    """Return the ranks of the top `wanted` items matching each query's limits and terms."""
    num_words = -(-len(items) // 64)
    match_bits = _pack_bits(np.ones((1, len(items)), bool), num_words).repeat(
        len(queries), axis=0
    )
    for axis, limit_col in axes.items():
        upper_bounds, codes = np.unique(
            queries[limit_col].to_numpy(), return_inverse=True
        )
        match_bits &= _pack_bits(
            items.field(axis).to_numpy() <= upper_bounds[:, None], num_words
        )[codes]
    for column, mask_fn in (("required", np.positive), ("excluded", np.invert)):
        terms = queries[column].flatten().dictionary_encode(null_encoding="encode")
        term_masks = mask_fn(_holders(terms.dictionary, bitmaps, num_words))
        term_counts = queries[column].value_lengths().to_numpy()
        codes = terms.indices.to_numpy()
        starts = term_counts.cumsum() - term_counts
        for position in range(term_counts.max()):
            rows = np.flatnonzero(term_counts > position)
            match_bits[rows] &= term_masks[codes[starts[rows] + position]]
    query_idx, position = _find_first_set_bits(match_bits, queries["wanted"].to_numpy())
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    return pa.ListArray.from_arrays(offsets, items.field("rank").take(position))


def _pack_bits(mask: np.ndarray, num_words: int) -> np.ndarray:
    packed = np.packbits(mask, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, 8 * num_words - packed.shape[1]))).view(
        _WORD_DTYPE
    )


def _holders(terms: pa.Array, bitmaps: pa.StructArray, num_words: int) -> np.ndarray:
    """Return a dense bitmap for each term, all zeros if the term is absent from the block."""
    sparse_bitmaps = bitmaps.field("words").take(
        pc.index_in(terms, bitmaps.field("term"))
    )
    entries = sparse_bitmaps.flatten()
    bits = np.zeros((len(terms), num_words), "<i8")
    indices = (
        pc.list_parent_indices(sparse_bitmaps).to_numpy(),
        entries.field("word").to_numpy(),
    )
    bits[indices] = entries.field("bits").to_numpy()
    return bits.view(_WORD_DTYPE)


def _find_first_set_bits(
    bits: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and positions of each row's first k set bits. Later words stay packed."""
    counts = np.bitwise_count(bits)
    prefix_counts = counts.cumsum(axis=1, dtype=np.int32) - counts
    row, word = np.nonzero((counts > 0) & (prefix_counts < k_per_row[:, None]))
    set_bits = np.flatnonzero(
        np.unpackbits(bits[row, word].view(np.uint8), bitorder="little")
    )
    row = row[set_bits >> 6]
    position = word[set_bits >> 6] << 6 | set_bits & 63
    in_top_k = np.arange(len(row)) - np.searchsorted(row, row) < k_per_row[row]
    return row[in_top_k], position[in_top_k]
