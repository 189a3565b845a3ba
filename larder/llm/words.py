"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Word separators: either whitespace only, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 2 * 2**20

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashSequences:
    """A ragged array of hashes, where text i has `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each value within its text."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.counts)

    def where(self, mask: np.ndarray) -> HashSequences:
        return self.at(np.flatnonzero(mask))

    def at(self, indices: np.ndarray) -> HashSequences:
        """Select the values at `indices`, which must be in ascending order."""
        return HashSequences(
            self.values[indices], np.searchsorted(indices, self.offsets)
        )

    def ngrams(self, size: int) -> HashSequences:
        """Compute a rolling hash of every `size` consecutive values within each text."""
        values = self.values.view(np.uint64)
        hashes = values.copy()
        is_complete = np.ones(len(values), bool)
        for step in range(1, size):
            hashes *= _ODD_MULTIPLIER
            hashes[:-step] += values[step:]
            is_complete[self.offsets[1:][self.counts >= step] - step] = False
        counts = np.maximum(self.counts - size + 1, 0)
        return HashSequences(
            hashes[is_complete].view(np.int64), counts_to_offsets(counts)
        )

    def spaced(self, steps: Sequence[int]) -> np.ndarray:
        """Hash the values at offsets `steps` after every position, ignoring text boundaries."""
        values = self.values.view(np.uint64)
        hashes = np.full(len(values), sum(2**step for step in steps), np.uint64)
        for step in steps:
            hashes *= _ODD_MULTIPLIER
            hashes[: max(len(values) - step, 0)] += values[step:]
        return hashes.view(np.int64)

    def around(
        self, texts: np.ndarray, positions: np.ndarray, steps: Sequence[int]
    ) -> np.ndarray:
        """Hash the values at offsets `steps` from each given position, within the same text."""
        start = self.offsets[texts]
        end = self.offsets[texts + 1]
        hashes = np.zeros(len(texts), np.int64)
        for indices in (start + positions + step for step in steps):
            hashes *= _ODD_MULTIPLIER.view(np.int64)
            hashes += self.values.take(indices, mode="clip") * (
                (start <= indices) & (indices < end)
            )
        return hashes

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> HashSequences:
        return cls(
            lists.flatten().to_numpy(),
            counts_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def words(texts: pa.Array, separators: bytes) -> HashSequences:
    """Hash the ASCII-lowercased words of each text. Null texts have no words."""
    content, starts, ends, offsets = spans(texts, separators)
    return HashSequences(_hash_spans(content.lower(), starts, ends - starts), offsets)


def hash_word_pieces(texts: pa.Array, separators: bytes, size: int) -> HashSequences:
    """Like `words`, but split words into `size`-byte pieces. Initial pieces hash differently."""
    content, starts, ends, offsets = spans(texts, separators)
    counts = (ends - starts + size - 1) // size
    piece_offsets = counts_to_offsets(counts)
    offsets_in_word = size * (
        np.arange(piece_offsets[-1]) - np.repeat(piece_offsets[:-1], counts)
    )
    piece_starts = np.repeat(starts, counts) + offsets_in_word
    lengths = np.minimum(np.repeat(ends, counts) - piece_starts, size)
    hashes = _hash_spans(content.lower(), piece_starts, lengths)
    return HashSequences(hashes ^ (offsets_in_word > 0), piece_offsets[offsets])


def word_count(text: str, separators: bytes) -> Column:
    """Count the words in a text column, returning 0 for null."""

    def count(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(spans(texts[row_slice], separators)[3])
            for row_slice in parts(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return F.arrow_udf(count, LongType())(F.col(text).cast("string"))


def lowercase_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing, replacing invalid UTF-8 bytes with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array([content.decode(errors="replace") for content in contents])
    return pc.utf8_lower(texts)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `SLICE_BYTES` of `text` each, without splitting any text."""
    for batch in batches:
        for row_slice in parts(batch["text"]):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text byte offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Permute unsigned 64-bit integers pseudo-randomly with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def parts(texts: pa.Array) -> list[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def spans(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, each word's start and end, and the per-text word offsets."""
    content, text_offsets = text_bytes(texts)
    word_byte_table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(content.translate(word_byte_table), bool)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return content, starts, ends, np.searchsorted(starts, text_offsets)


def _hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of up to 16 bytes as two uint64s, and the rare longer spans individually."""
    uint64_windows = np.ndarray(
        len(content) + 1, "<u8", content + bytes(8), strides=(1,)
    )
    heads = uint64_windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(heads + lengths.astype(np.uint64) * _ODD_MULTIPLIER)
    over_8_bytes = np.flatnonzero(lengths > 8)
    tails = (
        uint64_windows[starts[over_8_bytes] + 8]
        & _BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
    )
    hashes[over_8_bytes] = splitmix64(hashes[over_8_bytes] ^ tails)
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    long_spans = zip(
        starts[over_16_bytes].tolist(),
        (starts[over_16_bytes] + lengths[over_16_bytes]).tolist(),
    )
    digests = b"".join(
        blake2b(content[start:end], digest_size=8).digest() for start, end in long_spans
    )
    hashes[over_16_bytes] = np.frombuffer(digests, "<u8")
    return hashes.view(np.int64)
