"""Batch byte-level BPE tokenization, using a vocabulary file in tiktoken format."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa

from larder.llm.words import counts_to_offsets, text_bytes

# Pre-tokenization pattern that splits a text into words before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows its stack on some chunks of a million bytes.
MAX_CHUNK_LENGTH = 2**14

# Contains a space after a visible character, so it can never occur inside a chunk.
_CHUNK_SEPARATOR = "<| |>"


class Tokenizer:
    """Lossless tokenizer for any UTF-8 text. `end_of_text` is the first id after the vocabulary."""

    def __init__(self, vocabulary: str):
        import tiktoken

        entries = (line.split() for line in vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_CHUNK_SEPARATOR: self.end_of_text},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_of_text` after each text, and per-text offsets.

        No token spans a visible character and a following space, so texts are split into chunks
        at those points and each distinct chunk is encoded only once. Chunks over `MAX_CHUNK_LENGTH`
        bytes are split further at character boundaries, which may add one token per split.
        """
        content, text_offsets = text_bytes(texts)
        byte_values = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = (
            (byte_values[1:] == ord(" "))
            & (byte_values[:-1] > ord(" "))
            & (byte_values[:-1] <= ord("~"))
        )
        is_boundary[text_offsets] = True
        chunk_offsets = _split_long_chunks(np.flatnonzero(is_boundary), byte_values)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(content)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        dict_array = chunks.dictionary_encode()
        tokens = self._encode_each(dict_array.dictionary).take(dict_array.indices)
        token_offsets = tokens.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        terminated_ids = np.insert(
            tokens.values.to_numpy(), token_offsets[1:], self.end_of_text
        )
        return terminated_ids, token_offsets + np.arange(len(token_offsets))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping any `end_of_text`."""
        return self._encoding.decode(ids[ids != self.end_of_text].tolist())

    def _encode_each(self, chunks: pa.Array) -> pa.LargeListArray:
        joined = _CHUNK_SEPARATOR.encode().join(
            [*chunks.to_numpy(zero_copy_only=False), b""]
        )
        ids = self._encoding.encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        )
        is_separator = ids == self.end_of_text
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(lengths), ids[~is_separator].astype(self.id_type)
        )


def _split_long_chunks(offsets: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
    """Add offsets that split oversized chunks at UTF-8 character boundaries."""
    oversized = np.flatnonzero(np.diff(offsets) > MAX_CHUNK_LENGTH)
    if not len(oversized):
        return offsets
    extra_offsets = np.concatenate(
        [np.arange(*offsets[i : i + 2], MAX_CHUNK_LENGTH)[1:] for i in oversized]
    )
    for _ in range(3):
        extra_offsets -= byte_values[extra_offsets] >> 6 == 0b10
    return np.union1d(offsets, extra_offsets)
