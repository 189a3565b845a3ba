"""Tokenize texts into chunks of token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larder.llm.words import counts_to_offsets, slice_text_batches
from larder.sources.files import FileSystem

ID_TYPE = np.dtype("<u4")
# A full word cache takes about 140 MB per Python worker.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 32
WORDS_PER_CALL = 128

_PROBE = "It's  1984,\tnaïve\r\nWORDS... and\x0b(more)\x0c'd ́e"
_BETWEEN_WORDS = "^"


class TokenEncoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    If the tokenizer drops whitespace, a word's ids do not depend on adjacent words. Each distinct
    word is then encoded once and cached, which is about ten times as fast.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[bytes, bytes] = {}
        probe_ids, self._between, *per_word_ids = self._ids(
            [_PROBE, _BETWEEN_WORDS, *_PROBE.split()]
        )
        self._drops_white_space = probe_ids == b"".join(per_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        texts = texts.fill_null("").cast(pa.string())
        if self._drops_white_space:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().cast(pa.binary()).dictionary_encode()
            distinct_word_ids = self._of_words(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            encoded = pa.array(distinct_word_ids, pa.large_binary()).take(
                dict_array.indices
            )
            text_offsets = counts_to_offsets(words.value_lengths().to_numpy())
        else:
            decoded_texts = [
                _decode_utf8(text) for text in texts.cast(pa.binary()).to_pylist()
            ]
            encoded = pa.array(self._ids(decoded_texts), pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        _, offsets_buffer, data_buffer = encoded.buffers()
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(encoded) + 1)[text_offsets]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(data_buffer, ID_TYPE, token_offsets[-1]), token_offsets

    def _of_words(self, words: list[bytes]) -> list[bytes]:
        word_ids = list(map(self._known.get, words))
        for miss_indices in batched(
            (i for i, ids in enumerate(word_ids) if ids is None), WORDS_PER_CALL
        ):
            uncached = [words[index] for index in miss_indices]
            for index, word, ids in zip(
                miss_indices, uncached, self._of_new_words(uncached), strict=True
            ):
                word_ids[index] = ids
                if (
                    len(self._known) < REMEMBERED_WORDS
                    and len(word) <= LONGEST_REMEMBERED
                ):
                    self._known[word] = ids
        return word_ids

    def _of_new_words(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one delimited text, or individually if the split is ambiguous."""
        [joined_ids] = self._ids(
            [_decode_utf8(f" {_BETWEEN_WORDS} ".encode().join(words))]
        )
        if self._between:
            word_ids = joined_ids.split(self._between)
            if len(word_ids) == len(words) and not any(
                len(ids) % ID_TYPE.itemsize for ids in word_ids
            ):
                return word_ids
        return self._ids([_decode_utf8(word) for word in words])

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def tokenize_into_chunks(
    texts: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize `text`, append `eos_id`, and return one row per chunk of up to `max_tokens` tokens.

    Replaces `text` with the chunk's token offset (`start`), its length (`tokens`), the length of
    the full text (`text_tokens`), and its `ids` as little-endian unsigned 32-bit integers.
    """
    spark = texts.sparkSession
    definition = FileSystem(spark, tokenizer_path).read_text(tokenizer_path)
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TokenEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in slice_text_batches(batches):
            ids, token_offsets = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            text_lengths = np.diff(token_offsets) + 1
            chunk_offsets = counts_to_offsets(-(-text_lengths // max_tokens))
            row_indices = np.repeat(np.arange(len(batch)), np.diff(chunk_offsets))
            starts = max_tokens * (
                np.arange(len(row_indices)) - chunk_offsets[row_indices]
            )
            chunk_lengths = np.minimum(text_lengths[row_indices] - starts, max_tokens)
            byte_offsets = (ID_TYPE.itemsize * counts_to_offsets(chunk_lengths)).astype(
                np.int32
            )
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(np.insert(ids, token_offsets[1:], eos_id)),
            ]
            chunks = pa.Array.from_buffers(pa.binary(), len(row_indices), buffers)
            passthrough = batch.drop_columns("text").take(row_indices).columns
            yield pa.record_batch(
                [
                    *passthrough,
                    starts,
                    chunk_lengths,
                    text_lengths[row_indices],
                    chunks,
                ],
                schema.names,
            )

    added_fields = StructType.fromDDL(
        "start bigint, tokens bigint, text_tokens bigint, ids binary"
    )
    schema = StructType([*texts.drop("text").schema, *added_fields])
    return texts.mapInArrow(tokenize_batches, schema)


def _decode_utf8(content: bytes) -> str:
    return content.decode(errors="replace")
