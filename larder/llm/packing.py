"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Documents are hash-partitioned into packs of bounded size, each tokenised and packed independently.
A pack holds thousands of documents, so this adds little padding compared with a global packing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.functions.sql import assign, named_columns
from larder.llm.tokenizer import Tokenizer
from larder.llm.words import counts_to_offsets, slice_text_batches
from larder.operators.joins import measured
from larder.runtime import stage
from larder.sources.files import FileSystem

SEQUENCE_LENGTH = 2048
PACK_BYTES = 16 * 2**20
MAX_CELLS_PER_BATCH = 2**20
# Per-row overhead added to the text size, so that many tiny documents cannot overfill a pack.
ROW_BYTES = 64
# Duplicates of a row that would exceed this fraction of a pack are spread across multiple packs.
SKEW_THRESHOLD = 0.1

SCHEMA = (
    "pack bigint, sequence bigint, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


class OpenBins:
    """Bins indexed by free space, with a segment tree for best-fit lookup in logarithmic time.

    Leaf r stores r if any bin has exactly r free space, otherwise 0. Internal nodes store the
    maximum of their children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `size` and return its index and free space, or None."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < size)
        free_space = node - self._leaves
        bin_idx = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set(free_space, 0)
        return bin_idx, free_space

    def put(self, bin_idx: int, free_space: int) -> None:
        if free_space:
            self._with_room[free_space].append(bin_idx)
            self._set(free_space, free_space)

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return item indices per bin, placing items largest first in the fullest bin that fits."""
    bins: list[list[int]] = []
    open_bins = OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_idx, free_space = open_bins.take(sizes[item]) or (len(bins), capacity)
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item)
        open_bins.put(bin_idx, free_space - sizes[item])
    return bins


def pack_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    seq_length: int = SEQUENCE_LENGTH,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Return one row per sequence of `seq_length` token ids, keyed by `pack` and `sequence`.

    Every document ends with the end-of-text id, which is also the padding id. Only documents longer
    than a sequence are split, and no tokens are dropped. `input_ids` and `position_ids` are
    little-endian matrix rows that `as_matrix` decodes; positions restart at 0 for each segment.
    `cu_seqlens` holds the cumulative segment lengths from 0 to `n_tokens`. `doc_ids` and
    `doc_offsets` give each segment's source document and start offset.

    Null or empty text is encoded as a single end-of-text id. Duplicate rows and rows with a null id
    are packed normally, and duplicates never overfill a pack. The result is independent of input
    partitioning. Empty input produces no sequences, and other columns are ignored.
    """
    if seq_length < 1:
        raise ValueError(f"A sequence must hold at least one token, not {seq_length}")
    spark = docs.sparkSession
    vocabulary_text = FileSystem(spark, vocabulary_path).read_text(vocabulary_path)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary_text)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            rows, [("doc_id", "ascending"), ("text", "ascending")]
        ).to_numpy()
        sorted_rows = rows.take(np.repeat(order, rows["copies"].to_numpy()[order]))
        tokenizer = Tokenizer(broadcast_vocabulary.value)
        return pa.Table.from_batches(
            _build_sequences(key[0].as_py(), sorted_rows, tokenizer, seq_length)
        )

    return (
        _assign_packs(texts, pack_bytes)
        .groupBy("pack")
        .applyInArrow(pack_group, SCHEMA)
    )


def as_matrix(rows: Sequence[bytes], seq_length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Decode `input_ids` or `position_ids` values into a uint16 or uint32 matrix."""
    itemsize = len(rows[0]) // seq_length if len(rows) else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(-1, seq_length)


def _assign_packs(texts: DataFrame, pack_bytes: int) -> DataFrame:
    """Add each row's `pack` id and the number of `copies` it represents in that pack.

    Duplicate rows hash to the same pack. To avoid skew, heavily duplicated rows are aggregated into
    counts before the shuffle and distributed evenly across packs.
    """
    hashed = assign(texts, draw="xxhash64(doc_id, text)")
    agg_exprs = named_columns(
        copies="count(*)", bytes=f"sum(octet_length(text) + {ROW_BYTES}L)"
    )
    key_stats = stage(hashed.groupBy("draw").agg(*agg_exprs))
    [(total_bytes,)] = key_stats.selectExpr("coalesce(sum(bytes), 1)").collect()
    num_packs = math.ceil(total_bytes / pack_bytes)
    assigned = assign(hashed, pack=f"pmod(draw, {num_packs})", copies="1L")
    skewed_stats = key_stats.where(
        f"copies > 1 AND bytes > {int(SKEW_THRESHOLD * pack_bytes)}"
    )
    if skewed_stats.isEmpty():
        return assigned.drop("draw")

    skewed_keys = measured(skewed_stats.select("draw"))
    duplicate_groups = assigned.join(skewed_keys, "draw", "left_semi").groupBy(
        "doc_id", "text", "pack"
    )
    salted = assign(
        duplicate_groups.agg(*named_columns(copies="count(*)")),
        turn=f"explode(sequence(0L, least(copies, {num_packs}) - 1))",
    )
    rebalanced = assign(
        salted,
        pack=f"(pack + turn) % {num_packs}",
        copies=f"(copies - turn - 1) DIV {num_packs} + 1",
    )
    return (
        assigned.join(skewed_keys, "draw", "left_anti")
        .drop("draw")
        .unionByName(rebalanced.drop("turn"))
    )


def _build_sequences(
    pack_id: int, rows: pa.Table, tokenizer: Tokenizer, seq_length: int
) -> Iterator[pa.RecordBatch]:
    encoded = [
        tokenizer.encode(batch["text"])
        for batch in slice_text_batches(rows.to_batches())
    ]
    token_ids = np.concatenate([ids for ids, _ in encoded])
    doc_bounds = counts_to_offsets(
        np.concatenate([np.diff(bounds) for _, bounds in encoded])
    )
    doc_ids = rows["doc_id"].combine_chunks()
    segments_per_doc = (np.diff(doc_bounds) + seq_length - 1) // seq_length
    doc_indices = np.repeat(np.arange(len(rows)), segments_per_doc)
    doc_offsets = seq_length * (
        np.arange(len(doc_indices)) - counts_to_offsets(segments_per_doc)[doc_indices]
    )
    segment_starts = doc_bounds[doc_indices] + doc_offsets
    segment_sizes = np.minimum(
        doc_bounds[doc_indices + 1] - segment_starts, seq_length
    ).tolist()
    bins = best_fit_decreasing(segment_sizes, seq_length)
    position_range = np.arange(
        seq_length, dtype="<u2" if seq_length <= 2**16 else "<u4"
    )

    batch_size = max(1, MAX_CELLS_PER_BATCH // seq_length)
    for batch_start in range(0, len(bins), batch_size):
        batch_bins = bins[batch_start : batch_start + batch_size]
        input_ids = np.full(
            (len(batch_bins), seq_length), tokenizer.end_of_text, tokenizer.id_type
        )
        position_ids = np.zeros(input_ids.shape, position_range.dtype)
        cu_seqlens = [[0] for _ in batch_bins]
        for row, segments in enumerate(batch_bins):
            for segment in segments:
                offset = cu_seqlens[row][-1]
                start = segment_starts[segment]
                size = segment_sizes[segment]
                input_ids[row, offset : offset + size] = token_ids[start : start + size]
                position_ids[row, offset : offset + size] = position_range[:size]
                cu_seqlens[row].append(offset + size)
        segment_order = np.concatenate(batch_bins)
        list_offsets = counts_to_offsets(list(map(len, batch_bins))).astype(np.int32)
        yield pa.record_batch(
            {
                "pack": np.full(len(batch_bins), pack_id),
                "sequence": batch_start + np.arange(len(batch_bins)),
                "n_tokens": pa.array(
                    [offsets[-1] for offsets in cu_seqlens], pa.int32()
                ),
                "input_ids": [row.tobytes() for row in input_ids],
                "position_ids": [row.tobytes() for row in position_ids],
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "doc_ids": pa.ListArray.from_arrays(
                    list_offsets, doc_ids.take(doc_indices[segment_order])
                ),
                "doc_offsets": pa.ListArray.from_arrays(
                    list_offsets, doc_offsets[segment_order]
                ),
            }
        )
