"""Pack training examples into sequences using vector bin packing with three constraints.

Each sequence has a limit on tokens, segments and loss tokens (tokens that contribute to the loss).
The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time, always choosing the
piece whose demand vector has the largest dot product with the remaining capacity. Sequences with
little loss capacity left receive prompt-heavy examples, which balances compute cost and loss weight
across batches.

Pieces are hash-partitioned into pools of a few thousand, and each pool is packed independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import assign, named_columns, quote_identifier, text
from larder.llm.documents import stage_text_scan
from larder.llm.token_chunks import ID_TYPE, tokenize_into_chunks
from larder.llm.words import counts_to_offsets
from larder.operators.joins import LookupTable
from larder.operators.ordering import add_running_totals

PIECES_PER_POOL = 4096
EOS_TOKEN_ID = 2
LOSS_ROLES = ("assistant",)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")

    @property
    def all_loss(self) -> int:
        """Maximum piece length when every token contributes to the loss."""
        return min(self.tokens, self.loss_tokens)


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a sequence, without truncation.

    Each piece has `doc_id`, a `start` offset within the document's `example_tokens`, `tokens` and
    `loss_tokens` counts, `ids` (four bytes per token) and `loss_mask` (one byte per token). Every
    token contributes to the loss. Documents end with `eos_id`, so null or empty text yields only
    that token. Only documents too long for a sequence are split. Duplicate rows and rows with a
    null ID are processed like any other row. Other columns are ignored.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return tokenize_into_chunks(
        texts_df, tokenizer_path, eos_id, limits.all_loss
    ).selectExpr(
        "doc_id",
        "start",
        "text_tokens AS example_tokens",
        "tokens",
        "tokens AS loss_tokens",
        "ids",
        "rpad(X'', int(tokens), X'01') AS loss_mask",
    )


def split_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = EOS_TOKEN_ID,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Tokenize rows of `conv_id`, `turn`, `role` and `text` into pieces, as in `split_documents`.

    Each turn is encoded as `<role>: <text>` followed by `eos_id`, and contributes to the loss if
    its role is in `loss_roles`. A conversation that does not fit a sequence is split wherever its
    running token or loss token count reaches a multiple of the corresponding limit, so no task
    holds an entire long conversation. Null roles and texts are treated as empty strings. Null turn
    numbers sort first, duplicate turns are kept, and turns with a null `conv_id` form a single
    conversation. Other columns are ignored.
    """
    texts_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "xxhash64(role, text) AS wording",
        f"coalesce(role IN ({', '.join(['NULL', *map(text, loss_roles)])}), false) AS bears_loss",
        "concat(coalesce(role, ''), ': ', coalesce(string(text), '')) AS text",
    )
    # The row ID keeps each duplicate turn's chunks together. It is nondeterministic, so stage it
    # immediately.
    texts_df = assign(texts_df, row="monotonically_increasing_id()")
    chunks_df = stage_text_scan(
        tokenize_into_chunks(texts_df, tokenizer_path, eos_id, limits.all_loss)
    )
    running_totals_df = add_running_totals(
        assign(chunks_df, loss="IF(bears_loss, tokens, 0L)"),
        ["conv_id"],
        ["turn", "wording", "row", "start"],
        ["tokens", "loss"],
    )
    pieces_df = (
        _split_at_limits(running_totals_df, limits)
        .groupBy("conv_id", "piece")
        .agg(
            *named_columns(
                start="min(start)",
                example_tokens="max(total_tokens)",
                tokens="sum(tokens)",
                loss_tokens="sum(IF(bears_loss, tokens, 0L))",
                parts="sort_array(collect_list(struct(start, ids, loss_mask)))",
            )
        )
    )
    merged_df = assign(
        pieces_df,
        ids=_concat_binaries("parts.ids"),
        loss_mask=_concat_binaries("parts.loss_mask"),
    )
    return merged_df.drop("piece", "parts")


def pack_pieces(
    pieces_df: DataFrame,
    key_cols: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack pieces into one row per sequence: `sequence_id`, `tokens`, `loss_tokens`, `segments`.

    The input requires `tokens` and `loss_tokens`, with nulls treated as 0. A single piece that
    exceeds a limit raises an error. Each piece maps to exactly one segment, which holds its
    `offset` in the sequence and a `piece` struct that nests all input columns to avoid name
    collisions. Empty input yields empty output.

    Packing depends only on `key_cols` and piece sizes, not on input partitioning. The exception is
    pieces with duplicate keys (including nulls), which are distributed by input position to avoid
    skewed pools.
    """
    hashed_df = pieces_df.selectExpr(
        "struct(*) AS piece",
        f"xxhash64({', '.join(map(quote_identifier, key_cols))}) draw",
    )
    staged_df = stage_text_scan(assign(hashed_df, row="monotonically_increasing_id()"))
    num_pools = max(1, math.ceil(staged_df.count() / pool))
    duplicates_df = (
        staged_df.groupBy("draw")
        .agg(*named_columns(copies="count(*)"))
        .where("copies > 1")
    )
    pooled_df = assign(
        LookupTable(duplicates_df, ["draw"]).join(staged_df, "left", ["row"]),
        pool=f"pmod(nvl2(copies, xxhash64(row), draw), {num_pools})",
    )

    def pack_pool(pool: tuple, table: pa.Table) -> pa.Table:
        pieces = table.sort_by([("draw", "ascending"), ("row", "ascending")])[
            "piece"
        ].combine_chunks()
        tokens, loss_tokens = (
            pieces.field(name).fill_null(0).to_numpy()
            for name in ("tokens", "loss_tokens")
        )
        bins = pack_balanced_bins(tokens, loss_tokens, limits)
        packed_order = np.concatenate(bins)
        bin_offsets = counts_to_offsets(list(map(len, bins)))
        token_offsets = counts_to_offsets(tokens[packed_order])
        segment_offsets = token_offsets[:-1] - np.repeat(
            token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)
        )
        segments = pa.StructArray.from_arrays(
            [segment_offsets, pieces.take(packed_order)], ["offset", "piece"]
        )
        return pa.table(
            {
                "sequence_id": pool[0].as_py() + num_pools * np.arange(len(bins)),
                "tokens": np.diff(token_offsets[bin_offsets]),
                "loss_tokens": np.diff(
                    counts_to_offsets(loss_tokens[packed_order])[bin_offsets]
                ),
                "segments": pa.ListArray.from_arrays(bin_offsets, segments),
            }
        )

    numeric_cols = [
        F.expr(f"bigint(NULL) {name}")
        for name in ("sequence_id", "tokens", "loss_tokens")
    ]
    schema_df = staged_df.select(
        *numeric_cols, *named_columns(segments="array(struct(row AS offset, piece))")
    )
    return (
        pooled_df.drop("copies")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema_df.schema.toNullable())
    )


def build_training_rows(
    sequences_df: DataFrame, id_col: str, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Convert packed sequences to the trainer's input format.

    `input_ids` and `loss_mask` are zero-padded to the token limit. `cu_seqlens` holds the segment
    boundaries. `example_ids` (from `id_col`) and `example_offsets` identify each segment's source.
    """
    ids = _concat_binaries("segments.piece.ids")
    mask = _concat_binaries("segments.piece.loss_mask")
    return sequences_df.selectExpr(
        "sequence_id",
        "tokens",
        "loss_tokens",
        f"rpad({ids}, {ID_TYPE.itemsize * limits.tokens}, X'00') AS input_ids",
        f"rpad({mask}, {limits.tokens}, X'00') AS loss_mask",
        "array_append(segments.offset, tokens) AS cu_seqlens",
        f"segments.piece.{quote_identifier(id_col)} AS example_ids",
        "segments.piece.start AS example_offsets",
    )


def pack_balanced_bins(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> list[list[int]]:
    """Run `pack_by_dot_product` up to twice and return the packing with fewer bins.

    The heuristic places the smallest items last, where they exhaust the segment limit of nearly
    empty bins. The second run preassigns those items to the other bins in proportion to each bin's
    unused segments. Single-item bins receive none.
    """
    bins = pack_by_dot_product(tokens, loss_tokens, limits)
    is_small = (
        np.maximum(tokens / limits.tokens, loss_tokens / limits.loss_tokens)
        < 1 / limits.segments
    )
    candidates = [
        item for items in bins if len(items) == limits.segments for item in items
    ]
    free_offsets = counts_to_offsets(
        [limits.segments - len(items) for items in bins[:-1] if len(items) > 1]
    )
    to_move = [item for item in reversed(candidates) if is_small[item]][
        : free_offsets[-1]
    ]
    if not to_move:
        return bins
    initial_bins = (
        to_move[start:end]
        for start, end in pairwise(free_offsets * len(to_move) // free_offsets[-1])
    )
    return min(
        bins,
        pack_by_dot_product(tokens, loss_tokens, limits, [*filter(None, initial_bins)]),
        key=len,
    )


def pack_by_dot_product(
    tokens: np.ndarray,
    loss_tokens: np.ndarray,
    limits: SequenceLimits,
    initial_bins: Sequence[list[int]] = (),
) -> list[list[int]]:
    """Return each bin's item indices in placement order, starting with any from `initial_bins`.

    Demand and remaining capacity are normalized by the limits. Every item uses one segment, so that
    dimension adds a constant to all dot products and only determines when a bin is full. Ties are
    broken by shortest length, then by input order.
    """
    if (tokens > limits.tokens).any() or (loss_tokens > limits.loss_tokens).any():
        raise ValueError(f"A piece does not fit a sequence with {limits}")
    sizes, size_ids = np.unique([tokens, loss_tokens], axis=1, return_inverse=True)
    unassigned = np.setdiff1d(np.arange(len(tokens)), [*chain(*initial_bins)])
    remaining = np.bincount(size_ids[unassigned], minlength=sizes.shape[1])
    queue = unassigned[np.argsort(size_ids[unassigned], kind="stable")]
    end_offsets = np.cumsum(remaining)
    weights = sizes / np.square([[limits.tokens], [limits.loss_tokens]])

    bins: list[list[int]] = []
    while len(candidates := np.flatnonzero(remaining)) or len(bins) < len(initial_bins):
        items = [*initial_bins[len(bins)]] if len(bins) < len(initial_bins) else []
        capacity = [limits.tokens, limits.loss_tokens] - sizes[:, size_ids[items]].sum(
            axis=1
        )
        while len(items) < limits.segments:
            fits = sizes.take(candidates, axis=1) <= capacity[:, None]
            if not len(
                candidates := candidates[
                    fits[0] & fits[1] & (remaining[candidates] > 0)
                ]
            ):
                break
            best = candidates[(capacity @ weights.take(candidates, axis=1)).argmax()]
            items.append(int(queue[end_offsets[best] - remaining[best]]))
            remaining[best] -= 1
            capacity -= sizes[:, best]
        bins.append(items)
    return bins


def _split_at_limits(chunks_df: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split chunks by their running totals so each part belongs to one conversation `piece`."""
    chunks_df = assign(
        chunks_df, before="running_tokens - tokens", loss_before="running_loss - loss"
    )
    token_capacity = f"{limits.tokens} - before % {limits.tokens}"
    loss_capacity = f"IF(bears_loss, {limits.loss_tokens} - loss_before % {limits.loss_tokens}, tokens)"
    split_points = f"array(0L, least({token_capacity}, tokens), least({loss_capacity}, tokens), tokens)"
    parts_df = assign(chunks_df, cuts=f"sort_array({split_points})").selectExpr(
        "*",
        "inline(transform(array(0, 1, 2), n -> (cuts[n], cuts[n + 1]))) AS (skipped, end)",
    )
    last_loss_index = (
        "IF(bears_loss, loss_before + skipped, greatest(loss_before - 1, 0))"
    )
    id_bytes = ID_TYPE.itemsize
    return assign(
        parts_df.where("end > skipped"),
        piece=f"(before + skipped) DIV {limits.tokens} + {last_loss_index} DIV {limits.loss_tokens}",
        start="before + skipped",
        tokens="end - skipped",
        ids=f"substring(ids, int({id_bytes} * skipped) + 1, int({id_bytes} * (end - skipped)))",
        loss_mask="rpad(X'', int(end - skipped), IF(bears_loss, X'01', X'00'))",
    )


def _concat_binaries(binaries: str) -> str:
    return f"aggregate({binaries}, X'', (whole, part) -> concat(whole, part))"
