"""Tests for vector bin packing against a reference heuristic, and for tokenizer round trips.

All conversations are synthetic test data.
"""

import os
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import bin_packing, jobs, token_chunks
from larder.llm.bin_packing import (
    EOS_TOKEN_ID,
    SequenceLimits,
    pack_balanced_bins,
    pack_by_dot_product,
)
from larder.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, rows_equal, generate_sentence

property_settings = settings(database=None, deadline=None, derandomize=True)
TEXT_FRAGMENTS = [
    *"aΣİé́ \t\n\x1c\x85\xa0 '^.1🍲",
    "'s",
    " ^ ",
    "<|endoftext|>",
    "word" * 9,
]


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(token_chunks, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = token_chunks.TokenEncoder(tokenizer.to_str())

    @property_settings
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
            expected = tokenizer.encode(text or "", add_special_tokens=False)
            assert list(ids[start:end]) == expected.ids

    assert_ids_match()


def reference_dot_product_packing(items, capacity):
    pending, bins = dict(enumerate(items)), []
    while pending:
        remaining, current_bin = capacity, []
        while candidates := [
            n for n, item in pending.items() if min(np.subtract(remaining, item)) >= 0
        ]:
            weights = [
                Fraction(int(free), total**2)
                for free, total in zip(remaining, capacity)
            ]
            current_bin.append(
                min(
                    candidates,
                    key=lambda n: (-np.dot(pending[n], weights), pending[n], n),
                )
            )
            remaining = np.subtract(remaining, pending.pop(current_bin[-1]))
        bins.append(current_bin)
    return bins


@property_settings
@given(
    st.lists(st.tuples(st.integers(1, 32), st.integers(0, 16)), min_size=1),
    st.integers(1, 6),
)
def test_dot_product_packing_matches_reference(sizes, max_segments):
    actual = pack_by_dot_product(
        *np.array(sizes).T, SequenceLimits(32, max_segments, 16)
    )
    items = [(tokens, 1, loss_tokens) for tokens, loss_tokens in sizes]
    assert actual == reference_dot_product_packing(items, (32, max_segments, 16))


def test_pairs_examples_with_high_and_low_loss_token_counts():
    tokens = np.full(40, 50)
    loss_tokens = np.repeat([45, 5], 20)
    assert (
        len(pack_by_dot_product(tokens, loss_tokens, SequenceLimits(100, 8, 50))) == 20
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_by_dot_product(tokens, loss_tokens, SequenceLimits(100, 8, 44))


@property_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 5, 9, 15, 16, 29, 32]), min_size=1),
    st.integers(1, 6),
)
def test_balanced_packing_preserves_items_and_limits_without_extra_bins(
    sizes, max_segments
):
    tokens = np.array(sizes * 3)
    limits = SequenceLimits(32, max_segments, 16)
    loss_tokens = tokens // 2 * (np.arange(len(tokens)) % 2)
    bins = pack_balanced_bins(tokens, loss_tokens, limits)
    assert sorted(sum(bins, [])) == list(range(len(tokens)))
    assert all(
        0 < len(b) <= max_segments
        and sum(tokens[b]) <= 32
        and sum(loss_tokens[b]) <= 16
        for b in bins
    )
    assert len(bins) <= len(pack_by_dot_product(tokens, loss_tokens, limits))


@pytest.mark.parametrize("tiny", [1, 12])
def test_balanced_packing_keeps_padding_low_with_many_tiny_examples(tiny):
    typical_lengths = (
        np.random.default_rng(0).lognormal(6, 1, 2700).clip(1, 4096).astype(int)
    )
    tokens = np.append(typical_lengths, np.full(1400, tiny))
    assert tokens.sum() < 0.98 * 4096 * len(
        pack_by_dot_product(tokens, tokens, SequenceLimits())
    )
    assert tokens.sum() > 0.995 * 4096 * len(
        pack_balanced_bins(tokens, tokens, SequenceLimits())
    )


def validate_and_extract_segments(rows, limits):
    """Validate each packed sequence and yield (example ID, offset, token IDs, mask) per segment."""
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        ids = np.frombuffer(row.input_ids, "<u4")
        mask = np.frombuffer(row.loss_mask, np.uint8)
        assert (
            len(ids) == len(mask) == limits.tokens >= row.tokens == row.cu_seqlens[-1]
        )
        assert mask.sum() == row.loss_tokens <= limits.loss_tokens
        assert len(row.example_ids) <= limits.segments and not ids[row.tokens :].any()
        spans = map(slice, row.cu_seqlens, row.cu_seqlens[1:])
        for example_id, offset, span in zip(
            row.example_ids, row.example_offsets, spans, strict=True
        ):
            yield example_id, offset, tuple(ids[span]), tuple(mask[span])


def test_documents_round_trip_and_duplicates_spread_across_pools(spark, ids_of):
    rows = (
        [(n, generate_sentence(n, n)) for n in range(60)]
        + [(99, "same")] * 300
        + EDGE_CASE_ROWS
    )
    rows += [(100, f"far{' ' * 2_000_000}apart")]
    limits = SequenceLimits(128, 6, 128)
    pieces_df = bin_packing.split_documents(
        documents(spark, rows), tokenizer_path(), limits
    )
    pieces_df = pieces_df.selectExpr(
        "*", "1 AS offset", "2 AS pool", "map(3, 3) AS piece", "4 AS row"
    )
    sequences_df = bin_packing.pack_pieces(
        pieces_df, ["doc_id", "start"], limits, pool=200
    )
    packed = bin_packing.build_training_rows(sequences_df, "doc_id", limits).collect()

    expected = [
        (
            doc_id,
            start,
            tuple(ids[start : start + 128]),
            (1,) * len(ids[start : start + 128]),
        )
        for doc_id, ids in ((row[0], ids_of(row[1])) for row in rows)
        for start in range(0, len(ids), 128)
    ]
    assert rows_equal(validate_and_extract_segments(packed, limits), expected)
    num_pools = -(-len(expected) // 200)
    assert (
        len({row.sequence_id % num_pools for row in packed if 99 in row.example_ids})
        == num_pools
        > 3
    )


def test_conversations_preserve_order_and_apply_loss_only_to_assistant_turns(
    spark, ids_of
):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns = [
        (n, t, roles[t], generate_sentence(n + t, n % 7))
        for n in range(30)
        for t in range(n % 5 + 1)
    ]
    turns += [
        (30, t, roles[t % 5], generate_sentence(t, 3 + 90 * (t % 7 == 2)))
        for t in range(60)
    ]
    turns += [(31, 0, "assistant", generate_sentence(1, 80))] * 2
    turns += [
        (32, None, None, None),
        (32, 0, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    turns_df = create_small_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    limits = SequenceLimits(96, 3, 64)
    pieces_df = bin_packing.split_conversations(
        turns_df.repartition(3), tokenizer_path(), limits
    )
    sequences_df = bin_packing.pack_pieces(pieces_df, ["conv_id", "start"], limits)
    packed = bin_packing.build_training_rows(sequences_df, "conv_id", limits).collect()

    expected = defaultdict(list)
    actual = defaultdict(list)
    split_ids = set()
    for conv_id, _, role, text in turns:
        ids = ids_of(f"{role or ''}: {text or ''}")
        expected[conv_id] += [(token, role == "assistant") for token in ids]
    for conv_id, offset, *ids_and_mask in sorted(
        validate_and_extract_segments(packed, limits), key=lambda s: s[1]
    ):
        assert offset == len(actual[conv_id])
        actual[conv_id] += zip(*ids_and_mask)
        split_ids |= {conv_id} if offset else set()
    assert actual == expected
    assert split_ids == {
        c
        for c, tokens in expected.items()
        if len(tokens) > 96 or sum(mask for _, mask in tokens) > 64
    }


def test_packing_plan_covers_all_documents_with_low_padding(spark, medium_data, ids_of):
    plan = jobs.vector_bin_packing(spark, medium_data).toPandas()
    docs = pd.read_parquet(f"{medium_data}/documents.parquet")
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    for group_col, order_col in (("doc_id", "start"), ("sequence_id", "offset")):
        plan = plan.sort_values([group_col, order_col])
        assert (
            plan.groupby(group_col).length.cumsum() - plan.length == plan[order_col]
        ).all()
    assert plan.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in plan.itertuples():
        token_ids = ids_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
    sequence_lengths = plan.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 4096 and sequence_lengths.mean() > 0.99 * 4096
