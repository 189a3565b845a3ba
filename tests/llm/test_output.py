"""Tests for sharding invariants and lossless token packing."""

import base64
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.functions.sql import SEED
from larder.llm import jobs, packing
from larder.llm.sharding import Shard, Topology, place, shard_documents
from larder.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, rows_equal, generate_sentence

SHARDS = [Shard("east", "a", 0), Shard("east", "a", 1, 2), Shard("east", "b", 2, 3)]
SHARDS += [
    Shard("west", "a", 3, 2),
    Shard("west", "a", 4, 5, False),
    Shard("north", "c", 5, 2),
]
property_settings = settings(database=None, deadline=None, derandomize=True)


def run_shard_placement(spark, shards):
    keys_df = spark.range(30_000).toDF("doc_id")
    return place(keys_df, Topology(shards)).toArrow().sort_by("doc_id").to_pandas()


def test_placement_follows_weights_and_only_rebalances_changed_subtrees(spark):
    before = run_shard_placement(spark, SHARDS)
    shares = before.shard.value_counts(normalize=True).to_dict()
    assert shares == pytest.approx({0: 0.1, 1: 0.2, 2: 0.3, 3: 0.2, 5: 0.2}, abs=0.01)

    after = run_shard_placement(spark, [*SHARDS, Shard("west", "d", 6, 2)])
    moved = before.shard != after.shard
    assert set(after.region[moved]) == {"west"}
    assert set(after.shard[moved & (before.region == "west")]) == {6}

    drained = run_shard_placement(
        spark, [replace(SHARDS[0], is_open=False), *SHARDS[1:]]
    )
    assert (before.shard != drained.shard).equals(before.shard == 0)


def spark_hash(*values):
    """Return Spark's xxhash64 of the given byte strings as little-endian bytes."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state.to_bytes(8, "little")


def test_placement_matches_reference_tree_traversal(spark):
    def rendezvous_score(key, path, weight):
        key_hash = spark_hash(str(key).encode(), SEED.to_bytes(4, "little"))
        bits = int.from_bytes(
            spark_hash(key_hash, spark_hash(*map(str.encode, path))), "little"
        )
        return -math.log(((bits >> 12) + 0.5) / 2**52) / weight

    def select_shard(key, shards):
        for depth in (1, 2, 3):
            subtrees = defaultdict(list)
            for shard in shards:
                subtrees[shard.path[:depth]].append(shard)
            shards = subtrees[
                min(
                    subtrees,
                    key=lambda p: rendezvous_score(
                        key, p, sum(s.weight for s in subtrees[p])
                    ),
                )
            ]
        return shards[0].number

    shards = [replace(shard, is_open=True) for shard in SHARDS]
    assert list(run_shard_placement(spark, shards).shard[:2000]) == [
        select_shard(n, shards) for n in range(2000)
    ]


def test_adding_shard_keeps_balance_and_only_moves_keys_to_new_shard(spark):
    placements = [
        run_shard_placement(spark, Topology.uniform(count).shards).shard
        for count in range(1, 12)
    ]
    for new_shard, (before, after) in enumerate(zip(placements, placements[1:]), 1):
        assert set(after[before != after]) == {new_shard}
        assert np.allclose(
            after.value_counts(normalize=True), 1 / (new_shard + 1), atol=0.01
        )


def test_slots_are_contiguous_with_skewed_key(spark):
    docs_df = documents(spark, [(n, "text") for n in range(300)] + EDGE_CASE_ROWS)
    conflicting_df = docs_df.selectExpr("*", "'EU' AS region", "7 AS Slot")
    sharded_df = shard_documents(conflicting_df, Topology(SHARDS), key="source")
    added_columns = ["input_region", "input_slot", "region", "rack", "shard", "slot"]
    assert sharded_df.columns == [*docs_df.columns, *added_columns]
    rows = sharded_df.toPandas()
    assert set(zip(rows.input_region, rows.input_slot)) == {("EU", 7)}
    assert len(rows) == docs_df.count()
    assert set(rows.groupby("source", dropna=False).shard.nunique()) == {1}
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in rows.groupby("shard")
    )


def test_adding_ninth_shard_only_moves_documents_to_new_shard(spark, medium_data):
    texts = pd.read_parquet(f"{medium_data}/documents.parquet")
    rows = jobs.hash_tree_shards(spark, medium_data).toPandas().merge(texts)
    moved = rows[rows.shard != rows.grown_shard]
    assert set(rows.shard) == set(range(8)) and set(moved.grown_shard) == {8}
    assert len(moved) / len(texts) == pytest.approx(1 / 9, abs=0.03)
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]


@pytest.mark.parametrize(
    "shards", [[], [Shard("r", "a", 0, -1)], [Shard("r", "a", 0)] * 2]
)
def test_invalid_topologies_are_rejected(shards):
    with pytest.raises(ValueError):
        Topology(shards)


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer(vocabulary.read_text())


def test_chunked_encoding_matches_whole_text_encoding(vocabulary, tokenizer):
    entries = map(str.split, vocabulary.read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fragments = [
        "It",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\xa0",
        "é",
        "🍲",
        "12",
        ".",
        "<|",
        "|>",
        "\0",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ] + ["<| |>"]
    ids, offsets = tokenizer.encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert list(token_ids) == [
            *reference.encode_ordinary(text),
            tokenizer.end_of_text,
        ]


@property_settings
@given(st.lists(st.integers(1, 16)))
def test_segment_tree_packing_matches_brute_force_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 16), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = packing.best_fit_decreasing(sizes, 16)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


def test_packed_sequences_round_trip_to_original_texts(spark, vocabulary, tokenizer):
    rows = [(n, generate_sentence(n, 1 + n % 70)) for n in range(400)]
    rows += [row[:2] for row in EDGE_CASE_ROWS if row[0] not in (9006, 9007, None)]
    rows += [
        (9006, "twice"),
        (9006, "twice"),
        (9007, "one"),
        (9007, "other"),
        (None, "no id"),
    ]
    docs_df, seq_len = documents(spark, rows), 128
    packed = packing.pack_tokens(
        docs_df, str(vocabulary), seq_len, pack_bytes=100_000
    ).collect()
    repacked_df = packing.pack_tokens(
        docs_df.repartition(7), str(vocabulary), seq_len, pack_bytes=100_000
    )
    assert sorted(packed) == sorted(repacked_df.collect())
    assert len({row.pack for row in packed}) > 1
    assert np.mean([row.n_tokens for row in packed]) > 0.98 * seq_len

    ids = packing.as_matrix([row.input_ids for row in packed], seq_len)
    positions = packing.as_matrix([row.position_ids for row in packed], seq_len)
    segments = defaultdict(list)
    for row, token_ids, position_ids in zip(packed, ids, positions):
        assert set(token_ids[row.n_tokens :]) <= {tokenizer.end_of_text}
        spans = zip(row.cu_seqlens, row.cu_seqlens[1:])
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, spans, strict=True
        ):
            assert list(position_ids[start:end]) == list(range(end - start))
            assert end - start == seq_len or token_ids[end - 1] == tokenizer.end_of_text
            segments[doc_id].append((offset, list(token_ids[start:end])))
    restored = []
    for doc_id, parts in segments.items():
        tokens = np.concatenate([part for _, part in sorted(parts)])
        texts = np.split(tokens, np.flatnonzero(tokens == tokenizer.end_of_text))[:-1]
        restored += [(doc_id, tokenizer.decode(text)) for text in texts]
    assert rows_equal(restored, [(doc_id, text or "") for doc_id, text in rows])


def test_duplicate_rows_are_distributed_across_packs(spark, vocabulary):
    rows = [(n, generate_sentence(n, 20)) for n in range(1000)]
    rows += [(1, generate_sentence(1, 20))] * 1001 + [
        (None, generate_sentence(2, 20))
    ] * 503
    packed_df = packing.pack_tokens(
        documents(spark, rows), str(vocabulary), pack_bytes=60_000
    )
    assignments = packed_df.selectExpr("pack", "explode(doc_ids) AS doc_id").collect()
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    pack_sizes = Counter(row.pack for row in assignments)
    assert len(pack_sizes) > 5 and max(pack_sizes.values()) < 1.25 * len(rows) / len(
        pack_sizes
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_packing_job_writes_sequences(spark, results, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    jobs.token_packing(spark, str(tmp_path), results.folder)
    stored = results.read("packed_tokens").collect()
    assert [row.cu_seqlens for row in stored] == [[0, 1]] * len(rows)


@pytest.mark.parametrize("filler", [" ", "\n", "é", "🍲"])
def test_long_text_without_word_boundaries_round_trips(tokenizer, filler):
    text = f"a{filler * (2_000_000 // len(filler.encode()))}b"
    assert tokenizer.decode(tokenizer.encode(pa.array([text]))[0]) == text
