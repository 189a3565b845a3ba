"""Tests for word hashing, alignment and union-find against Python reference results."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import words
from larder.llm.alignment import GAP, MATCH, MISMATCH, align
from larder.llm.components import connected_components
from larder.runtime import create_small_df
from tests.llm.corpus import tokenize_ascii

TEXT_FRAGMENTS = ["a", "A", "é", "É", " ", "\n", ",", "\x00", "b" * 8, "c" * 17]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)
SEQUENCES = st.lists(st.integers(2, 5), min_size=1, max_size=12)
property_settings = settings(database=None, deadline=None, derandomize=True)


@property_settings
@given(TEXTS, st.integers(1, 3))
def test_hashes_match_iff_ngrams_match(texts, ngram_size):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    for separators, pattern in [
        (words.WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (words.NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]:
        tokenized = [tokenize_ascii(text, pattern) for text in texts]
        ngrams = [
            list(zip(*(tokens[start:] for start in range(ngram_size))))
            for tokens in tokenized
        ]
        hashed = words.words(column, separators).ngrams(ngram_size)
        assert list(hashed.counts) == list(map(len, ngrams))
        pairs = set(zip(sum(ngrams, []), hashed.values))
        assert len(pairs) == len(set(sum(ngrams, []))) == len(set(hashed.values))


def test_batch_slicing_keeps_texts_intact(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["abc", None, "d" * 35, "", "efgh", "ijkl", "m"]
    slices = list(words.slice_text_batches([pa.record_batch({"text": texts})]))
    assert len(slices) > 2
    assert sum((batch["text"].to_pylist() for batch in slices), []) == texts


def test_lowercasing_handles_invalid_utf8():
    invalid_utf8 = pa.array([b"\xff\xc3\x89T\xc3", None]).view(pa.string())
    assert words.lowercase_texts(invalid_utf8)[0].as_py() == "\ufffdét\ufffd"


def smith_waterman(pattern, passage):
    scores = np.zeros((len(pattern) + 1, len(passage) + 1), int)
    for i, x in enumerate(pattern, 1):
        for j, y in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (MATCH if x == y else MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


@property_settings
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1))
def test_alignment_scores_and_spans_match_smith_waterman(pairs):
    for (pattern, passage), (score, first, last) in zip(pairs, align(*zip(*pairs))):
        assert score == smith_waterman(pattern, passage)
        assert score == smith_waterman(pattern, passage[first : last + 1])


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    shuffled = random.Random(0).sample(range(-20, 20), 40)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(100, 120))]
    edges += [(300, n) for n in range(200, 230)] + [(400, 400), (300, 200)]
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(range(101, 121), 100)
    assert actual == expected | dict.fromkeys([*range(201, 230), 300], 200)
