"""Tests for periodic run detection against a brute-force search over all periods."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.periodicity import RunThresholds, collapse_runs, find_runs
from larder.llm.suffixes import SuffixArray, WaveletTree
from tests.llm.corpus import EDGE_CASE_ROWS, documents, rows_equal, generate_sentence

property_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=200
)


def brute_force_periodic_runs(words, thresholds=RunThresholds()):
    """Return (start, length, period) for each run by comparing words at every candidate period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // thresholds.repeats + 1):
        edges = np.diff(
            np.concatenate([[False], symbols[period:] == symbols[:-period], [False]])
        )
        starts, ends = np.flatnonzero(edges).reshape(-1, 2).T
        lengths = ends + period - starts
        is_run = lengths >= max(thresholds.words, thresholds.repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def remove_repetitions(words, runs):
    removed_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in removed_indices]


def generate_nested_repeats(rng, depth):
    """Generate randomly truncated nested repeats, so that blocks recur with short periods."""
    if not depth:
        return [rng.randrange(3)]
    inner = [
        generate_nested_repeats(rng, rng.randrange(depth))
        for _ in range(rng.randint(1, 3))
    ]
    unit = sum(inner, [])
    repeated = unit * rng.choice([1, 3, 4, 5, 12])
    return (
        repeated[rng.randrange(len(unit)) : len(repeated) - rng.randrange(len(unit))]
        or unit
    )


@property_settings
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.data())
def test_suffix_order_and_range_successors(symbols, data):
    size = len(symbols)
    order = SuffixArray(np.array(symbols)).order
    assert list(order) == sorted(range(size), key=lambda start: symbols[start:])
    first, end = sorted(data.draw(st.integers(0, size)) for _ in range(2))
    lower_bounds = np.arange(size + 3)
    actual = WaveletTree(order, size).successor(
        lower_bounds * 0 + first, lower_bounds * 0 + end, lower_bounds
    )
    values = order[first:end]
    assert list(actual) == [
        values[values >= bound].min(initial=size) for bound in lower_bounds
    ]


@pytest.mark.parametrize(
    "rule", [RunThresholds(), RunThresholds(1), RunThresholds(7), RunThresholds(13, 4)]
)
def test_find_runs_matches_brute_force(rule):
    rng, run_count = random.Random(rule.words), 0
    for _ in range(250):
        symbols = generate_nested_repeats(rng, 4)[:700]
        runs = list(map(tuple, find_runs(np.array(symbols), rule).tolist()))
        assert runs == brute_force_periodic_runs(symbols, rule)
        run_count += len(runs)
    assert run_count > 300


@pytest.mark.parametrize("period", [8, 9, 15, 16, 17, 31, 33, 64])
def test_finds_three_repeats_of_near_constant_pattern_at_any_offset(period):
    for marker_index in range(0, period, 3):
        unit = [int(i == marker_index) for i in range(period)]
        for offset in range(0, period, 2):
            symbols = [*range(2, offset + 2), *unit * 3]
            assert [offset, 3 * period, period] in find_runs(np.array(symbols)).tolist()


def test_collapse_runs_only_removes_repeats_after_first_period(spark):
    phrase = "Buy  now!\n"
    rows = [
        (1, f" é {phrase * 12}\tend\n"),
        (2, "ha " * 23),
        (3, "ha " * 23),
        (4, "ha Ha " * 6 + "ha " * 12),
        (5, f"{generate_sentence(1, 50)} {(generate_sentence(2, 700) + ' ') * 3}"),
        (6, ("a " * 30 + "b ") * 4),
        (6, ("a " * 30 + "b ") * 4),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "7 AS Runs", "8 AS found")
    actual = collapse_runs(docs_df).collect()

    def compute_expected(text):
        words = (text or "").encode().split()
        runs = brute_force_periodic_runs(words)
        return len(words), tuple(runs), tuple(remove_repetitions(words, runs))

    assert rows_equal(
        [
            (r.doc_id, r.n_words, (*r.runs,), (*(r.text or "").encode().split(),))
            for r in actual
        ],
        [(doc_id, *compute_expected(text)) for doc_id, text in rows],
    )
    assert [row.text for row in actual if row.doc_id == 1] == [f" é {phrase}\tend\n"]
    unchanged_rows = [row for row in rows if row[0] not in (1, 5, 6)]
    assert rows_equal([row[:2] for row in actual if not row.runs], unchanged_rows)
    assert {(row.input_runs, row.found, row["a.b"]) for row in actual} == {(7, 8, "x")}


def test_handles_long_runs_empty_input_and_invalid_thresholds(spark):
    [row] = collapse_runs(documents(spark, [(1, "to and fro " * 200_000)])).collect()
    assert (row.text, row.runs) == ("to and fro ", [(0, 600_000, 3)])
    assert collapse_runs(documents(spark, [(1, None)])).first().runs == []
    assert collapse_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="three periods"):
        RunThresholds(repeats=2)
