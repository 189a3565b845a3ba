"""Tests for benchmark contamination and license detection on synthetic documents."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from larder.llm import decontamination, jobs
from larder.llm.alignment import MATCH, align
from larder.llm.decontamination import MatchConfig, flag_contamination
from larder.llm.license_templates import NOTICES
from larder.llm.licenses import find_license_spans
from larder.runtime import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    tokenize_ascii,
    documents,
    generate_words,
    rows_equal,
    generate_sentence,
)

ITEM = generate_words(1, 40)
OTHER_ITEM = generate_words(2, 60)
PREAMBLE = generate_sentence(3, 14)
BENCHMARK_ITEMS = [
    (1, " ".join(ITEM)),
    (2, " ".join(OTHER_ITEM)),
    (3, f"{PREAMBLE} {generate_sentence(4, 40)}"),
]
BENCHMARK_ITEMS += [
    (7, " ".join(ITEM)),
    (4, "zen ka wulo pri"),
    (5, "quux frob"),
    (8, "Xyzzy!"),
]
BENCHMARK_ITEMS += [(6, None), (None, "")]


def pad_with_random_words(seed, *words):
    return " ".join(
        [*generate_words(1000 + seed, 25), *words, *generate_words(2000 + seed, 25)]
    )


@pytest.fixture(scope="module")
def items(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.fixture(scope="module")
def judged(spark, items):
    edited = ["other" if i % 6 == 5 else word for i, word in enumerate(ITEM)]
    rows = [
        (0, pad_with_random_words(0, *ITEM)),
        (1, pad_with_random_words(1, ",\n".join(ITEM).upper())),
        (2, pad_with_random_words(2, *edited)),
        (
            3,
            pad_with_random_words(
                3, *ITEM[:10], "so", "to", "say", *ITEM[10:25], *ITEM[27:]
            ),
        ),
        (4, pad_with_random_words(4, *OTHER_ITEM[20:33])),
        (5, f"{LONG_TEXT} {' '.join(OTHER_ITEM)} {' '.join(ITEM[:30])}"),
        (6, pad_with_random_words(6, "Zen, ka: wulo pri!")),
        (7, pad_with_random_words(7, "quux frob")),
        (8, "xyzzy"),
        (10, pad_with_random_words(10, *OTHER_ITEM[20:30])),
        (11, pad_with_random_words(11, *ITEM[::-1])),
        (12, pad_with_random_words(12, "zen ka wulo other quux ka frob")),
    ]
    rows += [(n, pad_with_random_words(n, *ITEM)) for n in range(100, 140)]
    rows += [(n, pad_with_random_words(n, PREAMBLE)) for n in range(200, 240)]
    lenient_config = MatchConfig(rare_documents=5, stock_similarity=0.5)
    result_df = flag_contamination(
        documents(spark, rows + EDGE_CASE_ROWS), items, lenient_config
    )
    assert result_df.count() == len(rows + EDGE_CASE_ROWS)
    return {row.doc_id: row for row in result_df.where("contaminated").collect()}


def test_flags_copies_regardless_of_frequency_but_ignores_common_preamble(judged):
    assert set(judged) == {*range(9), *range(100, 140)}


def test_matches_report_similarity_and_position(judged):
    assert judged[0][2:] == judged[1][2:] == (1, 1, 1.0, 25, 64)
    assert judged[2].similarity == (2 * 34 - 6) / 80
    assert judged[3][4:] == ((2 * 38 - 5) / 80, 25, 65)
    assert judged[5][2:] == (2, 2, 1.0, 20_000, 20_059)


def test_detects_edited_and_partial_leaks_in_thousands_of_documents(spark, items):
    edited = ["other" if i % 5 == 4 else word for i, word in enumerate(ITEM)]
    leaks = [(edited, 1, 57 / 80, 39), (OTHER_ITEM[20:36], 2, 32 / 120, 16)]
    rows, expected = [], []
    for leak, item_id, similarity, length in leaks:
        # Generate 1,000 exact duplicates, then 1,000 documents that share only the leaked text.
        for seed in [0] * 1000 + list(range(1000)):
            start = 25 + seed % 90
            expected.append(
                (len(rows), True, 1, item_id, similarity, start, start + length - 1)
            )
            rows.append(
                (len(rows), " ".join([f"a{seed}"] * start + leak + [f"b{seed}"] * 25))
            )
    assert rows_equal(
        flag_contamination(documents(spark, rows), items).collect(), expected
    )


def test_common_phrases_are_not_flagged_by_default(spark):
    long_item = " ".join(
        [generate_sentence(20, 100), PREAMBLE, generate_sentence(21, 100)]
    )
    items = create_small_df(
        spark, [(1, long_item), (2, "yes sir")], "item_id bigint, text string"
    )
    rows = [(n, pad_with_random_words(n, PREAMBLE, "yes sir")) for n in range(500)] + [
        (500, long_item)
    ]
    contaminated_df = flag_contamination(documents(spark, rows), items).where(
        "contaminated"
    )
    assert [row.doc_id for row in contaminated_df.collect()] == [500]


def test_rare_seeds_achieve_high_recall_against_exhaustive_alignment(
    spark, monkeypatch
):
    rng = random.Random(0)

    def sample_words(count):
        """Sample word IDs from a heavy-tailed distribution, so some bigrams are very common."""
        return [2 + int(rng.paretovariate(0.25)) % 5000 for _ in range(count)]

    def apply_random_edits(item, rate):
        edits = [
            rng.choice([[], sample_words(1), [word, *sample_words(1)]]) for word in item
        ]
        return sum((e if rng.random() < rate else [w] for w, e in zip(item, edits)), [])

    items = [sample_words(rng.choice([20, 40, 60])) for _ in range(25)]
    leaks = [
        apply_random_edits(items[n % 25], rng.uniform(0.15, 0.6)) for n in range(200)
    ]
    leaks += [
        [7000 + n if n % 3 == 2 else word for n, word in enumerate(item)]
        for item in items
    ]
    texts = [sample_words(30) + leak + sample_words(30) for leak in leaks]
    scores = align(*zip(*((item, text) for text in texts for item in items)))[:, 0]
    min_scores = [MATCH * min(len(item) / 2, 13) for item in items]
    expected = set(zip(*np.nonzero(scores.reshape(len(texts), -1) >= min_scores)))

    hits, find_hits = [], decontamination._hits
    monkeypatch.setattr(
        decontamination, "_hits", lambda *args: hits.append(find_hits(*args)) or hits[0]
    )
    texts += [sample_words(2000) for _ in range(300)]
    doc_rows, item_rows = (
        [(n, " ".join(map(str, t))) for n, t in enumerate(e)] for e in (texts, items)
    )
    benchmark_df = create_small_df(spark, item_rows, "item_id bigint, text string")
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, doc_rows), benchmark_df
    )
    actual = {
        (row.doc.id, row.item_id)
        for row in matches_df.collect()
        if row.doc.id < len(leaks)
    }

    assert len(expected) > 150 and actual <= expected
    assert len(actual) >= 0.95 * len(expected)

    frequencies = Counter(bigram for text in texts for bigram in pairwise(text))
    max_frequency = max(
        frequencies[bigram] for item in items for bigram in pairwise(item)
    )
    [(max_hits,)] = hits[0].groupBy("gram").count().selectExpr("max(count)").collect()
    assert max_hits < 2 * MatchConfig().rare_passages < max_frequency / 5


def test_ignores_shared_boilerplate_but_matches_near_duplicate_items(
    spark, no_broadcast
):
    prefixed_items = [
        (n, f"{PREAMBLE} {generate_sentence(300 + n, 40)}") for n in range(30)
    ]
    near_duplicates = [(n, " ".join([*ITEM, str(n)])) for n in range(30, 60)]
    items = create_small_df(
        spark, prefixed_items + near_duplicates, "item_id bigint, text string"
    )
    rows = [
        (0, pad_with_random_words(0, PREAMBLE)),
        (1, pad_with_random_words(1, prefixed_items[7][1])),
        (2, pad_with_random_words(2, *ITEM)),
    ]
    result_df = flag_contamination(documents(spark, rows), items).select(
        "doc_id", "n_items", "item_id"
    )
    assert rows_equal(result_df.collect(), [(0, 0, None), (1, 1, 7), (2, 30, 30)])


def test_empty_benchmark_flags_no_documents(spark, items, no_broadcast):
    actual = flag_contamination(
        documents(spark, EDGE_CASE_ROWS), items.where("false")
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(EDGE_CASE_ROWS)


def test_license_name_counts_match_brute_force(spark, tmp_path):
    texts = [
        "MIT License",
        "mit license mit-LICENSE mit mit license license",
        "general public\nlicense; Apache_License",
        "submit license, mit licenses, émit license, general public x license, general license",
        f"{LONG_TEXT} the GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[2]),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.license_scan(spark, str(tmp_path)).collect()

    labels_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text in rows:
        words = tokenize_ascii(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        matches = {
            start: label
            for start in range(len(words))
            for name, label in labels_by_name.items()
            if words[start : start + len(name.split())] == name.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *match_bounds, labels))
    assert rows_equal([row[:6] for row in actual], expected)
    by_doc_id = {row.doc_id: (row.labels, row.score) for row in actual}
    assert by_doc_id[3] == by_doc_id[9001] == ("", 0)
    assert (by_doc_id[4], by_doc_id[5]) == (
        ("gpl,lgpl", 1),
        ("all-rights-reserved,cc-by-nc", 1),
    )


def test_detects_edited_notices_across_alignment_diagonals(spark, no_broadcast):
    mit_words = tokenize_ascii(NOTICES[0].text, r"[a-z]+")
    rows = [
        (
            0,
            pad_with_random_words(
                0, *mit_words[:10], "for", "ever", *mit_words[10:30], *mit_words[31:]
            ),
        ),
        (1, pad_with_random_words(1, *mit_words, *mit_words)),
        (2, pad_with_random_words(2, *mit_words[:15])),
        (
            3,
            pad_with_random_words(
                3, *mit_words[25:], *generate_words(5, 40), *mit_words[:25]
            ),
        ),
        (4, NOTICES[3].text),
    ]
    spans_df = find_license_spans(documents(spark, rows)).where("NOT nested")
    length = len(mit_words)
    actual = spans_df.select(
        "doc.id", "label", "first_word", "last_word", "score"
    ).collect()
    assert sorted(actual) == [
        (0, "mit", 25, 25 + length, (2 * (length - 1) - 3) / (2 * length)),
        (1, "mit", 25, 24 + length, 1),
        (1, "mit", 25 + length, 24 + 2 * length, 1),
        (4, "lgpl", 0, 24, 1),
    ]
