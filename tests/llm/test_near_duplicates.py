"""Tests for the Jaccard join and line deduplication against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest

from larder.functions.sql import named_columns
from larder.llm import jaccard, jobs, jobs_sql, linking
from larder.llm.lines import LshConfig, dedup_lines
from larder.runtime import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    tokenize_ascii,
    documents,
    find_connected_components,
    generate_words,
    rows_equal,
    generate_sentence,
)
from tests.support import assert_same_rows, connect_duckdb


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice([[], ["ka"], [f"new{rng.random()}"]])
    return edited


@pytest.fixture(scope="module")
def rows():
    """Return clusters above and below the threshold, a transitive chain and shared-prefix texts."""
    rng = random.Random(1)
    chain_words = generate_words(2, 400)
    texts = [
        apply_random_edits(generate_words(1, 120), rng.randrange(6), rng)
        for _ in range(90)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [generate_words(3, 60) + generate_words(100 + n, n) for n in range(20)]
    # Sharing 8 of 10 shingles just meets the 0.8 threshold; 7 of 9 does not.
    texts += [
        generate_words(4, 14),
        generate_words(4, 14)[:12],
        generate_words(5, 13),
        generate_words(5, 13)[:11],
    ]
    texts += [
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["words", "two"],
        ["É"],
        ["é"],
        ["la"] * 50,
    ]
    rng.shuffle(texts)
    long_near_duplicate = (9500, LONG_TEXT.replace("\n", " and "))
    return [
        *enumerate(map(" ".join, texts)),
        long_near_duplicate,
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = tokenize_ascii(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    roots = find_connected_components(shingle_sets, threshold_percent)
    root_doc_pairs = [
        (root, doc_id) for root, (doc_id, _) in zip(roots, rows) if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_doc_pairs, reverse=True))
    return [
        (row[0], len(shingles), min_id_by_root.get(root))
        for row, shingles, root in zip(rows, shingle_sets, roots)
    ]


@pytest.mark.parametrize("percent", [80, 55])
def test_components_match_brute_force(spark, rows, percent, monkeypatch, request):
    if percent == 55:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(linking, "ENTRIES_PER_LANE", 3)
    components_df = jaccard.near_duplicate_components(
        documents(spark, rows), percent / 100
    )
    assert rows_equal(
        components_df.collect(), brute_force_near_duplicates(rows, percent)
    )


def test_jaccard_job_matches_reference_sql(spark, small_data):
    connection = connect_duckdb(small_data)
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = connection.sql(jobs_sql.JACCARD_JOIN_SQL).to_arrow_table()
    assert_same_rows(jobs.jaccard_join(spark, small_data).toArrow(), expected)


def test_verifies_under_one_percent_of_pairs_in_large_cluster(spark, monkeypatch):
    pair_counts = []
    original_verify = linking._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    rng = random.Random(2)
    cluster_rows = [
        (n, " ".join(apply_random_edits(generate_words(1, 150), n % 3, rng)))
        for n in range(1500)
    ]
    components_df = jaccard.near_duplicate_components(documents(spark, cluster_rows))
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(pair_counts) < math.comb(len(cluster_rows), 2) / 100


def test_dedup_keeps_one_line_per_cluster(spark):
    rng = random.Random(3)
    chain_words = generate_words(6, 200)
    lines = [
        " ".join(apply_random_edits(generate_words(n % 5, 50), rng.randrange(5), rng))
        for n in range(100)
    ]
    lines += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 3)]
    lines += [
        "ok",
        "ok",
        "OK",
        "",
        "",
        " \t",
        "=" * 40,
        "=" * 70,
        "🍲" * 9 + "a",
        "🍲" * 9 + "b",
    ]
    lines += [generate_sentence(200 + n, 12) for n in range(30)]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::20])) for n in range(20)]
    rows += [
        (9500, LONG_TEXT.replace("\n", " and\n")),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]

    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    lines_by_row = {
        row: [] if row[1] is None else row[1].split("\n") for row in distinct_rows
    }
    occurrences = [
        (row, n, line)
        for row in lines_by_row
        for n, line in enumerate(lines_by_row[row])
        if line.strip()
    ]
    shingle_sets = [
        {line[i : i + 10] for i in range(max(len(line) - 9, 1))}
        for *_, line in occurrences
    ]
    duplicates = {
        occurrences[n][:2]
        for n, root in enumerate(find_connected_components(shingle_sets))
        if root != n
    }
    expected = []
    for row in rows:
        retained_lines = [
            line
            for n, line in enumerate(lines_by_row[row])
            if (row, n) not in duplicates
        ]
        counts = len(lines_by_row[row]), len(lines_by_row[row]) - len(retained_lines)
        expected.append((row[0], row[1] and "\n".join(retained_lines), *counts))

    docs_df = documents(spark, rows)
    deduped_df = dedup_lines(docs_df.selectExpr("*", "0 AS n_lines"))
    assert deduped_df.columns == [
        *docs_df.columns,
        "input_n_lines",
        "n_lines",
        "n_removed",
    ]
    assert 100 < len(duplicates) < 150
    assert rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect(), expected
    )


def test_default_lsh_recall_exceeds_99_percent_at_threshold():
    assert LshConfig().recall(0.8) > 0.99


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of posting pairs compared in each run of the cross-component join."""
    counts = []
    original_pairs_across = linking._pairs_across

    def pairs_across_spy(postings_df, sketches, link_condition):
        bucket_counts_df = postings_df.groupBy("bucket").agg(
            *named_columns(leading="count_if(leads)", others="count_if(NOT leads)")
        )
        counts.append(
            bucket_counts_df.selectExpr(
                "sum(leading * ((leading - 1) / 2 + others))"
            ).first()[0]
        )
        return original_pairs_across(postings_df, sketches, link_condition)

    monkeypatch.setattr(linking, "_pairs_across", pairs_across_spy)
    return counts


def test_comparisons_scale_linearly_for_templated_documents(spark, comparisons):
    template = generate_words(1, 170)
    for count in (200, 1000):
        # Any two variants fall below the similarity threshold, but each matches the bare template.
        variants = [
            (n, " ".join(template + [f"{n}-{k}" for k in range(30)]))
            for n in range(count)
        ]
        dissimilar = [(-2, " ".join(template[:150] + generate_words(2, 20)))]
        rows = [(-1, " ".join(template)), *variants, *dissimilar]
        actual = jaccard.near_duplicate_components(documents(spark, rows)).collect()
        assert {row.doc_id for row in actual if row.component_id != -1} == {-2}
    assert comparisons[1] <= 6 * comparisons[0]


def test_finds_near_duplicates_of_templated_lines_with_few_comparisons(
    spark, comparisons
):
    rng = random.Random(4)

    def generate_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    def compute_jaccard(*lines):
        x, y = ({line[i : i + 10] for i in range(len(line) - 9)} for line in lines)
        return len(x & y) / len(x | y)

    template = "Thank you for your order. Please keep this number for any questions you may have: "
    for count in (1000, 4000):
        lines = [template + generate_letters(22) for _ in range(count)] + [
            generate_letters(104) for _ in range(200)
        ]
        originals = lines[:200] + lines[-200:]
        near_duplicates = [
            line[:-9] + generate_letters(9).upper() for line in originals
        ]
        assert all(
            0.8 <= compute_jaccard(*pair) <= 0.85
            for pair in zip(originals, near_duplicates)
        )
        deduped_df = dedup_lines(
            documents(spark, enumerate(lines + near_duplicates))
        ).where("n_removed > 0")
        removed = np.array([row.doc_id for row in deduped_df.collect()]) - len(lines)
        assert removed.min() >= 0
        assert sum(removed < 200) >= 0.9 * 200 and sum(removed >= 200) >= 0.98 * 200
    assert comparisons[1] <= 6 * comparisons[0]


def test_finds_all_matches_in_skewed_bucket(spark, comparisons):
    rng = random.Random(5)

    def generate_elements(count):
        return [rng.getrandbits(63) for _ in range(count)]

    # Matching pairs share 80 of 100 elements; any other two sets from the template share 79 of 101.
    template, rows = generate_elements(79), []
    for pair_id in range(300):
        common = template + generate_elements(1)
        rows += [
            (2 * pair_id + n, common + generate_elements(10), [0]) for n in range(2)
        ]
    # Add a small bucket whose highest-centrality set matches neither of the other two.
    common = generate_elements(80)
    rows += [(600 + n, common + generate_elements(10), [1]) for n in range(2)] + [
        (602, generate_elements(90), [1])
    ]
    df = create_small_df(
        spark, rows, "id bigint, content array<bigint>, buckets array<bigint>"
    )
    groups_df = df.selectExpr(
        "id AS group", "1L AS members", "id AS centrality", "buckets"
    )
    sets = linking.SetTable(df.selectExpr("id", "id AS group", "content"))
    roots_df = linking.find_similar_components(
        groups_df, sets, linking.threshold_to_fraction(0.8), "true", 32
    )
    assert sorted(roots_df.collect()) == [(n + 1, n) for n in range(0, 602, 2)]
    assert comparisons[0] <= len(rows)
