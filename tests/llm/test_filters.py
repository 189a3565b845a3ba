"""Tests for the URL and toxicity models on held-out rows. All URLs and insults are synthetic."""

import functools
import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from larder.llm import jobs, toxicity, urls
from larder.llm.kneser_ney import DISCOUNT, G_TEST_THRESHOLD
from larder.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    rows_equal,
    generate_sentence,
)
from tests.support import compute_f1, compute_roc_auc


def pages(spark, page_urls):
    df = create_small_df(spark, enumerate(page_urls), "page_id bigint, url string")
    return df.selectExpr("*", "'x' AS host", "'x' AS verdict", "'x' AS suffix")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://77.b.example.com/": (
            "77.b.example.com",
            "/",
            "77.b.example.com/",
            "block",
        ),
        "http://anexample.com/en/": ("anexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/\n?to=http://a.com/": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://a.com?x=/en/": ("a.com", "", None, "allow"),
        "http://a.com:80/"
        + "a" * 50_000: ("a.com:80", "/" + "a" * 50_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = urls.fit_url_model(urls.derive_weak_labels(pages(spark, [])))
    duplicated_df = pages(spark, expected).union(pages(spark, expected))
    blocklist_df = spark.range(100_000).selectExpr(
        "'block'", "concat(id, '.b.example.com')", "'/'"
    )
    rules_df = urls.build_rule_table(spark, jobs.URL_RULES).union(blocklist_df)
    actual = urls.filter_urls(duplicated_df, untrained_model, rules_df).collect()
    expected_rows = [(page_id, *row) for page_id, row in enumerate(expected.values())]
    assert rows_equal([row[:5] for row in actual], 2 * expected_rows)
    assert urls.filter_urls(pages(spark, []), untrained_model).isEmpty()

    features_df = untrained_model.features(
        urls.parse_urls(pages(spark, ["aabc", "a://b1.c/d/e.f?g=1&h"]))
    )
    short_row, full_row = features_df.orderBy("url_length").collect()
    assert short_row.entropy == 1.5
    assert (
        full_row.path_depth,
        full_row.parameters,
        full_row.digit_ratio,
        full_row.suffix,
    ) == (2, 2, 0.1, "c")


def test_sql_trees_match_spark_ml_and_detect_spam_on_unseen_hosts(spark, monkeypatch):
    rng = random.Random(0)
    fitted_models = []
    original_as_sql = urls._as_sql
    monkeypatch.setattr(
        urls,
        "_as_sql",
        lambda *args: fitted_models.append(args[1]) or original_as_sql(*args),
    )

    def generate_url(is_spam):
        host = "".join(rng.choices("abcdefgh", k=8))
        path = "news/today"
        suffix = rng.choice(["test", "example"])
        spam_type = rng.randrange(3) if is_spam else None
        if spam_type == 0:
            host = f"{host[:3]}-{rng.randrange(1000, 9999)}"
        elif spam_type == 1:
            path = "go?a&b&c&d"
        elif spam_type == 2:
            suffix = "invalid"
        return f"https://{host}.{suffix}/{path}"

    labelled = [(generate_url(n % 4 == 0), n % 4 == 0) for n in range(800)] + [
        ("x", None),
        (None, True),
    ]
    train_df = create_small_df(spark, labelled, "url string, blocked boolean")
    model = urls.fit_url_model(train_df, trees=5, max_examples=500)
    held_out_df = pages(spark, [generate_url(n % 2) for n in range(200)])
    predictions = urls.filter_urls(held_out_df, model).toPandas().sort_values("page_id")
    assert not set(predictions.host) & {url.split("/")[2] for url, _ in labelled[:800]}
    assert compute_f1(predictions.page_id % 2, predictions.verdict == "block") >= 0.97

    features_df = model.features(urls.parse_urls(held_out_df, "page_id")).orderBy(
        "page_id"
    )
    vectors = map(Vectors.dense, features_df.select(*urls.FEATURES).collect())
    assert np.allclose(
        predictions.block_score,
        [fitted_models[0].predictProbability(v)[1] for v in vectors],
    )


def test_url_job_blocks_unwanted_hosts_without_matching_rule(spark, large_data):
    predictions = jobs.url_filter(spark, large_data).where("rule IS NULL").toPandas()
    is_unwanted = predictions.host.str.contains("|".join(urls.UNWANTED_WORDS))
    assert (
        is_unwanted.any()
        and compute_f1(is_unwanted, predictions.verdict == "block") >= 0.95
    )


def reference_bigram_models(examples):
    """Return a function computing P_c(w | v) from full in-memory counts, including the pooled model."""
    bigram_counts = defaultdict(lambda: np.zeros(2))
    unigram_counts = defaultdict(lambda: np.zeros(2))
    doc_counts = [0, 0]
    for words, label in examples:
        doc_counts[label] += 1
        for bigram in set(zip(["$", *words], [*words, "$"])):
            bigram_counts[bigram][label] += 1
        for word in {*words, "$"}:
            unigram_counts[word][label] += 1
    class_shares = sum(bigram_counts.values()) / sum(bigram_counts.values()).sum()

    def is_significant(counts):
        toxic_share = np.clip(
            counts[1] / counts.sum(),
            *sorted([doc_counts[1] / sum(doc_counts), class_shares[1]]),
        )
        expected = counts.sum() * np.array([1 - toxic_share, toxic_share])
        return (
            2 * sum(n * math.log(n / e) for n, e in zip(counts, expected) if n)
            >= G_TEST_THRESHOLD
        )

    significant = {
        bigram: counts
        for bigram, counts in bigram_counts.items()
        if is_significant(counts)
    }
    lifts = {}
    for word in filter(
        lambda word: is_significant(unigram_counts[word]), unigram_counts
    ):
        suffix_counts = sum(
            counts for bigram, counts in bigram_counts.items() if bigram[1] == word
        )
        lifts[word] = (suffix_counts / class_shares + 1) / (suffix_counts.sum() + 1)
    continuations = Counter(second for _, second in bigram_counts) + Counter(["?"])
    mass = sum(
        count * lifts.get(word, np.ones(2)) for word, count in continuations.items()
    )
    pooled_mass = sum(
        count for word, count in continuations.items() if word not in lifts
    )

    @functools.cache
    def get_next_word_probs(v):
        successors = {
            w: counts for (first, w), counts in bigram_counts.items() if first == v
        }
        context_counts = sum(successors.values()) + 1
        direct = {
            w: (significant[v, w] - DISCOUNT).clip(0) / context_counts
            for w in successors
            if (v, w) in significant
        }
        pooled = {
            w: n.sum()
            for w, n in successors.items()
            if w not in direct and w not in lifts
        }
        reserved_mass = DISCOUNT * len(pooled) + 1
        total = sum(pooled.values()) + 1

        def get_lower_order_prob(w):
            if w in lifts:
                return lifts[w] * continuations[w] / mass
            discounted = max(pooled.get(w, 0) - DISCOUNT, 0)
            return (
                (discounted + reserved_mass * continuations[w] / pooled_mass)
                / total
                * pooled_mass
                / mass
            )

        backoff = 1 - sum(direct.values())
        return {
            w: direct.get(w, 0) + backoff * get_lower_order_prob(w)
            for w in continuations
        }

    assert significant and lifts
    return get_next_word_probs


def test_log_ratios_match_normalised_reference_models(spark):
    def generate_tokens(doc_id):
        rng = random.Random(doc_id)
        filler = [
            f"w{int(rng.paretovariate(0.4)) % 300}" for _ in range(rng.randint(20, 50))
        ]
        toxic_tokens = (
            [["red", "cap"], [f"gr{doc_id % 3}"]][doc_id % 2] if doc_id % 5 == 0 else []
        )
        return [
            *filler[:9],
            *toxic_tokens,
            *filler[9:],
            *rng.sample(["cap", "ka", "red"], 1),
        ]

    rows = [(n, " ".join(generate_tokens(n))) for n in range(500)] + [
        (500, "new gr0 words")
    ]
    labels_df = create_small_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], "doc_id long, toxic int"
    )
    docs_df = documents(spark, rows)
    scores_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df)
    ).orderBy("doc_id")

    get_probs = reference_bigram_models(
        [(generate_tokens(n), int(n % 5 == 0)) for n in range(400)]
    )
    for context in ("$", "w1", "red", "gr1", "new"):
        assert sum(get_probs(context).values()) == pytest.approx([1, 1])
    for (_, text), actual in zip(rows, scores_df.collect(), strict=True):
        bigrams = zip(["$", *text.split()], [*text.split(), "$"])
        clean_log_prob, toxic_log_prob = np.log(
            [get_probs(v).get(w, get_probs(v)["?"]) for v, w in bigrams]
        ).mean(axis=0)
        assert actual.log_ratio == pytest.approx(
            toxic_log_prob - clean_log_prob, abs=1e-7
        )


@pytest.mark.parametrize("footer_words", [60, 400])
def test_shared_footer_causes_no_false_negatives_or_positives(spark, footer_words):
    def generate_text(doc_id):
        insults = [f"grumb{doc_id % 7}", "wobbler"] * (doc_id % 4 == 0)
        return " ".join(
            [
                generate_sentence(doc_id, 20),
                *insults,
                generate_sentence(-1, footer_words),
            ]
        )

    docs_df = documents(spark, [(n, generate_text(n)) for n in range(2, 1500)])
    labels_df = spark.range(1200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(2, 1500) if n % 4
    }


def test_learns_insults_despite_many_toxic_near_duplicates(spark):
    def generate_text(doc_id):
        insults = [f"Grumb{suffix}" for suffix in generate_words(-doc_id, 3)] * (
            doc_id % 5 == 0
        )
        return " ".join(
            [
                generate_sentence(doc_id, 60),
                *insults,
                generate_sentence(5000 + doc_id, 60),
            ]
        )

    rows = [(n, generate_text(n)) for n in range(1, 800)]
    rows += [(n, f"{generate_text(5)} {n}") for n in range(1000, 3000, 5)]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows if not 600 <= n < 800]
    label_rows += [
        (9001, 1),
        (9005, 0),
        (9006, 0),
        (9006, 0),
        (9007, None),
        (None, 1),
        (12345, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs_df, labels_df, max_entries=2000)
    scores = toxicity.score_toxicity(docs_df, model).collect()

    assert len(scores) == len(rows + EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and math.isfinite(row.log_ratio) for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        n for n, _ in rows if n % 5 == 0
    }
    assert {row.score for row in scores if row.doc_id in (9001, 9002, 9003)} == {0}
    assert toxicity.fit_toxicity(docs_df, labels_df.where("toxic = 0")) is None


@pytest.fixture(scope="module")
def rarely_insulting(spark):
    """Return a scoring function and baseline scores for a synthetic corpus.

    Each toxic document contains a rare spelling or a rare phrase made of harmless words.
    """

    def generate_text(doc_id):
        variant = doc_id // 5 % 8
        insult = f"gr{variant}mb" if variant < 4 else f"red{variant} cap{variant}"
        middle = insult if doc_id % 5 == 0 else f"cap{variant} ka red{variant}"
        filler = random.Random(doc_id).choices(["ka", "lo", "nu", "vi"], k=30)
        return " ".join(
            [
                *filler[:15],
                middle,
                *filler[15:],
                f"u{doc_id}",
                generate_sentence(doc_id, 2),
            ]
        )

    docs_df = documents(
        spark, [(n, generate_text(n)) for n in range(600)] + EDGE_CASE_ROWS
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(480)]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, toxic int")

    model = toxicity.fit_toxicity(docs_df, labels_df)
    assert model.log_ratio.terms.count() > 12

    def compute_scores(max_entries):
        scores_df = toxicity.score_toxicity(
            docs_df, replace(model, max_entries=max_entries)
        )
        return scores_df.orderBy("doc_id", "log_ratio").toPandas()

    return compute_scores, compute_scores(toxicity.MAX_ENTRIES)


@pytest.mark.parametrize("max_entries", [0, 6, 12])
def test_detects_rare_insults_regardless_of_broadcast_limit(
    rarely_insulting, max_entries
):
    compute_scores, baseline = rarely_insulting
    actual = compute_scores(max_entries)
    held_out = actual[actual.doc_id.between(480, 599)]
    assert list(held_out.doc_id[held_out.score >= 0.5]) == list(range(480, 600, 5))
    assert actual.equals(baseline)


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_data, tmp_path
):
    labels = pd.read_parquet(f"{large_data}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).astype(int).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")
    scores, flipped_label_scores = (
        jobs.toxicity_scores(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (large_data, str(tmp_path))
    )
    assert scores.equals(flipped_label_scores)
    held_out = scores[scores.held_out].merge(labels)
    assert list(held_out.doc_id) == sorted(labels.doc_id[is_held_out])
    assert compute_roc_auc(held_out.toxic, held_out.score) >= 0.95
    assert compute_f1(held_out.toxic, held_out.predicted) >= 0.93
