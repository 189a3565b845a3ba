"""Test constrained search against brute force, and planning rules against hand-computed results."""

import numpy as np
import pandas as pd
import pytest

from larder.operators import best, ranked_index
from larder.operators.contenders import prune_dominated, with_group_key
from larder.operators.limits import count_within_limits

LIMIT_COLUMNS = {"x": "x_limit", "y": "y_limit", "z": "z_limit"}
ORDER = ["cost", "number"]


@pytest.fixture(scope="module")
def items() -> pd.DataFrame:
    """Generate items where a third share the same values and the rest trade off cost against x."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.integers(0, 30, (1500, 3)).astype(float), columns=list(LIMIT_COLUMNS)
    )
    pdf["cost"] = rng.integers(0, 40, len(pdf)) - pdf.x
    pdf.loc[::3] = [9.0, 9.0, 9.0, 0.0]
    return pdf.assign(number=pdf.index, shelf=pdf.index % 2)


@pytest.fixture(scope="module")
def queries() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.integers(-2, 70, (120, 3)) / 2, columns=list(LIMIT_COLUMNS.values())
    )
    pdf.loc[0] = np.inf
    top_k = rng.choice([1, 3, 14, 60], len(pdf))
    return pdf.assign(asker=pdf.index, wanted=top_k, shelf=pdf.index % 3)


def filter_within_limits(items, query):
    limits = [getattr(query, limit) for limit in LIMIT_COLUMNS.values()]
    return items[(items[list(LIMIT_COLUMNS)] <= limits).all(axis=1)]


def test_counts_within_limits(spark, items, queries):
    counts_df = count_within_limits(
        spark.createDataFrame(items), spark.createDataFrame(queries), LIMIT_COLUMNS
    )
    expected = {
        query.asker: len(filter_within_limits(items, query))
        for query in queries.itertuples()
    }
    assert {row.asker: row.matches for row in counts_df.collect()} == expected


@pytest.mark.parametrize("way", ["scan", "spans"])
def test_constrained_top_k_matches_brute_force(spark, items, queries, way, monkeypatch):
    monkeypatch.setattr(best, "USUAL_DEPTH", 5)
    if way == "spans":
        monkeypatch.setattr(best, "fits_broadcast", lambda _: False)
    queries_df = spark.createDataFrame(queries)
    search = best.ConstrainedTopK(
        spark.createDataFrame(items), queries_df, LIMIT_COLUMNS, ORDER, same=["shelf"]
    )
    rows = search.answer(queries_df, queries.wanted.max()).collect()
    actual = {row.asker: [item.number for item in row.best] for row in rows}

    for query in queries.itertuples():
        ranked = (
            filter_within_limits(items, query)
            .query(f"shelf == {query.shelf}")
            .sort_values(ORDER)
        )
        assert actual.get(query.asker, []) == list(ranked.number[: query.wanted])


def test_ranked_index_returns_top_k_with_and_without_term_filters(
    spark, items, queries, monkeypatch
):
    monkeypatch.setattr(ranked_index, "BLOCK_ITEMS", 20)
    monkeypatch.setattr(ranked_index, "FIRST_SPAN", 1)
    items = items.assign(
        terms=[[f"by{d}" for d in (2, 3, 5, 499) if n % d == 0] for n in items.number],
        item=items.number,
    )
    term_queries = queries.assign(
        query=queries.asker,
        required=[[[], ["by2"], ["by499"], ["none"]][n % 4] for n in queries.asker],
        excluded=[[["by3", "by5"], [], ["by3"]][n % 3] for n in queries.asker],
    )
    relaxed_limits = ", ".join(
        f"{limit} + 3 AS {limit}" for limit in LIMIT_COLUMNS.values()
    )
    alternatives_expr = f"array(struct({', '.join(LIMIT_COLUMNS.values())}), struct({relaxed_limits})) AS alternatives"
    queries_df = spark.createDataFrame(term_queries).selectExpr(
        *term_queries.columns[-3:], "wanted", alternatives_expr
    )
    index = ranked_index.RankedIndex(
        spark.createDataFrame(items), queries_df, LIMIT_COLUMNS, ORDER
    )
    result_pdf = index.search(queries_df).toPandas().sort_values("rank")

    for query in term_queries.itertuples():
        required, excluded = set(query.required), set(query.excluded)
        term_mask = [
            required <= terms and not terms & excluded
            for terms in map(set, items.terms)
        ]
        relaxed_query = query._replace(
            **{limit: getattr(query, limit) + 3 for limit in LIMIT_COLUMNS.values()}
        )
        strict, relaxed = (
            filter_within_limits(items[term_mask], q).sort_values(ORDER)
            for q in (query, relaxed_query)
        )
        actual = result_pdf[result_pdf["query"] == query.asker][: query.wanted]
        assert list(actual.item) == list(
            (strict if len(strict) else relaxed).number[: query.wanted]
        )
        assert set(actual.alternative) <= {int(strict.empty)}


def test_queries_excluding_most_top_ranked_items_scan_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_index, "BLOCK_ITEMS", 100)
    block_counts = []
    original_visit = ranked_index.RankedIndex._visit

    def visit_spy(index, routes, lanes):
        block_counts.append(routes.selectExpr("sum(size(blocks))").first()[0])
        return original_visit(index, routes, lanes)

    monkeypatch.setattr(ranked_index.RankedIndex, "_visit", visit_spy)
    terms_expr = "array(IF(id < 15000, 'salt', 'rice'), string(id % 50)) AS terms"
    items_df = spark.range(20_000).selectExpr(
        "id", "id AS item", "double(id % 7) AS x", terms_expr
    )
    queries_df = spark.range(3000).selectExpr(
        *(
            "id AS query",
            "14L AS wanted",
            "array(struct(id % 5 + 2D AS cap)) AS alternatives",
        ),
        *(
            "array('salt', string(id % 50)) AS excluded",
            "slice(array(''), 1, 0) AS required",
        ),
    )
    result_df = ranked_index.RankedIndex(
        items_df, queries_df, {"x": "cap"}, ["id"]
    ).search(queries_df)
    assert result_df.selectExpr("count(*)", "min(item)").first() == (3000 * 14, 15_000)
    assert block_counts == [3000]


def test_required_terms_that_never_cooccur_avoid_full_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_index, "BLOCK_ITEMS", 100)
    block_counts = []
    original_visit = ranked_index.RankedIndex._visit

    def visit_spy(index, routes, lanes):
        block_counts.append(routes.selectExpr("sum(size(blocks))").first()[0])
        return original_visit(index, routes, lanes)

    monkeypatch.setattr(ranked_index.RankedIndex, "_visit", visit_spy)
    terms_expr = "array(IF(id % 2 = 0, 'vegan', 'beef'), IF(id % 2 = 1 OR id = 300, 'fat', '')) AS terms"
    items_df = spark.range(5000).selectExpr("id", "id AS item", "0D AS x", terms_expr)
    queries_df = spark.range(1000).selectExpr(
        *(
            "id AS query",
            "1L AS wanted",
            "array(struct(double(id) AS cap)) AS alternatives",
        ),
        *(
            "array('vegan', IF(id = 7, 'fat', 'beef')) AS required",
            "array('nuts') AS excluded",
        ),
    )
    result_df = ranked_index.RankedIndex(
        items_df, queries_df, {"x": "cap"}, ["id"]
    ).search(queries_df)
    assert result_df.select("query", "item").collect() == [(7, 300)]
    assert sum(block_counts) <= 1100


def test_prune_dominated_leaves_few_candidates(spark):
    items_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "id", "rand(1) AS x", "rand(2) AS y"
    )
    assert (
        prune_dominated(with_group_key(items_df, []), ["x", "y"], ["id"], 10).count()
        < 3000
    )
