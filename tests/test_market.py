"""Test basket coverage search against brute force, and market jobs against hand-computed results."""

import random

import pyarrow as pa
import pytest

from larder.operators import coverage, path_search
from larder.plans import market
from larder.runtime import create_small_df
from tests.support import write_sources


def collect_best_covered(spark, baskets, sets, top_k, max_missing):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_small_df(spark, rows, "basket_id bigint, item int")
    sets_df = create_small_df(spark, enumerate(sets), "id bigint, items array<int>")
    return sorted(
        coverage.find_best_covered_sets(
            basket_items_df, sets_df, ["id"], top_k, max_missing
        ).collect()
    )


def brute_force_best_covered(baskets, sets, top_k, max_missing):
    rows = []
    for basket_id, basket in enumerate(map(set, baskets)):
        missing_by_set = {
            i: sorted({*items} - basket)
            for i, items in enumerate(sets)
            if basket & {*items}
        }
        ranked = sorted(
            (len(missing), i)
            for i, missing in missing_by_set.items()
            if len(missing) <= max_missing
        )
        rows += [
            (basket_id, rank, missing_by_set[i], i)
            for rank, (_, i) in enumerate(ranked[:top_k], 1)
        ]
    return rows


def drawn(seed, num_samples, num_items, sizes):
    rng = random.Random(seed)
    return [rng.sample(range(num_items), rng.choice(sizes)) for _ in range(num_samples)]


@pytest.mark.parametrize("most_missing", [0, 2])
def test_best_covered_sets_match_brute_force(spark, monkeypatch, request, most_missing):
    monkeypatch.setattr(coverage, "SETS_PER_PATH", 4)
    if not most_missing:
        request.getfixturevalue("no_broadcast")
    sets = [
        *drawn(1, 300, 12, range(2, 7)),
        *[[3, 1, 2]] * 150,
        [],
        [50],
        list(range(300)),
    ]
    baskets = [
        *drawn(2, 90, 14, range(7)),
        *[[1, 2, 2]] * 40,
        [None],
        [999],
        list(range(300)),
    ]
    expected = brute_force_best_covered(baskets, sets, 3, most_missing)
    assert {len(missing) for _, _, missing, _ in expected} >= {0, min(most_missing, 1)}
    assert collect_best_covered(spark, baskets, sets, 3, most_missing) == expected


def test_sets_checked_per_basket_are_bounded_with_high_item_overlap(spark):
    sets = enumerate(map(sorted, drawn(3, 20_000, 30, [5])))
    baskets_df = create_small_df(
        spark, zip(map(sorted, drawn(4, 50, 30, [3]))), "items array<int>"
    )
    result_df = coverage.search_covered_sets(
        baskets_df, create_small_df(spark, sets, "entry int, items array<int>"), 5, 2
    )
    [(num_checked,)] = result_df.selectExpr("sum(checked)").collect()
    assert 0 < num_checked <= 50 * 2**3 * coverage.SETS_PER_PATH


def test_staged_row_count_does_not_grow_with_search_paths(spark, monkeypatch):
    staged_dfs, original_stage = [], coverage.stage

    def stage_spy(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(coverage, "stage", stage_spy)
    sets = drawn(5, 1500, 16, range(4, 9))
    baskets = drawn(6, 60, 16, range(2, 13))
    assert collect_best_covered(spark, baskets, sets, 5, 2) == brute_force_best_covered(
        baskets, sets, 5, 2
    )
    assert sum(df.count() for df in staged_dfs) <= 2 * (len(sets) + len(baskets))


def test_partitioning_items_across_many_cells_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(coverage, "ROWS_PER_CELL", 15)
    monkeypatch.setattr(coverage, "MOST_ROWS_PER_TASK", 1000)
    sets = drawn(7, 300, 12, range(1, 7))
    baskets = drawn(8, 90, 12, range(7))
    assert collect_best_covered(spark, baskets, sets, 3, 2) == brute_force_best_covered(
        baskets, sets, 3, 2
    )


@pytest.mark.parametrize("most_offers", [0, 6000, 10**6])
def test_path_search_results_are_independent_of_memory_limits(monkeypatch, most_offers):
    monkeypatch.setattr(path_search, "MOST_OFFERS", most_offers)
    monkeypatch.setattr(path_search, "PAIRS_AT_ONCE", 200)

    def explode_to_cells(item_lists, prefix_length):
        return pa.Table.from_pylist(
            [
                {"entry": entry_id, "items": items, "place": position, "cell": item}
                for entry_id, items in enumerate(map(sorted, item_lists))
                for position, item in enumerate(items[:prefix_length])
            ]
        )

    sets = drawn(9, 500, 14, range(1, 8))
    baskets = drawn(10, 80, 15, range(1, 12))
    basket_cells = explode_to_cells(baskets, None)
    cell_matches = (
        path_search.PathSearch(basket_cells, explode_to_cells(sets, 3), 4, 2, 4)
        .suiting()
        .to_pylist()
    )
    basket_matches = [[] for _ in baskets]
    for basket_id, matches in zip(basket_cells["entry"].to_pylist(), cell_matches):
        basket_matches[basket_id] += [tuple(match.values()) for match in matches]
    assert brute_force_best_covered(baskets, sets, 4, 2) == [
        (basket_id, rank, missing, set_id)
        for basket_id, matches in enumerate(basket_matches)
        for rank, (_, set_id, missing) in enumerate(sorted(matches)[:4], 1)
    ]


def test_empty_sets_or_baskets_return_no_rows(spark):
    assert (
        collect_best_covered(spark, [[1]], [], 5, 1)
        == collect_best_covered(spark, [], [[1]], 5, 1)
        == []
    )


def test_market_jobs_match_hand_computed_results(spark, tmp_path):
    recipes = [
        ["Olive Oil", "oil", "rice", "salt"],
        ["rice", "ice"],
        ["salt"],
        ["ice"],
        [],
    ]
    product_names = ["OIL, OLIVE (jar)", "Rice", "Ricette", "Salt", None]
    order_lines = [(1, 0), (1, 0), (1, 1), (2, 2), (2, 4), (2, 99)]
    sources = write_sources(
        tmp_path,
        raw_recipes=[
            {"id": recipe_id, "ingredients": repr(ingredients), "nutrition": "[400]"}
            for recipe_id, ingredients in enumerate(recipes)
        ],
        market_products=[
            {"product_id": i, "product_name": name}
            for i, name in enumerate(product_names)
        ],
        market_order_products=[
            {"order_id": order_id, "product_id": i} for order_id, i in order_lines
        ],
    )
    prices = dict(
        market._load_priced_products(spark, sources)
        .select("product_id", "price_per_unit")
        .collect()
    )
    assert sorted(market.recipe_market_costs(spark, sources).collect()) == [
        (0, 4, 2, pytest.approx(prices[0] + prices[1]), ["salt"]),
        (1, 2, 1, prices[1], ["ice"]),
        (2, 1, 0, 0, ["salt"]),
        (3, 1, 0, 0, ["ice"]),
    ]
    order_recipes_df = market.market_order_recipes(spark, sources).drop(
        "nutrition_score"
    )
    assert sorted(order_recipes_df.collect()) == [
        (1, 1, 0, ["oil"]),
        (1, 2, 1, ["ice"]),
    ]
