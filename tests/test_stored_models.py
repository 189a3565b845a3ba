"""Check that jobs reuse stored models and rules without refitting."""

import numpy as np
import pytest

from larder.plans import baskets
from larder.runtime import create_small_df


def test_ingredient_suggestions_require_only_stored_rules(spark, results):
    quoted_name = 'tomatoes, "crushed"'
    rules = [
        (["rice"], ["beans"]),
        (["beans", "rice"], [quoted_name]),
        (["egg"], ["ham"]),
    ]
    rules += [(["rice"], ["baker's yeast", "beans"]), ([quoted_name], ["basil"])]
    ranked_rules = [
        (*rule, 0.5, 9.0 - rank, rank) for rank, rule in enumerate(rules, 1)
    ]
    schema = "antecedents array<string>, consequents array<string>, confidence double, lift double"
    results.write_csv(
        "ingredient_rules",
        create_small_df(spark, ranked_rules, f"{schema}, rule_rank int"),
    )

    def get_suggestions(ingredients, top_n=5):
        suggestions_df = baskets.stored_rule_suggestions(
            spark, {}, results.folder, ingredients, top_n
        )
        return sorted((row.position, row.suggested) for row in suggestions_df.collect())

    assert get_suggestions([" Rice", None, "beans", "rice", ""]) == [
        (1, [quoted_name]),
        (2, ["baker's yeast"]),
    ]
    assert get_suggestions(["rice", "beans"], top_n=1) == [(1, [quoted_name])]
    assert get_suggestions([quoted_name]) == [(1, ["basil"])]
    assert get_suggestions([]) == []
