"""Filter URLs using rules and gradient-boosted trees on lexical features.

Parsing, features and the fitted trees are SQL expressions, and rules are applied with joins. Spark
ML fits the trees on a bounded sample; host suffix statistics cover all labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

from larder.functions.sql import (
    SEED,
    array,
    assign,
    named_columns,
    number,
    safe_divide,
    text,
)
from larder.operators.joins import LookupTable
from larder.operators.sampling import sample_uniformly
from larder.runtime import new_staging_path, materialise, create_small_df, stage

MAX_EXAMPLES = 100_000
TREES = 20
DEPTH = 3
STEP_SIZE = 0.3
# Pseudo-count, in URLs, that smooths each suffix's block rate towards the overall rate.
SUFFIX_SMOOTHING = 20
# Hostname keywords that indicate adult, gambling, pharmacy, advertising and spam sites.
UNWANTED_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker", "slots"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_AFTER_SCHEME = text(r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_characters(value: str, characters: str) -> str:
    return f"(length({value}) - length(translate({value}, {text(characters)}, '')))"


_CHARACTER_SHARES = (
    "transform(array_distinct(split(spelling, '')), "
    "c -> 1 - length(replace(spelling, c)) / greatest(length(spelling), 1))"
)

LEXICAL_FEATURES = {
    "url_length": "length(spelling)",
    "host_length": "length(host)",
    "host_depth": _count_characters("host", "."),
    "host_hyphens": _count_characters("host", "-"),
    "host_digit_ratio": safe_divide(
        _count_characters("host", "0123456789"), "length(host)"
    ),
    "path_length": "length(path)",
    "path_depth": _count_characters("path", "/"),
    "digit_ratio": safe_divide(
        _count_characters("spelling", "0123456789"), "length(spelling)"
    ),
    "entropy": f"aggregate({_CHARACTER_SHARES}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0D))",
    "query_length": "length(query)",
    "parameters": f"IF(query = '', 0, 1 + {_count_characters('query', '&;')})",
    "escapes": _count_characters("spelling", "%"),
    "extension_length": r"length(regexp_extract(path, '\\.([^./]*)$'))",
    "suffix_length": "length(suffix)",
}
FEATURES = (*LEXICAL_FEATURES, "suffix_share", "suffix_block_rate")


@dataclass(frozen=True)
class Rule:
    """An `allow` or `block` rule for URLs on a host or its subdomains, matched by `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule says allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and the fitted trees, compiled to a SQL expression over `FEATURES`."""

    suffixes: LookupTable
    block_rate: float
    probability: str

    def features(self, parsed: DataFrame) -> DataFrame:
        """Add the `FEATURES` columns to the output of `parse_urls`."""
        return assign(
            self.suffixes.join(parsed, "left"),
            **{
                name: f"double({feature})" for name, feature in LEXICAL_FEATURES.items()
            },
            suffix_share="coalesce(suffix_share, 0D)",
            suffix_block_rate=f"coalesce(suffix_block_rate, {number(self.block_rate)})",
        )


def parse_urls(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols`, the raw `url` as `spelling`, and its `host`, `path`, `query`, `suffix`.

    The host follows the first `://` and is ASCII-lowercased; `suffix` is its last label. If there
    is no `://`, all components are empty.
    """
    raw_urls = rows.selectExpr(*keep_cols, "coalesce(string(url), '') AS spelling")
    host, path, query = (
        f"regexp_extract(spelling, {_AFTER_SCHEME}, {group})" for group in (1, 2, 3)
    )
    lowercase_host = f"translate({host}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"
    parsed = assign(raw_urls, host=lowercase_host, path=path, query=query)
    return assign(
        parsed, suffix="substring_index(substring_index(host, '.', -1), ':', 1)"
    )


def build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert a small list of rules to a DataFrame for `filter_urls`."""
    return create_small_df(
        spark, map(astuple, rules), "verdict string, host string, path string"
    )


def apply_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `verdict`, or nulls. Ties resolve to block.

    Runs one join on the host suffix for each distinct label count among the rule hosts, so a URL
    is only compared with the rules for its own host and parent domains.
    """
    rule_struct = (
        "struct(length(host || path) AS length, verdict, host || path AS name, path)"
    )
    valid_rules = rules.where(
        "verdict IN ('allow', 'block') AND host || path IS NOT NULL"
    )
    rules_by_host = valid_rules.groupBy(*named_columns(ending="host")).agg(
        *named_columns(rules=f"collect_set({rule_struct})")
    )
    rule_lookup = LookupTable(rules_by_host, ["ending"])
    depths = (
        rule_lookup.table.selectExpr(f"1 + {_count_characters('ending', '.')}")
        .distinct()
        .collect()
    )

    rule_type = rules_by_host.schema["rules"].dataType.elementType.simpleString()
    result = assign(parsed, best=f"CAST(NULL AS {rule_type})")
    best_match = (
        "greatest(best, array_max(filter(rules, rule -> startswith(path, rule.path))))"
    )
    for (depth,) in sorted(depths):
        with_join_key = assign(result, ending=f"substring_index(host, '.', -{depth})")
        result = assign(rule_lookup.join(with_join_key, "left"), best=best_match).drop(
            "ending", "rules"
        )
    return assign(result, rule="best.name", verdict="best.verdict").drop("best")


def derive_weak_labels(
    pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Label a `url` as `blocked` if its host contains any of `words` as a whole word.

    Use these weak labels when no reviewed ones exist. The words are not features, so the trees
    learn the other lexical patterns that such URLs share.
    """
    has_word = f"arrays_overlap(split(host, '[^a-z]+'), {array(map(text, words))})"
    return parse_urls(pages, "url").selectExpr("url", f"{has_word} AS blocked")


def fit_url_model(
    labelled: DataFrame,
    trees: int = TREES,
    max_depth: int = DEPTH,
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Fit a model on `url` and `blocked`. The trees use a hash sample of at most `max_examples`.

    Rows with a null URL or label are ignored. URLs are deduplicated and count as blocked if any of
    their rows is blocked. With only one class, the model always predicts that class. With no
    examples, it allows everything.
    """
    deduplicated = (
        labelled.groupBy("url")
        .agg(*named_columns(label="double(max(boolean(blocked)))"))
        .dropna()
    )
    examples = stage(parse_urls(deduplicated, "label"))
    [(total, block_rate)] = examples.selectExpr(
        "count(*)", "coalesce(avg(label), 0D)"
    ).collect()
    prior = number(SUFFIX_SMOOTHING * block_rate)
    suffix_stats = examples.groupBy("suffix").agg(
        *named_columns(
            suffix_share=f"count(*) / {max(total, 1)}",
            suffix_block_rate=f"(sum(label) + {prior}) / (count(*) + {SUFFIX_SMOOTHING})",
        )
    )
    baseline = UrlModel(
        LookupTable(suffix_stats, ["suffix"]), block_rate, number(block_rate)
    )
    if block_rate in (0, 1):
        return baseline
    sample = sample_uniformly(examples, "spelling", max_examples, total)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = assembler.transform(baseline.features(materialise(sample)))
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=STEP_SIZE, seed=SEED
    )
    gbt_model = classifier.fit(materialise(training.select("features", "label")))
    return UrlModel(
        baseline.suffixes, block_rate, _as_sql(labelled.sparkSession, gbt_model)
    )


def filter_urls(
    pages: DataFrame, model: UrlModel, rules: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_score` per row.

    `rules` has the fields of `Rule` as columns and can be any size; incomplete rules are ignored.
    A matching rule takes precedence. Otherwise the verdict is block if the score exceeds 0.5. Null,
    empty or malformed URLs match no rule and are scored on the raw string. URLs are not truncated.
    Duplicate rows are preserved, empty input produces empty output, and other columns are ignored.
    """
    rules = build_rule_table(pages.sparkSession, []) if rules is None else rules
    with_rules = apply_rules(parse_urls(pages, "page_id"), rules)
    scored = assign(model.features(with_rules), block_score=model.probability)
    return scored.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, IF(block_score > 0.5, 'block', 'allow')) AS verdict",
        "block_score",
    )


def _as_sql(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Build a SQL expression for the probability of class 1 from the model's saved node table."""
    model_path = new_staging_path(spark)
    model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def node_to_sql(node: Row) -> str:
        if node.leftChild < 0:
            return number(node.prediction)
        feature_index, [threshold] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left, right = (
            nodes[node.treeID, child] for child in (node.leftChild, node.rightChild)
        )
        return f"IF({FEATURES[feature_index]} <= {number(threshold)}, {node_to_sql(left)}, {node_to_sql(right)})"

    weights = enumerate(model.treeWeights)
    margin = " + ".join(
        f"{number(weight)} * {node_to_sql(nodes[tree_id, 0])}"
        for tree_id, weight in weights
    )
    return f"1 / (1 + exp(-2 * ({margin})))"
