"""Two interpolated Kneser-Ney bigram models that pool the counts of rare n-grams.

Independently fitted models differ on every rare n-gram through sampling noise, which outweighs the
few informative n-grams. An n-gram therefore keeps per-class counts only if it is *significant*
(the `telling` column): the texts containing it are associated with one class beyond chance. All
other counts are pooled in a third Kneser-Ney model, to which both classes back off:

    P_c(w | v) = direct_c(v, w) + backoff_c(v) * lift_c(w) * shared(v, w) / mass_c

- `direct` is a significant bigram's discounted count in the class, divided by its context count.
- `backoff` is the context's probability mass not assigned to those bigrams.
- `shared` is the pooled model's probability, scaled to continuation counts (the number of
  distinct tokens that precede a token). For a significant token it is just that count.
- `lift` is the class's fraction of a significant token's count, divided by the class's fraction
  of all tokens. It is 1 for other tokens.
- `mass` is the sum of the lift-weighted continuation counts, plus 1 for all unseen tokens.

Unless a bigram is significant, `shared` cancels from the ratio of the two probabilities. The ratio
therefore needs far fewer terms than the models have counts, and is still exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from larder.functions.sql import assign, deterministic_sum, named_columns, number
from larder.llm.documents import stage_text_scan
from larder.llm.term_sums import sum_term_weights
from larder.llm.words import HashSequences, slice_text_batches
from larder.operators.joins import join_lookup
from larder.runtime import delete_staged, stage

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Critical value of the G statistic at p = 0.001.
G_TEST_THRESHOLD = 10.83
# End-of-text token, which also serves as the start-of-text context.
BOUNDARY_TOKEN = 0

# Tokenizes each text in a batch. Every token sequence ends with the boundary token.
TokenizeFunction = Callable[[pa.RecordBatch], HashSequences]

# A unigram is stored as a bigram with this placeholder as its first token.
_WILDCARD_TOKEN = 1
_IS_BIGRAM = f"first != {_WILDCARD_TOKEN}"
_TERM_HASH_EXPR = "shiftleft(first, 31) ^ shiftrightunsigned(first, 33) ^ second"
_COUNT_COLUMNS = (*CLASSES, *(f"{name}_held" for name in CLASSES))


@dataclass(frozen=True)
class LogRatioModel:
    """log P_toxic(w | v) - log P_ordinary(w | v), as a constant and a table of `terms`."""

    per_token: float
    terms: DataFrame

    def of(
        self, texts: DataFrame, tokenize: TokenizeFunction, max_entries: int
    ) -> DataFrame:
        """Replace `text` with its token count (`tokens`) and mean `log_ratio` per token."""

        def extract_terms(batch: pa.RecordBatch) -> HashSequences:
            tokens = tokenize(batch)
            term_hashes = np.column_stack(
                [tokens.values ^ _WILDCARD_TOKEN << 31, hash_bigrams(tokens)]
            )
            return HashSequences(term_hashes.ravel(), 2 * tokens.offsets)

        summed = assign(
            sum_term_weights(texts, extract_terms, self.terms, max_entries),
            tokens="terms DIV 2",
        )
        mean_expr = f"{number(self.per_token)} + total / tokens"
        return assign(summed, log_ratio=mean_expr).drop("terms", "total")


def hash_bigrams(tokens: HashSequences) -> np.ndarray:
    """Hash each token together with the preceding token, matching `_TERM_HASH_EXPR`."""
    first = np.roll(tokens.values, 1).view(np.uint64)
    return (first << 31 ^ first >> 33).view(np.int64) ^ tokens.values


def count_bigrams(examples: DataFrame, tokenize: TokenizeFunction) -> DataFrame:
    """Stage per-class document frequencies of bigrams and unigrams, total and holdout (`held`).

    An n-gram counts once per text, so repetition within a text adds no weight. Counts are
    pre-aggregated within each batch and task before the shuffle.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = tokenize(batch)
            second, vocabulary = pd.factorize(tokens.values)
            vocabulary, vocab_size = np.append(vocabulary, _WILDCARD_TOKEN), len(
                vocabulary
            )
            ngram_ids = np.append(
                np.roll(second, 1) * vocab_size + second,
                vocab_size * vocab_size + second,
            )
            packed_keys = np.sort(ngram_ids * len(batch) + np.tile(tokens.owners, 2))
            ngram_ids, text_indices = np.divmod(
                packed_keys[np.diff(packed_keys, prepend=-1) > 0], len(batch)
            )
            is_new = np.diff(ngram_ids, prepend=-1) > 0
            cells = (np.cumsum(is_new) - 1) * 4 + batch["cell"].to_numpy()[text_indices]
            counts = (
                np.bincount(cells, minlength=4 * is_new.sum()).reshape(-1, 4).T.copy()
            )
            counts[:2] += counts[2:]
            token_pairs = vocabulary[np.array(np.divmod(ngram_ids[is_new], vocab_size))]
            yield pa.record_batch(
                [*token_pairs, *counts], ["first", "second", *_COUNT_COLUMNS]
            )

    texts = examples.selectExpr("toxic + 2 * int(held) AS cell", "text")
    schema = ", ".join(
        f"{name} bigint" for name in ("first", "second", *_COUNT_COLUMNS)
    )
    sum_exprs = named_columns(**{name: f"sum({name})" for name in _COUNT_COLUMNS})
    return stage_text_scan(
        texts.mapInArrow(count_ngrams, schema)
        .groupBy("first", "second")
        .agg(*sum_exprs)
    )


def exclude_holdout_counts(counts: DataFrame) -> DataFrame:
    """Subtract the holdout counts and drop n-grams that occur only in holdout texts."""
    return assign(counts, **{c: f"{c} - {c}_held" for c in CLASSES}).where(
        "ordinary + toxic > 0"
    )


def fit_log_ratio(counts: DataFrame) -> LogRatioModel | None:
    """Fit both models on all the given counts. Return None if either class has no texts."""
    is_boundary_unigram = f"NOT {_IS_BIGRAM} AND second = {BOUNDARY_TOKEN}"
    sum_exprs = _expand_per_class(
        texts=f"sum(IF({is_boundary_unigram}, {{c}}, 0))",
        pairs=f"sum(IF({_IS_BIGRAM}, {{c}}, 0))",
    )
    totals = counts.select(*named_columns(**sum_exprs)).first()
    if not all(totals):
        return None
    counts = assign(counts, together="ordinary + toxic")
    counts = assign(counts, telling=_is_significant(totals))
    tokens = stage(_compute_token_stats(counts, totals))
    mass_exprs = _expand_per_class(
        mass=deterministic_sum("(continuation * {c}_lift)") + " + 1"
    )
    masses = tokens.select(*named_columns(**mass_exprs)).first()

    bigrams = counts.where(_IS_BIGRAM)
    contexts = stage(
        _compute_context_stats(bigrams, tokens.where("leans").select("second", "leans"))
    )
    significant_bigrams = join_lookup(
        bigrams.where("telling"), contexts, ["first"]
    ).join(tokens, "second")
    log_ratio = "ln(toxic_{0} / ordinary_{0})".format
    terms = (
        _compute_bigram_gains(significant_bigrams, masses)
        .union(
            contexts.selectExpr(
                f"{_WILDCARD_TOKEN}L", "first", log_ratio("backoff"), "begun"
            )
        )
        .union(
            tokens.where("leans").selectExpr(
                f"{_WILDCARD_TOKEN}L", "second", log_ratio("lift"), "ended"
            )
        )
        # Each token starts one bigram and ends another, so its backoff and lift terms can be summed.
        .groupBy(*named_columns(term=_TERM_HASH_EXPR))
        .agg(*named_columns(weight="sum(weight)", frequency="max(together)"))
    )
    model = LogRatioModel(
        math.log(masses.ordinary_mass / masses.toxic_mass), stage(terms)
    )
    delete_staged(tokens, contexts)
    return model


def _expand_per_class(**templates: str) -> dict[str, str]:
    """Expand each SQL template to `ordinary_<name>` and `toxic_<name>`, with `{c}` as the class."""
    return {
        f"{c}_{name}": template.format(c=c)
        for name, template in templates.items()
        for c in CLASSES
    }


def _class_fraction(totals: Row, class_name: str, measure: str) -> float:
    return totals[f"{class_name}_{measure}"] / sum(
        totals[f"{c}_{measure}"] for c in CLASSES
    )


def _is_significant(totals: Row) -> str:
    """Build a SQL predicate for a G-test on the toxic fraction of the texts containing an n-gram.

    Under the null hypothesis, that fraction ranges from the class's fraction of all tokens (for a
    rare n-gram) to its fraction of all texts (for a ubiquitous one). No value in that range is
    significant.
    """
    low, high = map(
        number,
        sorted(
            _class_fraction(totals, "toxic", measure) for measure in ("texts", "pairs")
        ),
    )
    expected_toxic = f"least(greatest(toxic / together, {low}), {high})"
    terms = [
        f"IF({name} > 0, {name} * ln({name} / (together * {expected})), 0D)"
        for name, expected in zip(CLASSES, (f"(1 - {expected_toxic})", expected_toxic))
    ]
    return f"2 * ({' + '.join(terms)}) >= {number(G_TEST_THRESHOLD)}"


def _compute_token_stats(counts: DataFrame, totals: Row) -> DataFrame:
    """Compute each `second` token's `continuation` count, significance (`leans`) and class lifts."""
    tokens = counts.groupBy("second").agg(
        *named_columns(
            continuation=f"count_if({_IS_BIGRAM})",
            leans=f"any(NOT {_IS_BIGRAM} AND telling)",
            **_expand_per_class(ended=f"sum(IF({_IS_BIGRAM}, {{c}}, 0))"),
        )
    )
    class_fractions = {c: number(_class_fraction(totals, c, "pairs")) for c in CLASSES}
    lifts = {
        f"{c}_lift": f"IF(leans, ({c}_ended / {class_fractions[c]} + 1) / (ended + 1), 1D)"
        for c in CLASSES
    }
    tokens = assign(tokens, ended="ordinary_ended + toxic_ended")
    return tokens.select(
        "second", "continuation", "leans", "ended", *named_columns(**lifts)
    )


def _compute_context_stats(
    bigrams: DataFrame, significant_tokens: DataFrame
) -> DataFrame:
    """Compute class counts and class and pooled backoffs per context of a significant bigram."""
    is_pooled = "NOT telling AND leans IS NULL"
    contexts = (
        join_lookup(bigrams, significant_tokens, ["second"], "left")
        .groupBy("first")
        .agg(
            *named_columns(
                tells="any(telling)",
                shared_backoff=f"""({DISCOUNT}D * count_if({is_pooled}) + 1)
                                   / (sum(IF({is_pooled}, together, 0)) + 1)""",
                **_expand_per_class(
                    context="sum({c}) + 1",
                    kept=f"sum(IF(telling, greatest({{c}} - {DISCOUNT}D, 0D), 0D))",
                ),
            )
        )
    )
    backoffs = _expand_per_class(backoff="1 - {c}_kept / {c}_context")
    return assign(
        contexts.where("tells"), begun="ordinary_context + toxic_context", **backoffs
    )


def _compute_bigram_gains(bigrams: DataFrame, masses: Row) -> DataFrame:
    """Compute the contribution of each significant bigram's per-class counts to the log ratio."""
    constants = {name: number(mass) for name, mass in masses.asDict().items()}
    bigrams = assign(
        bigrams, shared="continuation * IF(leans, 1D, shared_backoff)", **constants
    )
    probability_exprs = _expand_per_class(
        direct=f"greatest({{c}} - {DISCOUNT}D, 0D) / {{c}}_context",
        backed_off="{c}_backoff * {c}_lift * shared / {c}_mass",
    )
    ordinary_gain, toxic_gain = _expand_per_class(
        gain="log1p({c}_direct / {c}_backed_off)"
    ).values()
    weight_expr = f"{toxic_gain} - {ordinary_gain} AS weight"
    return assign(bigrams, **probability_exprs).selectExpr(
        "first", "second", weight_expr, "together"
    )
