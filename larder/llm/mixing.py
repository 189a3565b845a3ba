"""Mix sources to target weights using entropy balancing.

Among all sampling rates that meet each source's target word count, those with minimum relative
entropy to a uniform rate of 1 are `min(max_copies, exp(tilt * size))`, with one exponential tilt
parameter per source. The tilts minimise a convex dual whose gradient is the expected word count
minus the target. Its Hessian is diagonal, so each Newton step updates all sources in parallel as
rows of one DataFrame, regardless of the number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.sql import SEED, array, assign, named_columns, number
from larder.llm.documents import DOC_KEY_EXPR
from larder.llm.words import WHITE_SPACE, word_count
from larder.operators.joins import LookupTable, join_lookup
from larder.operators.ordering import add_row_numbers, add_running_totals
from larder.runtime import stage

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-6


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling settings for a data mix.

    The target word count is `share` times that of the corpus, and each document appears at most
    `max_copies` times. Sampling rates are exponential in `size ** length_tilt`. At 1, entropy is
    measured over documents, so long documents absorb most of the adjustment. At 0, it is measured
    over words, which preserves each source's length distribution.
    """

    share: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    seed: int = SEED

    @property
    def lever(self) -> str:
        return f"pow(size, {number(self.length_tilt)})"

    @property
    def rate(self) -> str:
        capped_rate = f"least(exp(tilt * {self.lever}), {number(self.max_copies)})"
        return f"IF(size > 0 AND target > 0, {capped_rate}, 0D)"

    @property
    def turn(self) -> str:
        """SQL sort key for rounding up; rates with larger fractional parts tend to sort first."""
        uniform = f"((xxhash64(doc, {self.seed}) >>> 12) + 0.5D) / {number(2**52)}"
        return f"try_divide({uniform} * (1 - rate % 1), (1 - {uniform}) * (rate % 1))"


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count for a mix with the given `weight` per `source`.

    Returns one row per input row with `doc_id`, `size` in words, `source_size`, the source's
    `target`, `taken` (words sampled), `source`, `rate` and `copies`. Targets are proportional to
    the weights and capped at `max_copies` times the source size; any excess is redistributed to
    the other sources. Each source's sampled word count is within half a document of its target.
    Results are deterministic for the same rows and seed.

    A null source is treated as a separate source. Sources without a positive weight and documents
    without words get zero copies, and long texts are not truncated. Rows with the same id, text and
    source are counted separately but rounded together, so the error bound treats them as one
    document. Empty input produces empty output, and other columns are ignored.
    """
    doc_sizes = stage(_compute_document_sizes(docs).drop("row"))
    return _with_copy_counts(
        doc_sizes, _solve_sampling_params(doc_sizes, weights, config), config
    ).selectExpr(
        "doc.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "origin.source",
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of `docs` by its `plan_mix` copy count, preserving all columns."""
    source_params = _solve_sampling_params(
        stage(_compute_document_sizes(docs).drop("row")), weights, config
    )
    planned = _with_copy_counts(_compute_document_sizes(docs), source_params, config)
    return planned.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    ranked = add_row_numbers(
        docs.selectExpr("source IS NULL AS unnamed", "source").distinct(),
        [],
        ["unnamed", "source"],
    )
    weight_expr = f"{array(map(number, cycle))}[int((position - 1) % {len(cycle)})]"
    return ranked.selectExpr("source", f"{weight_expr} AS weight")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Count words per document. `origin` wraps the source in a struct as a null-safe join key."""
    struct_cols = named_columns(
        row="struct(*)", doc=DOC_KEY_EXPR, origin="struct(string(source) AS source)"
    )
    return docs.select(*struct_cols, word_count("text", WHITE_SPACE).alias("size"))


def _solve_sampling_params(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's size, target, tilt and inclusive round-up cutoff (`last_turn`)."""
    length_histogram = stage(
        doc_sizes.groupBy("origin", "size").agg(*named_columns(words="sum(size)"))
    )
    source_params = _solve_tilts(
        length_histogram, _allocate_targets(length_histogram, weights, config), config
    )
    return source_params.join(
        _compute_rounding_cutoffs(doc_sizes, length_histogram, source_params, config),
        "origin",
        "left",
    )


def _allocate_targets(
    length_histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, up to each source's capacity."""
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    by_origin = valid_weights.groupBy(
        *named_columns(origin="struct(string(source) AS source)")
    )
    source_sizes = length_histogram.groupBy("origin").agg(
        *named_columns(
            source_size="sum(words)",
            least_lever=f"min(IF(size > 0, {config.lever}, NULL))",
        )
    )
    weighted = source_sizes.join(
        by_origin.agg(*named_columns(weight="double(max(weight))")), "origin", "left"
    )
    sources = stage(
        assign(
            weighted,
            weight="coalesce(weight, 0D)",
            room=f"{config.max_copies} * source_size",
        )
    )
    [(total_words,)] = sources.selectExpr("coalesce(sum(source_size), 0)").collect()
    active_sources = assign(sources.where("weight > 0"), full_at="room / weight")
    totals = add_running_totals(
        active_sources, [], ["full_at", "origin"], ["room", "weight"]
    )
    # Assuming all preceding sources are capped gives a lower bound on the level; the max is exact.
    remaining_budget = f"{number(config.share * total_words)} - running_room + room"
    level_expr = (
        f"try_divide({remaining_budget}, total_weight - running_weight + weight)"
    )
    [(level,)] = totals.selectExpr(f"coalesce(max({level_expr}), 0D)").collect()
    return assign(sources, target=f"least({number(level)} * weight, double(room))")


def _solve_tilts(
    length_histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for the tilts with a bracketed Newton's method on the log expected word count."""
    source_cols = ["origin", "source_size", "target"]
    tilt_bound = "IF(target > 0, ln(try_divide(target, source_size)) / least_lever, 0D)"
    state = targets.selectExpr(
        *source_cols,
        f"IF(target = room, {tilt_bound}, 0D) AS tilt",
        f"least({tilt_bound}, 0D) AS low",
        f"greatest({tilt_bound}, 0D) AS high",
    )
    for _ in range(MAX_NEWTON_STEPS):
        with_rates = assign(length_histogram.join(state, "origin"), rate=config.rate)
        sums = with_rates.groupBy(*source_cols, "tilt", "low", "high").agg(
            *named_columns(
                expected="sum(words * rate)",
                curvature=f"sum(IF(rate < {config.max_copies}, words * rate * {config.lever}, 0D))",
            )
        )
        bracketed = assign(
            sums,
            settled=f"abs(expected - target) <= {number(TOLERANCE)} * target",
            low="IF(expected < target, tilt, low)",
            high="IF(expected > target, tilt, high)",
            step="tilt + (ln(target) - ln(expected)) * try_divide(expected, curvature)",
        )
        in_bracket = "step BETWEEN low - 1E-9 * abs(low) AND high + 1E-9 * abs(high)"
        next_tilt = f"CASE WHEN settled THEN tilt WHEN {in_bracket} THEN step ELSE (low + high) / 2 END"
        state = stage(
            bracketed.selectExpr(
                *source_cols, f"{next_tilt} AS tilt", "low", "high", "settled"
            )
        )
        if state.where("NOT settled").isEmpty():
            return state.select(*source_cols, "tilt")
    raise ArithmeticError(
        f"The rates did not settle in {MAX_NEWTON_STEPS} Newton steps"
    )


def _compute_rounding_cutoffs(
    doc_sizes: DataFrame,
    length_histogram: DataFrame,
    source_params: DataFrame,
    config: MixConfig,
) -> DataFrame:
    """Find the last `turn` per source at which rounding up brings it closer to its target."""
    shortfalls = (
        length_histogram.join(source_params, "origin")
        .groupBy("origin")
        .agg(
            *named_columns(shortfall=f"max(target) - sum(words * floor({config.rate}))")
        )
    )
    with_rates = assign(
        join_lookup(doc_sizes, source_params.join(shortfalls, "origin"), ["origin"]),
        rate=config.rate,
    )
    candidates = assign(with_rates, turn=config.turn).where("turn IS NOT NULL")
    words_by_priority = candidates.groupBy("origin", "shortfall", "turn").agg(
        *named_columns(words="sum(size)")
    )
    totals = add_running_totals(words_by_priority, ["origin"], ["turn"], ["words"])
    rounded_up = totals.where("running_words - words / 2 <= shortfall")
    return rounded_up.groupBy("origin").agg(*named_columns(last_turn="max(turn)"))


def _with_copy_counts(
    doc_sizes: DataFrame, source_params: DataFrame, config: MixConfig
) -> DataFrame:
    with_rates = assign(
        LookupTable(source_params, ["origin"]).join(doc_sizes, spread_by=["doc"]),
        rate=config.rate,
    )
    return assign(
        with_rates, copies=f"int(floor(rate)) + IF({config.turn} <= last_turn, 1, 0)"
    )
