"""A materialised bitmap index of ranked items, for queries with required and excluded terms.

Items are ranked once and split into blocks. Each block stores its items' costs and a bitmap per
term. A directory stores each block's minimum costs and two block-level bitmaps per term: blocks
where any item has the term, and blocks where all do. Each directory page covers 64 blocks.

A query scans the directory in rank order, prunes blocks that cannot match, and scans the rest in
growing batches until it has enough results. Items are therefore shuffled only to build the index,
and a query is routed to only a few blocks however many top-ranked items it excludes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.functions.sql import INFINITY, assign, named_columns
from larder.operators.best import max_queries_per_batch
from larder.operators.bitmap_scan import find_matching_ranks
from larder.operators.joins import LookupTable, join_lookup
from larder.operators.ordering import add_row_numbers
from larder.runtime import (
    slice_batches,
    delete_staged,
    get_shuffle_partitions,
    stage,
    compute_task_count,
    union_all,
)

BLOCK_ITEMS = 2**14
# In each pass, a query reads `span` directory pages and scans up to `reach` candidate blocks.
FIRST_SPAN, GROWTH, MOST_PER_PASS = 16, 8, 4096
# Task workload, measured in items its queries may return. Each query also adds a fixed overhead.
FEWEST_PER_LANE = 50_000
MOST_PER_LANE = 4_000_000
QUERY_COST = 100

_TERM = "explode_outer(concat(required, excluded))"


class RankedIndex:
    """Indexes rows with an `item`, an array of `terms`, and cost columns as described in `limits`.

    Items are ranked by the `order_by` columns, best first. Bitmaps are built only for terms that
    appear in the `required` or `excluded` arrays of `queries`.
    """

    def __init__(
        self,
        items: DataFrame,
        queries: DataFrame,
        axes: Mapping[str, str],
        order_by: Sequence[str],
    ):
        self._axes = axes
        numbered = add_row_numbers(items, [], order_by)
        ranked = numbered.selectExpr("position - 1 AS rank", *axes, "terms", "item")
        self._items = assign(stage(ranked), block=f"rank DIV {BLOCK_ITEMS}")
        costs = self._items.groupBy("block").agg(
            *named_columns(
                costs=f"sort_array(collect_list(struct(rank, {', '.join(axes)})))",
                items="count(*)",
                **{axis: f"min({axis})" for axis in axes},
            )
        )
        blocks = costs.join(self._bitmaps(queries), "block", "left")
        self._blocks = stage(assign(blocks, bitmaps="coalesce(bitmaps, array())"))

        pages = assign(self._blocks, page="block >> 6", bit="1L << int(block & 63)")
        entry_aggs = named_columns(
            entries=f"sort_array(collect_list(struct(block, {', '.join(axes)})))"
        )
        bitmap_aggs = named_columns(
            some="bit_or(bit)", every="bit_or(IF(holders = items, bit, 0L))"
        )
        terms = pages.selectExpr("page", "bit", "items", "inline(bitmaps)")
        self._least_costs = LookupTable(
            pages.groupBy("page").agg(*entry_aggs), ["page"]
        )
        self._holders = LookupTable(
            terms.groupBy("page", "term").agg(*bitmap_aggs), ["page", "term"]
        )
        self._block_count = self._blocks.count()

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the `rank` and `item` of at least the top `wanted` matches for each `query`.

        Each query has an array of `alternatives`, each a struct of limits. The first one that
        matches any item is used, and its zero-based index is returned as `alternative`.
        """
        ranks = self._ranks(
            queries.where("NOT arrays_overlap(required, excluded)"), scouting=True
        )
        matched_items = self._items.join(
            ranks.select("rank").distinct(), "rank"
        ).select("rank", "item")
        return join_lookup(ranks, matched_items, ["rank"])

    def _ranks(self, queries: DataFrame, scouting: bool) -> DataFrame:
        initial_state = {"cursor": "0L", "span": f"{FIRST_SPAN}", "reach": "1"}
        state = stage(assign(queries, alternative="0", found="0L", **initial_state))
        results = []
        while (total_cost := _estimate_total_cost(state)) or not results:
            routes = stage(self._routes(state))
            lanes = compute_task_count(
                state.sparkSession, total_cost, FEWEST_PER_LANE, MOST_PER_LANE
            )
            results.append(stage(self._visit(routes, lanes)))
            previous_state = state
            state = stage(self._advanced(routes, results[-1]).select(*state.columns))
            delete_staged(previous_state, routes)
            if scouting and len(results) == 1 and self._block_count > 1 + GROWTH:
                state = self._without_hopeless(state)
        return union_all(results).selectExpr(
            "query", "alternative", "explode(ranks) AS rank"
        )

    def _without_hopeless(self, state: DataFrame) -> DataFrame:
        """Drop queries whose required terms never occur together in an item.

        The directory cannot detect this, so each such query would scan every block. Instead, run
        one probe query without cost limits per distinct set of required terms.
        """
        unmatched_terms = state.where("found = 0 AND size(required) > 1").select(
            "required"
        )
        if unmatched_terms.isEmpty():
            return state
        unbounded_limits = ", ".join(
            f"{INFINITY} AS {limit}" for limit in self._axes.values()
        )
        probes = assign(
            stage(
                assign(
                    unmatched_terms.distinct(), query="monotonically_increasing_id()"
                )
            ),
            wanted="1L",
            excluded="slice(required, 1, 0)",
            alternatives=f"array(struct({unbounded_limits}))",
        )
        unsatisfiable = probes.join(
            self._ranks(probes, scouting=False), "query", "left_anti"
        )
        return stage(
            join_lookup(
                state, unsatisfiable.select("required"), ["required"], "left_anti"
            )
        )

    def _bitmaps(self, queries: DataFrame) -> DataFrame:
        """Build a sparse bitmap per block and queried term, storing only the non-zero words."""
        query_terms = queries.selectExpr(f"{_TERM} AS term").distinct()
        postings = assign(
            self._items, place=f"rank % {BLOCK_ITEMS}", term="explode(terms)"
        )
        return (
            join_lookup(
                postings.select("block", "place", "term"),
                query_terms,
                ["term"],
                "left_semi",
            )
            .groupBy("block", "term", *named_columns(word="place >> 6"))
            .agg(*named_columns(bits="bit_or(1L << int(place & 63))"))
            .groupBy("block", "term")
            .agg(
                *named_columns(
                    holders="sum(bit_count(bits))",
                    words="collect_list(struct(word, bits))",
                )
            )
            .groupBy("block")
            .agg(*named_columns(bitmaps="collect_list(struct(term, holders, words))"))
        )

    def _routes(self, state: DataFrame) -> DataFrame:
        """Add each query's current limits, the `blocks` to scan this pass and the next `cursor`."""
        limits = {
            limit: f"alternatives[alternative].{limit}" for limit in self._axes.values()
        }
        state = assign(state, last_page="(cursor >> 6) + span - 1", **limits)
        pages = f"explode(sequence(cursor >> 6, least(last_page, {self._block_count >> 6})))"
        repartitioned = state.repartition(
            get_shuffle_partitions(state.sparkSession), "query"
        )
        query_terms = assign(assign(repartitioned, page=pages), term=_TERM)
        term_mask = """IF(array_contains(required, term), coalesce(some, 0L), -1L)
                     & IF(array_contains(excluded, term), ~coalesce(every, 0L), -1L)"""
        page_masks = (
            self._holders.join(query_terms, "left", ["query"])
            .groupBy("query", "page", "cursor", "reach", *limits)
            .agg(*named_columns(suiting=f"bit_and({term_mask})"))
        )
        within_limits = " AND ".join(
            f"entry.{axis} <= {limit}" for axis, limit in self._axes.items()
        )
        is_candidate = (
            "entry.block >= cursor AND getbit(suiting, int(entry.block & 63)) = 1"
        )
        first_candidates = f"slice(filter(entries, entry -> {is_candidate} AND {within_limits}).block, 1, reach + 1)"
        candidate_blocks = (
            self._least_costs.join(page_masks, spread_by=["query"])
            .groupBy("query")
            .agg(
                *named_columns(
                    blocks=f"sort_array(flatten(collect_list({first_candidates})))"
                )
            )
        )
        return assign(
            state.join(candidate_blocks, "query"),
            blocks="slice(blocks, 1, reach)",
            cursor="coalesce(get(blocks, reach), last_page + 1 << 6)",
        )

    def _visit(self, routes: DataFrame, lanes: int) -> DataFrame:
        """Return the matching `ranks` for each query and block, omitting empty results.

        `lanes` is the number of salt buckets, allocated to blocks in proportion to their query
        load. Each block is replicated once per bucket allocated to it.
        """
        axes = dict(self._axes)

        def scan_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            items = block["costs"][0].values
            bitmaps = block["bitmaps"][0].values
            results = []
            batch_size = max_queries_per_batch(
                min(pc.max(queries["wanted"]).as_py(), len(items))
            )
            sorted_queries = queries.sort_by(
                [(limit, "ascending") for limit in axes.values()]
            )
            for batch in slice_batches(sorted_queries.to_batches(), batch_size):
                ranks = find_matching_ranks(batch, items, bitmaps, axes)
                result = batch.select(["query", "alternative"]).append_column(
                    "ranks", ranks
                )
                results.append(result.filter(pc.greater(ranks.value_lengths(), 0)))
            return pa.Table.from_batches(results)

        group_keys = ["block", "lane"]
        block_queries = assign(routes, block="explode(blocks)")
        salt_count_expr = f"ceil({lanes} * ({_query_cost_expr()} / {max(_estimate_total_cost(routes), 1)}))"
        salt_counts = LookupTable(
            block_queries.groupBy("block").agg(*named_columns(lanes=salt_count_expr)),
            ["block"],
        )
        salted_queries = salt_counts.join(
            block_queries, spread_by=["query"]
        ).selectExpr(
            *(
                "query",
                "alternative",
                "wanted - found AS wanted",
                "required",
                "excluded",
            ),
            *(*axes.values(), "block", "pmod(xxhash64(query), lanes) AS lane"),
        )
        block_replicas = salt_counts.join(self._blocks, spread_by=["block"]).selectExpr(
            "block", "costs", "bitmaps", "explode(sequence(0L, lanes - 1)) AS lane"
        )
        # These groups are small but compute-heavy, so Spark must not coalesce partitions by size.
        num_partitions = compute_task_count(
            routes.sparkSession, block_replicas.count(), 1, 4
        )
        query_df, block_df = (
            df.repartition(num_partitions, *group_keys)
            for df in (salted_queries, block_replicas)
        )
        cogrouped = query_df.groupBy(*group_keys).cogroup(block_df.groupBy(*group_keys))
        return cogrouped.applyInArrow(
            scan_block, "query bigint, alternative int, ranks array<bigint>"
        )

    def _advanced(self, routes: DataFrame, results: DataFrame) -> DataFrame:
        """Return unfinished queries, set to resume scanning or restart with their next alternative."""
        match_counts = results.groupBy("query").agg(
            *named_columns(given="sum(size(ranks))")
        )
        next_state = assign(
            assign(
                routes.join(match_counts, "query", "left"),
                through=f"cursor >= {self._block_count}",
            ),
            found="found + coalesce(given, 0)",
            alternative="alternative + int(through)",
            cursor="IF(through, 0L, cursor)",
            span=f"least({GROWTH} * span, {MOST_PER_PASS})",
            reach=f"IF(through, 1, least(greatest({GROWTH} * size(blocks), 1), {MOST_PER_PASS}))",
        )
        should_fall_back = "found = 0 AND alternative < size(alternatives)"
        return next_state.where(f"IF(through, {should_fall_back}, found < wanted)")


def _query_cost_expr() -> str:
    return f"sum(least(wanted, {BLOCK_ITEMS}) + {QUERY_COST})"


def _estimate_total_cost(queries: DataFrame) -> int:
    return queries.selectExpr(_query_cost_expr()).first()[0] or 0
