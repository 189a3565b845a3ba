"""Find the top-k sets that each basket fully or nearly contains, without a cross join.

Items are sorted by ascending frequency, and baskets and sets traverse the same prefix tree. A
basket can extend a prefix with any of its later items. A set extends it with its next item, or
skips items up to its remaining missing-item budget. The items that a set shares with a basket
therefore form a path that both follow.

At a node with few sets, baskets check all of them and stop. At a node with many, only the top few
can matter to a basket that shares no further items with them; those are checked, and both sides
descend. This bounds the number of sets a basket checks per node, regardless of the total.

Items are encoded as integers and shuffled only for the first level: Spark partitions both sides
into cells by a path's first item, and each task traverses its cells' subtrees locally. Deeper
levels are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.sql import assign, named_columns
from larder.operators.joins import LookupTable, join_lookup
from larder.operators.ordering import add_row_numbers
from larder.operators.path_search import PathSearch
from larder.runtime import stage, compute_task_count

SETS_PER_PATH = 16
# An item with more sets or baskets than this is split across multiple cells.
ROWS_PER_CELL = 100_000
FEWEST_ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 150_000


def find_best_covered_sets(
    lines: DataFrame,
    sets_df: DataFrame,
    order_cols: Sequence[str],
    k: int,
    max_missing: int,
) -> DataFrame:
    """Return the top `k` sets per basket as `basket_id`, `position`, `missing` and `order_cols`.

    `lines` has (`basket_id`, `item`) rows and may contain duplicates. Each row of `sets_df` has
    distinct `items` and is uniquely identified by `order_cols`. A set matches a basket that
    contains at least one of its items and is missing at most `max_missing`. Matches are ranked by
    fewest missing items, then by `order_cols`. Baskets with no match are omitted.
    """
    if k < 1 or max_missing < 0:
        raise ValueError("The count must be positive, and most_missing not negative.")
    set_items_df = sets_df.selectExpr(
        f"struct({', '.join(order_cols)}) AS entry", "explode(items) AS item"
    )
    item_counts_df = stage(
        set_items_df.groupBy("item").agg(*named_columns(uses="count(*)"))
    )
    indexed_df = add_row_numbers(item_counts_df, [], ["uses", "item"])
    item_codes = LookupTable(
        indexed_df.selectExpr("item", "int(position) AS code"), ["item"]
    )

    def encode_by_frequency(rows: DataFrame, key: str) -> DataFrame:
        return (
            item_codes.join(rows)
            .groupBy(key)
            .agg(*named_columns(items="sort_array(collect_set(code))"))
        )

    candidates_df = stage(
        _top_k_per_group(
            encode_by_frequency(set_items_df, "entry"), "items", "entry", k
        )
    )
    baskets_df = stage(
        encode_by_frequency(lines.select("basket_id", "item").distinct(), "basket_id")
    )
    matches_df = search_covered_sets(
        stage(baskets_df.select("items").distinct()), candidates_df, k, max_missing
    )
    agg_cols = named_columns(
        best=f"slice(sort_array(flatten(collect_list(suiting))), 1, {k})"
    )
    top_matches = LookupTable(
        matches_df.where("size(suiting) > 0").groupBy("items").agg(*agg_cols), ["items"]
    )

    missing_codes_df = top_matches.table.selectExpr(
        "explode(best.missing) AS gaps"
    ).distinct()
    decoded_df = join_lookup(
        assign(missing_codes_df, code="explode_outer(gaps)"),
        item_codes.table,
        ["code"],
        "left",
    )
    missing_items_df = decoded_df.groupBy("gaps").agg(
        *named_columns(missing="sort_array(collect_list(item))")
    )
    exploded_df = top_matches.join(baskets_df).selectExpr(
        "basket_id", "posexplode(best) AS (place, set)"
    )
    ranked_df = assign(
        exploded_df, position="place + 1", gaps="set.missing", entry="set.entry"
    )
    return join_lookup(ranked_df, missing_items_df, ["gaps"]).select(
        "basket_id", "position", "missing", "entry.*"
    )


def search_covered_sets(
    baskets_df: DataFrame, sets_df: DataFrame, k: int, max_missing: int
) -> DataFrame:
    """Return the number of sets `checked` and the top matches (`suiting`) per basket and cell.

    On both sides, `items` must be ascending non-negative integer codes. Sets also have an `entry`
    sort key. The sets at a node are ranked shortest first, which is their rank for a basket that
    contains only that prefix. No set is returned twice for the same basket.
    """
    node_capacity = max(SETS_PER_PATH, k)
    match_fields_ddl = (
        f"lacking: int, entry: {sets_df.schema['entry'].dataType.simpleString()}"
    )
    spark_schema = StructType.fromDDL(
        f"items array<int>, checked bigint, suiting array<struct<{match_fields_ddl}, missing: array<int>>>"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def search_tile(basket_table: pa.Table, set_table: pa.Table) -> pa.Table:
        if not len(basket_table) or not len(set_table):
            return arrow_schema.empty_table()
        search = PathSearch(
            basket_table, set_table.sort_by("rank"), k, max_missing, node_capacity
        )
        return pa.table(
            [basket_table["items"], search.checked, search.suiting()],
            schema=arrow_schema,
        )

    basket_items_df = baskets_df.selectExpr(
        "items", "posexplode(items) AS (place, item)"
    )
    prefix_expr = f"slice(items, 1, {max_missing + 1})"
    set_items_df = sets_df.selectExpr(
        "entry", "items", f"posexplode({prefix_expr}) AS (place, item)"
    )
    basket_items_df, set_items_df = _assign_tiles(basket_items_df, set_items_df)
    ranked_df = assign(
        set_items_df, rank="row_number() OVER (PARTITION BY tile ORDER BY entry)"
    )
    return (
        basket_items_df.groupBy("tile")
        .cogroup(ranked_df.groupBy("tile"))
        .applyInArrow(search_tile, spark_schema)
    )


def _assign_tiles(visits: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add `cell` and `tile` to both sides and co-partition them, with one task per tile.

    For each item, basket rows (`visits`) are salted by `lane` and set rows (`offers`) by `part`.
    Each side is replicated across the other's salt values; a cell is one (`lane`, `part`) pair.
    """
    basket_counts_df = visits.groupBy("item").agg(*named_columns(visits="count(*)"))
    counts_df = basket_counts_df.join(
        offers.groupBy("item").agg(*named_columns(offers="count(*)")), "item"
    )
    basket_buckets, set_buckets = (
        f"ceil({count_col} / {ROWS_PER_CELL})" for count_col in ("visits", "offers")
    )
    bucket_lookup = LookupTable(
        assign(counts_df, lanes=basket_buckets, parts=set_buckets), ["item"]
    )
    [(total_rows,)] = bucket_lookup.table.selectExpr(
        "sum(visits * parts + offers * lanes)"
    ).collect()
    num_tiles = compute_task_count(
        visits.sparkSession, total_rows or 0, FEWEST_ROWS_PER_TASK, MOST_ROWS_PER_TASK
    )

    def partition_by_tile(
        rows: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt_exprs = {
            salt_col: f"pmod(xxhash64({key}), {salt_col}s)",
            replica_col: f"explode(sequence(0, {replica_col}s - 1))",
        }
        cell_expr = "shiftleft(bigint(item), 32) + part * lanes + lane"
        salted_df = assign(
            assign(bucket_lookup.join(rows), **salt_exprs), cell=cell_expr
        )
        tile_expr = f"int(pmod(xxhash64(cell), {num_tiles})) AS tile"
        tiled_df = salted_df.selectExpr(*rows.drop("item").columns, "cell", tile_expr)
        return tiled_df.repartitionById(num_tiles, "tile")

    return partition_by_tile(visits, "items", "lane", "part"), partition_by_tile(
        offers, "entry", "part", "lane"
    )


def _top_k_per_group(rows: DataFrame, group: str, order_col: str, k: int) -> DataFrame:
    """Return the top `k` rows per group. Spark pushes the limit down ahead of the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {group} ORDER BY {order_col})"
    return (
        assign(rows, position=row_number_expr)
        .where(f"position <= {k}")
        .drop("position")
    )
