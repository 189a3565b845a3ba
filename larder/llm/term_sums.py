"""Sum term weights per text, using a weight table of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larder.functions.sql import assign, named_columns
from larder.llm.bit_filter import broadcast_bit_filter
from larder.llm.documents import stage_text_scan
from larder.llm.words import HashSequences, counts_to_offsets, slice_text_batches
from larder.operators.joins import LookupTable

# Weights are summed as fixed-point integers, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**28


def sum_term_weights(
    texts: DataFrame,
    extract_terms: Callable[[pa.RecordBatch], HashSequences],
    term_weights: DataFrame,
    max_entries: int,
) -> DataFrame:
    """Replace `text` with its term count (`terms`) and the sum of their weights (`total`).

    `term_weights` has a `weight` and a `frequency` per `term`; missing terms have zero weight. Up
    to `max_entries` of the most frequent terms are broadcast and summed during the scan. The rest
    are joined to the texts that may contain them, so the totals do not depend on that limit.
    """
    term_weights = assign(
        term_weights,
        weight=f"bigint(rint(weight * {_FIXED_POINT_SCALE}))",
        level="floor(log2(frequency))",
    )
    counts = dict(term_weights.groupBy("level").count().collect())
    overflow_levels = [
        n for n in counts if sum(counts[m] for m in counts if m >= n) > max_entries
    ]
    is_rare = f"level <= {max(overflow_levels, default=-1)}"
    rare, frequent = (
        term_weights.where(c).select("term", "weight")
        for c in (is_rare, f"NOT {is_rare}")
    )
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent.toArrow()]
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_index = pd.Index(frequent_broadcast.value[0])
        weights = np.append(frequent_broadcast.value[1], 0)
        for batch in slice_text_batches(batches):
            terms = extract_terms(batch)
            totals = np.diff(
                counts_to_offsets(weights[term_index.get_indexer(terms.values)])[
                    terms.offsets
                ]
            )
            rare_candidates = terms.at(rare_filter.passing(terms.values)).to_arrow()
            passthrough = batch.drop_columns("text").columns
            yield pa.record_batch(
                [*passthrough, terms.counts, totals, rare_candidates], schema.names
            )

    added_fields = StructType.fromDDL(
        "terms bigint, total bigint, open_terms array<bigint>"
    )
    schema = StructType([*texts.drop("text").schema, *added_fields])
    with broadcast_bit_filter(rare, "term") as rare_filter:
        with_row_ids = assign(
            texts.mapInArrow(scan_batches, schema), row="monotonically_increasing_id()"
        )
        scanned = stage_text_scan(with_row_ids)
    frequent_broadcast.destroy()

    if overflow_levels:
        candidates = scanned.selectExpr("row", "explode(open_terms) AS term")
        matched = LookupTable(rare, ["term"]).join(candidates, "inner", ["row"])
        rare_totals = matched.groupBy("row").agg(*named_columns(rest="sum(weight)"))
        scanned = assign(
            scanned.join(rare_totals, "row", "left"), total="total + coalesce(rest, 0)"
        )
    return assign(scanned, total=f"total / {_FIXED_POINT_SCALE}").drop(
        "open_terms", "row", "rest"
    )
