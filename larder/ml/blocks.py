"""Repeated aggregation over numeric rows, shared by the iterative learners.

Grid search and cross-validation fit dozens of small models to the same rows. A single pass serves
all of them: each task computes partial sums with NumPy and emits them as numeric rows, which Spark
then groups and sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import assign, deterministic_sum, named_columns
from larder.runtime import materialise, compute_training_task_count

# Partial (per-task) or final aggregates: one array per declared shape.
Sums = Sequence[np.ndarray]
Shape = tuple[int, ...]

FEWEST_ROWS_PER_TASK = 400
MOST_ROWS_PER_TASK = 500_000
NUMBERS_PER_REDUCER = 200_000

_BLOCKS = "width bigint, kind string, numbers binary"
_ROWS = "slot bigint, value double"


class RowBlocks:
    """A DataFrame's `vector_expr` arrays, materialised as matrix blocks in each partition.

    Rows are partitioned and sorted by `key`, so the blocks are reproducible on any cluster. Float
    vectors stay in single precision; all other types are cast to double.
    """

    def __init__(self, rows: DataFrame, key: str, vector_expr: str, row_count: int):
        if not row_count:
            raise ValueError("There are no rows to learn from.")
        self.count = row_count
        self.tasks = compute_training_task_count(
            row_count, FEWEST_ROWS_PER_TASK, MOST_ROWS_PER_TASK
        )
        vectors_df = rows.selectExpr(f"{key} AS key", f"{vector_expr} AS vector")
        partitioned_df = (
            vectors_df.repartition(self.tasks, "key")
            .sortWithinPartitions("key")
            .drop("key")
        )
        self._blocks = materialise(
            partitioned_df.mapInArrow(_serialize_blocks, _BLOCKS)
        )
        self._fits, self._lock = 0, Lock()

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the blocks on the executors during a fit. Lost blocks are reloaded from storage."""
        with self._lock:
            self._fits += 1
            if self._fits == 1:
                self._blocks.persist()
        try:
            yield
        finally:
            with self._lock:
                self._fits -= 1
                if not self._fits:
                    self._blocks.unpersist()

    def map_tasks(self, map_fn: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
        """Apply `map_fn`, which returns a dict of columns, to each partition's full matrix."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if blocks := list(_deserialize_blocks(batches)):
                matrix = np.vstack(blocks)
                blocks.clear()
                yield pa.record_batch(map_fn(matrix))

        return self._blocks.mapInArrow(map_partition, schema)

    def sum_tasks(self, agg_fn: Callable[[np.ndarray], Sums], *shapes: Shape) -> Sums:
        """Apply `agg_fn` to each partition's full matrix and sum the results."""
        return self._reduced(
            self.map_tasks(lambda matrix: _to_sparse_rows(agg_fn(matrix)), _ROWS),
            shapes,
        )

    def sum_blocks(
        self, agg_fn: Callable[[np.ndarray], Sums], *shapes: Shape, maxima: int = 0
    ) -> Sums:
        """Apply `agg_fn` to each block of a few thousand rows and sum the results.

        The first `maxima` arrays are reduced with max instead of sum and must be non-negative.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if sums := _merge_partials(
                map(agg_fn, _deserialize_blocks(batches)), maxima
            ):
                yield pa.record_batch(_to_sparse_rows(sums))

        return self._reduced(
            self._blocks.mapInArrow(aggregate_partition, _ROWS), shapes, maxima
        )

    def sum_against_all(
        self, agg_fn: Callable[[np.ndarray, Iterator[np.ndarray]], Sums], *shapes: Shape
    ) -> Sums:
        """Call `agg_fn` with each block and an iterator over all blocks, and sum the results.

        The cost is quadratic in the row count, but a task holds only a few blocks at a time.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for b in batches
                for row in zip(b["reader"].to_pylist(), _deserialize_blocks([b]))
            )
            for _, reader_rows in groupby(rows, key=lambda row: row[0]):
                blocks = (block for _, block in reader_rows)
                yield pa.record_batch(_to_sparse_rows(agg_fn(next(blocks), blocks)))

        indexed_df = assign(self._blocks, turn="monotonically_increasing_id()")
        block_ids = F.lit(indexed_df.select("turn").toArrow()["turn"].to_numpy())
        outer_df = assign(indexed_df, reader="turn").withColumn("turn", F.lit(-1))
        replicated_df = outer_df.unionByName(
            indexed_df.withColumn("reader", F.explode(block_ids))
        )
        sorted_df = replicated_df.repartition(
            self.tasks, "reader"
        ).sortWithinPartitions("reader", "turn")
        return self._reduced(sorted_df.mapInArrow(aggregate_partition, _ROWS), shapes)

    def _reduced(
        self, numbers: DataFrame, shapes: Sequence[Shape], maxima: int = 0
    ) -> Sums:
        """Aggregate `value` by `slot` exactly, so the result does not depend on row order."""
        offsets = np.cumsum([0, *map(math.prod, shapes)])
        num_reducers = math.ceil(self.tasks * offsets[-1] / NUMBERS_PER_REDUCER)
        total_expr = (
            f"IF(slot < {offsets[maxima]}, max(value), {deterministic_sum('value')})"
        )
        totals_df = (
            numbers.repartition(num_reducers, "slot")
            .groupBy("slot")
            .agg(*named_columns(total=total_expr))
        )
        table = totals_df.toArrow()
        totals = np.zeros(offsets[-1])
        totals[table["slot"].to_numpy()] = table["total"].to_numpy()
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(totals, offsets[1:]), shapes)
        ]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def per_row(
    batch_fn: Callable[[np.ndarray], np.ndarray], vector_expr: str, return_type: str
) -> Column:
    """Apply `batch_fn` to the array expression `vector_expr` as a vectorised Arrow UDF.

    `batch_fn` takes a matrix and returns one scalar or one vector per input row.
    """

    def apply_batch(vectors: pa.Array) -> pa.Array:
        result = batch_fn(as_matrix(vectors))
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(len(result) + 1) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(apply_batch, return_type)(F.expr(vector_expr))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances via a matrix product (fast, but has rounding error)."""
    left = np.column_stack(
        [-2 * points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    right = np.column_stack(
        [others, np.ones(len(others)), np.square(others).sum(axis=1)]
    )
    sq_distances = left @ right.T
    return np.abs(sq_distances, out=sq_distances)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = as_matrix(batch["vector"])
        dtype = "float32" if block.dtype == np.float32 else "float64"
        payload = block.astype(dtype, copy=False).tobytes()
        yield pa.record_batch(
            {"width": [block.shape[1]], "kind": [dtype], "numbers": [payload]}
        )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for width, dtype, payload in zip(
            batch["width"], batch["kind"], batch["numbers"]
        ):
            yield np.frombuffer(payload.as_buffer(), dtype.as_py()).reshape(
                -1, width.as_py()
            )


def _to_sparse_rows(sums: Sums) -> dict[str, np.ndarray]:
    """Flatten and concatenate the arrays into `slot` and `value` columns, omitting zeros."""
    values = np.concatenate([np.ravel(part) for part in sums], dtype=np.float64)
    nonzero_indices = np.flatnonzero(values)
    return {"slot": nonzero_indices, "value": values[nonzero_indices]}


def _merge_partials(parts: Iterable[Sums], maxima: int) -> Sums:
    def combine(acc: Sums, part: Sums) -> Sums:
        pairs = enumerate(zip(acc, part))
        return [
            np.maximum(a, b) if i < maxima else a + b for i, (a, b) in pairs
        ] or part

    return reduce(combine, parts, ())
