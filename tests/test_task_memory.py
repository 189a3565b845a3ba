"""Test per-task memory usage during search and model training."""

import tracemalloc

import numpy as np
import pyarrow as pa
from larder.ml.blocks import RowBlocks


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_single_precision_rows_are_not_upcast(spark):
    for value_expr, itemsize in (("float(id)", 4), ("double(id)", 8), ("int(id)", 8)):
        blocks = RowBlocks(spark.range(10), "id", f"array({value_expr})", 10)
        assert blocks.sum_tasks(lambda rows: (rows.nbytes, rows.sum()), (), ()) == [
            10 * itemsize,
            45,
        ]
