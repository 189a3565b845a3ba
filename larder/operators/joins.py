"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from larder.functions.sql import assign, quote_identifier
from larder.runtime import materialise

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_LANE = 500_000
MAX_HOT_KEYS = 10_000


class LookupTable:
    """A lookup table with few rows per key, for joining to data whose keys may be heavily skewed.

    The table's size is measured once. A small table is broadcast, which avoids shuffling the left
    side. Otherwise hot keys are salted, and only the lookup rows for those keys are replicated,
    once per salt bucket.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialise(table)
        self.keys = list(keys)
        self.is_small = fits_broadcast(self.table)

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join `rows`, as the left side, to the table: inner, left, left_semi or left_anti.

        The salt is a hash of the whole row, or of the `spread_by` columns, so it is deterministic
        across task retries. Deduplicate first: identical rows would share a salt bucket.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        hot_keys = F.broadcast(self._hot_keys(rows))
        row_hash = (
            f"xxhash64({', '.join(map(quote_identifier, spread_by or rows.columns))})"
        )
        # Null keys never match, so spread those rows across partitions to avoid skewing one task.
        has_null_key = " OR ".join(
            f"{quote_identifier(key)} IS NULL" for key in self.keys
        )
        salted = assign(
            rows.join(hot_keys, self.keys, "left"),
            _lane=f"IF({has_null_key}, {row_hash}, nvl2(_lanes, pmod({row_hash}, _lanes), 0L))",
        )
        replicated = assign(
            self.table.join(hot_keys, self.keys, "left"),
            _lane="explode(sequence(0L, coalesce(_lanes, 1L) - 1))",
        )
        # Use a sort-merge join: the table is known to be large, regardless of Spark's estimate.
        lookup = replicated.drop("_lanes").hint("merge")
        return (
            salted.drop("_lanes").join(lookup, [*self.keys, "_lane"], how).drop("_lane")
        )

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return the most frequent keys and the number of salt buckets for each.

        Any key dropped by the cap accounts for under 1/MAX_HOT_KEYS of the rows.
        """
        counts = rows.groupBy(*self.keys).agg(F.expr("count(*) AS _rows"))
        hot_keys = counts.where(f"_rows > {ROWS_PER_LANE}").orderBy(F.desc("_rows"))
        num_buckets = F.expr(f"ceil(_rows / {ROWS_PER_LANE}) AS _lanes")
        return materialise(hot_keys.limit(MAX_HOT_KEYS).select(*self.keys, num_buckets))


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a single-use `LookupTable`."""
    return LookupTable(table, keys).join(rows, how)


def measured(table: DataFrame) -> DataFrame:
    """Materialise a table and hint a broadcast join if it is small, otherwise a sort-merge join.

    Use only when the join keys cannot be skewed.
    """
    materialised = materialise(table)
    return (
        F.broadcast(materialised)
        if fits_broadcast(materialised)
        else materialised.hint("merge")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of `rows` is within the broadcast threshold.

    The size is computed from the data rather than inferred from file sizes.
    """
    size_exprs = [
        _estimate_value_bytes(quote_identifier(field.name), field.dataType)
        for field in rows.schema
    ]
    [(total_bytes,)] = rows.selectExpr(f"sum(8 + {' + '.join(size_exprs)})").collect()
    return (total_bytes or 0) <= BROADCAST_BYTES


def _estimate_value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        field_sizes = [
            _estimate_value_bytes(
                f"{value}.{quote_identifier(field.name)}", field.dataType
            )
            for field in kind
        ]
        return f"({' + '.join(['16L', *field_sizes])})"
    if isinstance(kind, ArrayType):
        element_size = _estimate_value_bytes("entry", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (bytes, entry) -> bytes + {element_size}), 8L)"
    return "8L"
