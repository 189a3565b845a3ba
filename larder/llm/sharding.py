"""Shard documents using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential waiting time derived from a hash of the key and the
child's name, divided by its weight. The child with the shortest wait is selected, so keys are
distributed in proportion to weight. Each wait is independent of the other children, so after a
weight change a key's path diverges only where it moves into or out of a reweighted subtree.

A shard can be closed (planned but not yet populated, or drained). It keeps its weight in the tree,
and its keys fall back to the open shard with the next shortest wait. Opening or closing a shard
therefore only moves keys into or out of that shard, and all other shards stay balanced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import (
    INFINITY,
    SEED,
    array,
    assign,
    named_columns,
    number,
    quote_identifier,
    text,
)
from larder.llm.documents import rename_conflicting_columns, unique_column_name
from larder.runtime import materialise, get_shuffle_partitions

LEVELS = ("region", "rack", "shard")
STRIPES_PER_PARTITION = 8


@dataclass(frozen=True)
class Shard:
    """A leaf node in the shard topology."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    is_open: bool = True

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, str(self.number)


@dataclass(frozen=True)
class Topology:
    """The shard hierarchy. A region's or rack's weight is the sum over its open and closed shards."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if not any(shard.is_open for shard in self.shards):
            raise ValueError("At least one shard must be open")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError("Shard weights must be finite and positive")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Every shard needs a number of its own")

    @classmethod
    def uniform(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> Topology:
        """Build a topology of equally weighted shards, padding the last region with closed ones."""
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            [
                Shard(
                    f"region-{n // shards_per_region}",
                    f"rack-{n // shards_per_rack}",
                    n,
                    is_open=n < num_shards,
                )
                for n in range(
                    shards_per_region * math.ceil(num_shards / shards_per_region)
                )
            ]
        )


def place(
    df: DataFrame, topology: Topology, key: str = "doc_id", seed: int = SEED
) -> DataFrame:
    """Add `region`, `rack` and `shard`, derived deterministically from the key and topology.

    Requires no shuffle. Equal keys map to the same shard, as do all null keys. All columns pass
    through; any that conflict with an added column are renamed to `input_<name>`.
    """
    hash_col = unique_column_name(df, "drawn")
    index_cols = [unique_column_name(df, f"{level}_pick") for level in LEVELS]
    assigned = assign(
        df, **{hash_col: f"xxhash64(string({quote_identifier(key)}), {seed})"}
    )
    assigned = rename_conflicting_columns(assigned, *LEVELS)
    nodes = _build_subtree_literal(
        sorted(topology.shards, key=lambda shard: shard.path)
    )
    name_exprs = []
    for depth, (node, index_col) in enumerate(zip(LEVELS, index_cols)):
        candidate = f"struct({_exponential_wait(hash_col, node)} + {_open_shard_delay(hash_col, depth)} AS due, place AS place)"
        argmin_expr = (
            f"array_min(transform({nodes}, ({node}, place) -> {candidate})).place"
        )
        assigned = assign(assigned, **{index_col: argmin_expr})
        name_exprs.append(f"{nodes}[{index_col}].name")
        nodes = f"{nodes}[{index_col}].children"
    region, rack, shard = name_exprs
    return assign(assigned, region=region, rack=rack, shard=f"int({shard})").drop(
        hash_col, *index_cols
    )


def shard_documents(
    docs: DataFrame, topology: Topology, key: str = "doc_id", seed: int = SEED
) -> DataFrame:
    """Assign shards with `place` and add `slot`, a contiguous zero-based index within each shard.

    Slots are ordered by a hash of `doc_id` and, if present, `text`, which gives each shard a
    reproducible random order. Rows that match on both columns (including nulls) get adjacent slots.
    Each shard is split into hash ranges (stripes) that are numbered in parallel and offset by the
    cumulative row count of earlier stripes, so no task holds an entire shard. Texts of any length
    pass through, and empty input produces empty output.
    """
    sort_col, stripe_col, offset_col = (
        unique_column_name(docs, name) for name in ("mixed", "stripe", "first_slot")
    )
    target_stripes = STRIPES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    stripe_bits = math.ceil(target_stripes / len(topology.shards)).bit_length()
    hash_inputs = "doc_id, text" if "text" in docs.columns else "doc_id"
    assigned = rename_conflicting_columns(place(docs, topology, key, seed), "slot")
    assigned = assign(assigned, **{sort_col: f"xxhash64({seed}, {hash_inputs})"})
    striped = assign(
        assigned,
        **{
            stripe_col: f"struct(shard, shiftright({sort_col}, {64 - stripe_bits}) AS part)"
        },
    )
    stripe_counts = striped.groupBy(stripe_col).agg(*named_columns(size="count(*)"))
    offset_expr = f"sum(size) OVER (PARTITION BY {stripe_col}.shard ORDER BY {stripe_col}.part) - size"
    # Safe to broadcast: one row per stripe, bounded by topology and partition count, not data size.
    offsets = F.broadcast(
        materialise(
            stripe_counts.selectExpr(stripe_col, f"{offset_expr} AS {offset_col}")
        )
    )
    index_in_stripe = (
        f"row_number() OVER (PARTITION BY {stripe_col} ORDER BY {sort_col}, doc_id) - 1"
    )
    with_slots = assign(
        striped.join(offsets, stripe_col, "left"),
        slot=f"{offset_col} + {index_in_stripe}",
    )
    return with_slots.drop(sort_col, stripe_col, offset_col)


def _build_subtree_literal(shards: Sequence[Shard], depth: int = 0) -> str:
    """Build a nested SQL literal for the subtrees at `depth`. `shards` must be sorted by path."""
    nodes = []
    for path, group in groupby(shards, lambda shard: shard.path[: depth + 1]):
        subtree_shards = list(group)
        fields = {
            "name": text(path[-1]),
            "salt": f"xxhash64({', '.join(map(text, path))})",
            "weight": number(sum(shard.weight for shard in subtree_shards)),
            "all_open": str(all(shard.is_open for shard in subtree_shards)),
        }
        if depth + 1 < len(LEVELS):
            fields["children"] = _build_subtree_literal(subtree_shards, depth + 1)
        nodes.append(
            f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
        )
    return array(nodes)


def _exponential_wait(hash_col: str, node: str) -> str:
    hash_bits = f"shiftrightunsigned(xxhash64({hash_col}, {node}['salt']), 12)"
    return f"-ln(({hash_bits} + 0.5D) / {number(2**52)}) / {node}['weight']"


def _open_shard_delay(hash_col: str, depth: int) -> str:
    """Build SQL for the extra wait between a node's earliest shard and its earliest open shard.

    The exponential distribution is memoryless, so the gaps between children's waits are themselves
    independent exponential waits.
    """
    node, delay = LEVELS[depth], INFINITY
    if depth + 1 < len(LEVELS):
        child = LEVELS[depth + 1]
        wait = _exponential_wait(hash_col, child)
        min_open_wait, min_wait = (
            f"array_min(transform({node}['children'], {child} -> {wait_expr}))"
            for wait_expr in (
                f"{wait} + {_open_shard_delay(hash_col, depth + 1)}",
                wait,
            )
        )
        delay = f"{min_open_wait} - {min_wait}"
    return f"IF({node}['all_open'], 0D, {delay})"
