"""Exact and near-duplicate line removal with MinHash, using only DataFrame operations.

Shingles are sliced from fixed-width encodings, so accessing a character needs no scan from the
start of the line. Verification uses UTF-32. Signatures use the cheaper UTF-16, in which only the
rare characters outside the Basic Multilingual Plane count twice.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.sql import SEED, assign, named_columns
from larder.llm.documents import (
    join_document_results,
    select_keyed_texts,
    rename_conflicting_columns,
    unique_column_name,
)
from larder.llm.linking import (
    LARGE_FAST_MAP,
    SetTable,
    threshold_to_fraction,
    find_similar_components,
)
from larder.operators.joins import join_lookup
from larder.runtime import default_settings, delete_staged, stage

_LOW_32_BITS = 2**32 - 1


@dataclass(frozen=True)
class LshConfig:
    """LSH settings: shingles of length `characters` are hashed into `bands` of `rows` MinHashes.

    Each shingle contributes to only one band, so the cost per character is independent of the
    number of bands. The defaults give 99.7% recall at similarity 0.8, and 99.95% at 0.85.

    Templated lines can skew a bucket without meeting the similarity threshold. If more than `crowd`
    lines are outside a bucket's largest cluster, its lines are paired by their rarest shingles
    instead (prefix filtering). Neither strategy loses matches; above that limit, sorting shingles
    is cheaper than comparing all pairs.
    """

    characters: int = 10
    bands: int = 8
    rows: int = 3
    crowd: int = 512

    def recall(self, similarity: float) -> float:
        """Return the probability that two long lines collide in any band (higher for short lines)."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def starts(self, width: int) -> str:
        """Build SQL for the shingle start positions in `coded`. A short line is a single shingle."""
        return f"sequence(1, greatest(length(coded) - {width * self.characters}, 0) + 1, {width})"

    def shingle(self, width: int) -> str:
        return f"xxhash64(substring(coded, start, {width * self.characters}))"

    def shingle_set(self, line: str) -> str:
        shingles = (
            f"transform({self.starts(width=4)}, start -> {self.shingle(width=4)})"
        )
        return f"array_distinct(transform(array(encode({line}, 'UTF-32')), coded -> {shingles})[0])"


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, lsh_config: LshConfig = LshConfig()
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one line per cluster of similar lines.

    Two lines are linked if they share a bucket, or are both in oversized buckets, and the exact
    Jaccard similarity of their character shingles is at least `similarity`. The first line of each
    connected component is kept, ordered by `doc_id` (nulls last) and then by position. Lines are
    split on line feeds and identified by a 64-bit hash.

    Returns every row with its updated `text`, original line count `n_lines`, and `n_removed`. Blank
    lines are always kept. A null text stays null and has no lines; a text that loses all its lines
    becomes empty. Rows with the same id and text count as one document and get the same result.
    Long texts and lines are not truncated, and empty input gives empty output. Other columns pass
    through; any whose name conflicts with an added column is renamed to `input_<name>`.
    """
    docs = rename_conflicting_columns(docs, "n_lines", "n_removed")
    lines = _explode_lines(docs)
    roots = cluster_similar_lines(lines, similarity, lsh_config)
    duplicates = _find_duplicate_lines(lines.drop("line"), roots)
    removed_col = unique_column_name(docs, "gone")
    lines_col = unique_column_name(docs, "parts")
    removed_positions = duplicates.groupBy("doc").agg(
        *named_columns(**{removed_col: "collect_set(position)"})
    )
    annotated = assign(
        join_document_results(docs, removed_positions, "left"),
        **{lines_col: "split(text, '\\n')"},
    )
    retained_lines_expr = f"transform(array_except(sequence(0, size({lines_col}) - 1), {removed_col}), i -> {lines_col}[i])"
    deduplicated = assign(
        annotated,
        text=f"nvl2({removed_col}, array_join({retained_lines_expr}, '\\n'), text)",
        n_lines=f"bigint(coalesce(array_size({lines_col}), 0))",
        n_removed=f"bigint(coalesce(array_size({removed_col}), 0))",
    )
    return deduplicated.drop(removed_col, lines_col)


def cluster_similar_lines(
    lines: DataFrame, similarity: float, lsh_config: LshConfig
) -> DataFrame:
    """Map each line hash `id` to its cluster's smallest id (`root`). Roots themselves are omitted."""
    postings = _assign_lsh_buckets(lines, lsh_config)
    bucket_sizes = (
        postings.groupBy("bucket")
        .agg(*named_columns(crowd="count(*)"))
        .where("crowd > 1")
    )
    collisions_by_id = join_lookup(postings, bucket_sizes, ["bucket"]).groupBy("id")
    candidates = stage(
        collisions_by_id.agg(
            *named_columns(
                buckets="sort_array(collect_list(bucket))", company="sum(crowd)"
            )
        )
    )
    line_counts = _count_line_occurrences(
        join_lookup(lines, candidates.select("id"), ["id"], "left_semi")
    )
    candidate_lines = stage(assign(line_counts.join(candidates, "id"), group="id"))
    delete_staged(postings, candidates)
    # Break ties in collision count by frequency: the most copied line is most likely the original.
    groups = candidate_lines.selectExpr(
        "group", "1L AS members", "(company, copies) AS centrality", "buckets"
    )
    sets = SetTable(
        candidate_lines.selectExpr("id", "group", "line AS content"),
        lsh_config.shingle_set,
    )
    return find_similar_components(
        groups, sets, threshold_to_fraction(similarity), crowd=lsh_config.crowd
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return `doc`, `position`, `line` and its hash `id` for every non-blank line."""
    lines = select_keyed_texts(docs).selectExpr(
        "doc", "posexplode(split(text, '\\n')) AS (position, line)"
    )
    return assign(
        lines.where(r"ascii(line) > 32 OR line RLIKE '\\S'"), id="xxhash64(line)"
    )


def _count_line_occurrences(lines: DataFrame) -> DataFrame:
    return lines.groupBy("id").agg(*named_columns(line="min(line)", copies="count(*)"))


def _assign_lsh_buckets(lines: DataFrame, lsh_config: LshConfig) -> DataFrame:
    """Assign a bucket per distinct line and band. Shingles exist only inside one codegen loop."""
    encoded = _count_line_occurrences(lines).selectExpr(
        "id", "encode(line, 'UTF-16BE') AS coded"
    )
    starts = encoded.selectExpr(
        "id", "coded", f"explode({lsh_config.starts(width=2)}) AS start"
    )
    shingles = starts.selectExpr("id", f"{lsh_config.shingle(width=2)} AS shingle")
    banded = shingles.selectExpr(
        "id",
        f"((shingle >>> 32) * {lsh_config.bands}) >> 32 AS band",
        f"shingle & {_LOW_32_BITS} AS value",
    )
    # Multiplying by an odd number permutes the 32-bit values.
    rng = random.Random(SEED)
    minhash_exprs = {
        f"least_{row}": f"min((value * {rng.getrandbits(31) | 1}L) & {_LOW_32_BITS})"
        for row in range(lsh_config.rows)
    }
    signatures = banded.groupBy("id", "band").agg(*named_columns(**minhash_exprs))
    buckets = signatures.selectExpr(
        f"xxhash64(band, {', '.join(minhash_exprs)}) AS bucket", "id"
    )
    with default_settings(lines.sparkSession, LARGE_FAST_MAP):
        return stage(buckets)


def _find_duplicate_lines(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `doc` and `position` of every line except the first in its cluster."""
    clustered = stage(
        join_lookup(occurrences, roots, ["id"], "left").selectExpr(
            "coalesce(root, id) AS family",
            "struct(doc.id IS NULL AS last, doc, position) AS place",
        )
    )
    clusters = clustered.groupBy("family").agg(
        *named_columns(keeper="min(place)", lines="count(*)")
    )
    repeated_lines = join_lookup(
        clustered, clusters.where("lines > 1").drop("lines"), ["family"]
    )
    return repeated_lines.where("place != keeper").select("place.doc", "place.position")
