"""Exact near-duplicate detection using a grouped prefix join on word shingles.

Under any global ordering, two sets with Jaccard similarity at least t share an element within the
first 1 - t fraction of each. The join builds these prefixes rarest first, groups texts with the
same prefix and size, applies size and positional filters to group pairs, and verifies the members.

Sorting by frequency is expensive, so two lossless steps run first: identical texts are
deduplicated, and texts that share too few shingles with the rest of the corpus are filtered out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.sql import assign, named_columns
from larder.llm.documents import (
    join_document_results,
    select_keyed_texts,
    stage_text_scan,
)
from larder.llm.linking import (
    SetTable,
    positional_filter,
    threshold_to_fraction,
    build_prefixes,
    find_similar_components,
)
from larder.llm.words import (
    WHITE_SPACE,
    HashSequences,
    counts_to_offsets,
    slice_text_batches,
    words,
)
from larder.operators.joins import measured
from larder.runtime import delete_staged, get_shuffle_partitions, stage

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
TEXT_BYTES_PER_RANGE = 24 * 2**20
# Fraction of the overlap required for a match that the prefilter checks for.
PREFILTER_OVERLAP = Fraction(1, 4)

_DIGEST_EXPR = "substring(unhex(sha2(coalesce(text, ''), 256)), 1, 16)"


def near_duplicate_components(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Texts are split on whitespace, with ASCII letters lowercased. Two documents are connected if
    the Jaccard similarity of their shingle sets, as 64-bit hashes, is at least `similarity`. A text
    shorter than `shingle_words` forms a single shingle. Null texts and texts without words never
    match. Long texts are not truncated. Duplicate rows are preserved, and empty input gives empty
    output. Rows with a null id are compared but never supply the component id. Other columns are
    ignored.
    """
    components = _assign_components(
        docs, threshold_to_fraction(similarity), shingle_words
    )
    return components.selectExpr(
        "doc.id AS doc_id", "n_shingles", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each of `near_duplicate_components`.

    Documents without words are all kept. At most one row is kept per (id, text) pair. All columns
    are preserved, regardless of their names.
    """
    components = _assign_components(
        docs, threshold_to_fraction(similarity), shingle_words
    )
    doc_status = components.groupBy("doc").agg(
        *named_columns(stays="every(doc = keeper)", copies="count(*)")
    )
    affected = stage(doc_status.where("NOT stays OR copies > 1"))
    unaffected_docs = join_document_results(docs, affected.select("doc"), "left_anti")
    duplicate_keys = affected.where("stays").select("doc")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    deduplicated_docs = join_document_results(
        docs, duplicate_keys, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unaffected_docs.union(deduplicated_docs)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> HashSequences:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes = words(texts, WHITE_SPACE)
    ngram_hashes = word_hashes.ngrams(shingle_words)
    shingles = [ngram_hashes[text_index] for text_index in range(len(texts))]
    for text_index in np.flatnonzero(
        (word_hashes.counts > 0) & (word_hashes.counts < shingle_words)
    ):
        hashes = word_hashes[text_index]
        shingles[text_index] = (
            HashSequences(hashes, counts_to_offsets([len(hashes)]))
            .ngrams(len(hashes))
            .values
        )
    sorted_shingles = HashSequences(
        np.concatenate([np.sort(values) for values in shingles]),
        counts_to_offsets(list(map(len, shingles))),
    )
    is_first = np.ones(len(sorted_shingles.values) + 1, bool)
    is_first[1:-1] = sorted_shingles.values[1:] != sorted_shingles.values[:-1]
    is_first[sorted_shingles.offsets] = True
    return sorted_shingles.where(is_first[:-1])


def _assign_components(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each row's `doc`, `n_shingles` and `keeper` (its component's canonical document)."""
    texts = assign(select_keyed_texts(docs), digest=_DIGEST_EXPR)
    doc_digests = stage(
        texts.selectExpr("doc", "digest", "octet_length(text) AS bytes")
    )
    first_doc_expr = "min_by(doc, (doc.id IS NULL, doc))"
    originals = stage(
        doc_digests.groupBy("digest").agg(
            *named_columns(original=first_doc_expr, bytes="max(bytes)")
        )
    )
    exact_duplicates = (
        doc_digests.join(originals, "digest")
        .where("doc != original")
        .select("doc")
        .distinct()
    )
    [(text_bytes,)] = originals.selectExpr("coalesce(sum(bytes), 0)").collect()

    distinct_texts = texts.join(measured(exact_duplicates), "doc", "left_anti")
    flagged = _prefilter_candidates(
        distinct_texts, text_bytes, threshold, shingle_words
    )
    flagged = flagged.join(originals.selectExpr("digest", "original AS doc"), "digest")
    # Materialize immediately so the generated ids stay stable under recomputation.
    flagged = stage_text_scan(assign(flagged, id="monotonically_increasing_id()"))
    candidates = flagged.where("suspect")
    candidate_texts = texts.join(measured(candidates.select("doc", "id")), "doc")
    roots = _prefix_join(_sets(candidate_texts, shingle_words), threshold)

    with_roots = assign(candidates.join(roots, "id", "left"), root="coalesce(root, id)")
    with_canonical = with_roots.join(
        stage(with_roots.groupBy("root").agg(*named_columns(keeper=first_doc_expr))),
        "root",
    )
    text_components = flagged.join(
        with_canonical.select("digest", "keeper"), "digest", "left"
    ).selectExpr("digest", "n_shingles", "coalesce(keeper, doc) AS keeper")
    return doc_digests.join(stage(text_components), "digest").selectExpr(
        "doc", "n_shingles", "IF(n_shingles = 0, doc, keeper) AS keeper"
    )


def _prefilter_candidates(
    texts: DataFrame, text_bytes: int, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return `n_shingles` per `digest`, flagging texts with enough shared shingles as `suspect`.

    Each text omits its largest hashes, amounting to three quarters of the overlap required for a
    match. The prefixes of two matching texts then still share the remaining quarter. Prefix
    shingles are shuffled as packed, deduplicated arrays, one per batch and hash partition.
    """
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_RANGE),
    )
    suffix_fraction = threshold * (1 - PREFILTER_OVERLAP)
    min_overlap = threshold * PREFILTER_OVERLAP

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _partition_shingles(
                batch,
                build_shingle_sets(batch["text"], shingle_words),
                suffix_fraction,
                num_partitions,
            )

    counts_schema = "owner bigint, digest binary, n_shingles bigint, shared bigint"
    keyed_texts = texts.selectExpr(
        "coalesce(doc.id, doc.text_hash) AS owner", "digest", "text"
    )
    prefix_shingles = keyed_texts.mapInArrow(
        emit_prefixes,
        f"range bigint, shingles binary, owners binary, tallies array<struct<{counts_schema}>>",
    )
    partial_counts = prefix_shingles.groupBy("range").applyInArrow(
        _count_shared_shingles, counts_schema
    )
    totals = partial_counts.groupBy("owner", "digest").agg(
        *named_columns(n_shingles="max(n_shingles)", shared="sum(shared)")
    )
    shared_expr = "sum(shared) OVER (PARTITION BY owner)"
    has_min_overlap = f"{min_overlap.denominator} * {shared_expr} >= {min_overlap.numerator} * n_shingles"
    flagged = assign(totals, suspect=f"n_shingles > 0 AND {has_min_overlap}")
    return flagged.where("digest IS NOT NULL").select("digest", "n_shingles", "suspect")


def _partition_shingles(
    batch: pa.RecordBatch,
    sets: HashSequences,
    suffix_fraction: Fraction,
    num_partitions: int,
) -> pa.RecordBatch:
    """Hash-partition a batch's prefix shingles and count, per text, those shared within the batch.

    Within a partition, shingles unique to one text come first, in the same order as `owners`.
    """
    prefix_lengths = (
        sets.counts
        - sets.counts * suffix_fraction.numerator // suffix_fraction.denominator
    )
    prefixes = sets.where(sets.positions < np.repeat(prefix_lengths, sets.counts))
    order = np.argsort(prefixes.values)
    sorted_hashes = prefixes.values[order]
    run_starts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    shingles = sorted_hashes[run_starts]
    text_indices = prefixes.owners[order[run_starts]]
    is_shared = np.diff(run_starts, append=len(sorted_hashes)) > 1
    shared_counts = prefix_lengths - np.bincount(
        text_indices[~is_shared], minlength=len(batch)
    )
    batch_counts = pa.StructArray.from_arrays(
        [
            batch["owner"],
            batch["digest"],
            pa.array(sets.counts),
            pa.array(shared_counts),
        ],
        ["owner", "digest", "n_shingles", "shared"],
    )

    owner_ids = batch["owner"].to_numpy()
    partition_ids = shingles % num_partitions
    order = np.argsort((2 * partition_ids + is_shared) * len(batch) + text_indices)
    unshared_indices = order[~is_shared[order]]
    counts_partition = owner_ids[0] % num_partitions
    used_partitions = np.union1d(partition_ids, [counts_partition])
    bounds = np.append(used_partitions, num_partitions)

    def pack_by_partition(values: np.ndarray, value_partitions: np.ndarray) -> pa.Array:
        offsets = (8 * np.searchsorted(value_partitions, bounds)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(used_partitions), buffers)

    return pa.record_batch(
        {
            "range": used_partitions,
            "shingles": pack_by_partition(shingles[order], partition_ids[order]),
            "owners": pack_by_partition(
                owner_ids[text_indices[unshared_indices]],
                partition_ids[unshared_indices],
            ),
            "tallies": pa.ListArray.from_arrays(
                np.int32(len(batch)) * (bounds > counts_partition), batch_counts
            ),
        }
    )


def _count_shared_shingles(shown: pa.Table) -> pa.Table:
    """Return a partition's within-batch shared shingle counts, plus cross-batch counts per owner."""
    shingles = [
        np.frombuffer(packed, np.int64) for packed in shown["shingles"].to_pylist()
    ]
    owner_ids = [
        np.frombuffer(packed, np.int64) for packed in shown["owners"].to_pylist()
    ]
    has_owner = [
        np.arange(len(hashes)) < len(ids) for hashes, ids in zip(shingles, owner_ids)
    ]
    _, inverse, counts = np.unique(
        np.concatenate(shingles), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse[np.concatenate(has_owner)]] > 1
    matched_owner_ids, shared_counts = np.unique(
        np.concatenate(owner_ids)[is_shared], return_counts=True
    )
    batch_counts = pa.Table.from_struct_array(
        shown["tallies"].combine_chunks().flatten()
    )
    cross_batch_counts = pa.table({"owner": matched_owner_ids, "shared": shared_counts})
    return pa.concat_tables(
        [batch_counts, cross_batch_counts], promote_options="default"
    )


def _sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's `id` and its shingle set as `content`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            content = build_shingle_sets(batch["text"], shingle_words).to_arrow()
            yield pa.record_batch({"id": batch["id"], "content": content})

    distinct_texts = texts.select("id", "text").dropDuplicates(["id"])
    return stage_text_scan(
        distinct_texts.mapInArrow(shingle_batches, "id bigint, content array<bigint>")
    )


def _prefix_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join the sets by similarity and return the `id` and component `root` of matched sets."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefixes = stage(build_prefixes(sets, threshold))
    group_keys = ["size", "shared", "buckets"]
    aggregates = named_columns(
        group="min(id)", members="count(*)", centrality="(max(holders), count(*))"
    )
    groups = stage(prefixes.groupBy(*group_keys).agg(*aggregates))
    members = stage(
        sets.join(prefixes.join(groups, group_keys).select("id", "group"), "id")
    )
    delete_staged(sets, prefixes)
    return find_similar_components(
        groups, SetTable(members), threshold, positional_filter(threshold)
    )
