"""Detect benchmark items in training documents using rare n-gram seeds and local alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.sql import assign, named_columns, number
from larder.llm.alignment import MATCH, align
from larder.llm.bit_filter import BitFilter, broadcast_bit_filter
from larder.llm.documents import (
    DOC_KEY_TYPE,
    join_document_results,
    select_keyed_texts,
    stage_text_scan,
)
from larder.llm.words import (
    NON_ALPHANUMERIC,
    HashSequences,
    lowercase_texts,
    slice_text_batches,
    words,
)
from larder.operators.joins import join_lookup, measured
from larder.runtime import slice_batches, stage

PAIRS_PER_BATCH = 2_000
# Seed shapes, as word offsets from the first word. Pairs are robust to heavy editing, and 5-grams
# are long enough to be inherently rare. Unigrams are only used for single-word items.
WORD, PAIR, SPACED_PAIR, PHRASE = SHAPES = ((0,), (0, 1), (0, 2), (0, 1, 2, 3, 4))
# Offsets of the context words around a pair, used to distinguish passages.
SURROUNDINGS = (-2, -1, 1, 2, 3, 4)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and match acceptance.

    An item's seeds are its rare n-grams. A word pair is rare if the number of distinct passages
    containing it is at most `rare_passages`, or `rare_share` of the corpus word count. Counting
    distinct passages keeps a leaked item rare however often it is duplicated. An item's
    `rarest_kept` rarest pairs and its 5-grams are seeds regardless of corpus frequency. Benchmark
    boilerplate is always excluded: n-grams that occur in more than `rare_items` items and in more
    than `rare_factor` times as many items as the item's median n-gram. A passage is aligned with
    an item if it has seed hits from three positions in the item; short items need fewer.

    A passage matches if it reaches `similarity` times the item's self-alignment score, and at
    least the score of `fewest_words` matching words; shorter items must match in full. The score
    of `enough_words` matching words is sufficient regardless of item length.

    Common phrases are excluded: excerpts that occur in more than `rare_documents` distinct texts
    and score below `stock_similarity` of the item's score or below `fewest_words` matching words.
    """

    rare_passages: int = 1_000
    rare_share: float = 1e-6
    rarest_kept: int = 8
    rare_items: int = 10
    rare_factor: float = 4.0
    similarity: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13
    rare_documents: int = 10
    stock_similarity: float = 0.25


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match for each benchmark item (`item_id`, `text`) in each document, if any.

    Returns `doc`, `item_id`, the Smith-Waterman `score`, `similarity` (at most 1) and the match's
    zero-based `first_word` and `last_word`. Case and ASCII punctuation are ignored. Items and
    texts without words never match. Items with identical text are reported under the smallest id.
    """
    texts = select_keyed_texts(docs)
    patterns = stage(_build_patterns(items))
    seeds = stage(
        _select_rare_seeds(texts, stage(_build_item_ngrams(patterns, config)), config)
    )
    passages = _extract_passages(
        texts, _build_candidate_windows(_hits(texts, seeds), seeds)
    )
    locations = passages.selectExpr(
        "doc", "item", "start", "xxhash64(passage) AS wording"
    )
    aligned = join_lookup(
        locations, _verify_matches(passages, patterns, config), ["item", "wording"]
    )
    matches = assign(
        _drop_common_phrases(aligned, config),
        first_word="start + first_word",
        last_word="start + last_word",
    )
    match_expr = f"struct(score, score / ({MATCH} * length) AS similarity, first_word, last_word)"
    best_matches = matches.groupBy("doc", "item_id").agg(
        *named_columns(
            copy=f"max_by({match_expr}, (score, -first_word, -last_word, -length))"
        )
    )
    return best_matches.select("doc", "item_id", "copy.*")


def flag_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched item count and closest match.

    Ties go to the smaller item id. Clean rows, including those without text, have similarity 0
    and a null item. Duplicate rows and null ids are handled like any other row, and long texts
    are not truncated. Empty input gives empty output, an empty benchmark marks every row clean,
    and other columns are ignored.
    """
    match_expr = "struct(item_id, similarity, first_word, last_word)"
    doc_matches = (
        find_benchmark_matches(docs, items, config)
        .groupBy("doc")
        .agg(
            *named_columns(
                n_items="count(*)", copy=f"min_by({match_expr}, (-similarity, item_id))"
            )
        )
    )
    return join_document_results(
        docs.select("doc_id", "text"), doc_matches, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "copy.item_id",
        "coalesce(copy.similarity, 0D) AS similarity",
        "copy.first_word",
        "copy.last_word",
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which `find_benchmark_matches` finds an item, preserving all columns."""
    contaminated_keys = (
        find_benchmark_matches(docs, items, config).select("doc").distinct()
    )
    return join_document_results(docs, contaminated_keys, "left_anti")


def _hash_words(batch: pa.RecordBatch) -> HashSequences:
    return words(lowercase_texts(batch["text"]), NON_ALPHANUMERIC)


def _build_patterns(items: DataFrame) -> DataFrame:
    """Deduplicate items by text and convert each to a sequence of word hashes."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "pattern", _hash_words(batch).to_arrow()
            )

    distinct_items = items.groupBy("text").agg(
        *named_columns(item_id="bigint(min(item_id))")
    )
    keyed_items = distinct_items.selectExpr(
        "xxhash64(text) AS item", "item_id", "string(text) AS text"
    )
    return keyed_items.mapInArrow(
        hash_batches, "item bigint, item_id bigint, pattern array<bigint>"
    )


def _extract_ngrams(
    word_hashes: HashSequences, shape: tuple[int, ...], wanted: BitFilter | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, positions and hashes of `shape` n-grams, filtered by `wanted` if given."""
    grams = word_hashes.spaced(shape)
    indices = wanted.passing(grams) if wanted else np.arange(len(grams))
    text_indices = np.searchsorted(word_hashes.offsets, indices, "right") - 1
    in_bounds = indices + shape[-1] < word_hashes.offsets[text_indices + 1]
    indices = indices[in_bounds]
    text_indices = text_indices[in_bounds]
    return text_indices, indices - word_hashes.offsets[text_indices], grams[indices]


def _build_item_ngrams(patterns: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's n-grams with their first and last positions, excluding boilerplate."""

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_hashes = HashSequences.from_arrow(batch["pattern"])
            for shape_id, shape in enumerate(SHAPES):
                item_indices, positions, grams = _extract_ngrams(word_hashes, shape)
                shape_ids = np.full(len(grams), shape_id)
                columns = [
                    batch["item"].take(item_indices),
                    word_hashes.counts[item_indices],
                    shape_ids,
                    grams,
                    positions,
                ]
                yield pa.record_batch(columns, [*keys, "place"])

    keys = ["item", "length", "shape", "gram"]
    occurrences = patterns.mapInArrow(
        emit_ngrams, ", ".join(f"{name} bigint" for name in [*keys, "place"])
    )
    grams = stage(
        occurrences.where(f"shape != {SHAPES.index(WORD)} OR length = 1")
        .groupBy(*keys)
        .agg(*named_columns(earliest="min(place)", latest="max(place)"))
    )
    shared_grams = (
        grams.groupBy("gram")
        .agg(*named_columns(holders="count(*)"))
        .where("holders > 1")
    )
    with_counts = assign(
        join_lookup(grams, shared_grams, ["gram"], "left"),
        holders="coalesce(holders, 1)",
    )
    with_median = assign(
        with_counts, typical="median(holders) OVER (PARTITION BY item, shape)"
    )
    is_rare = f"holders <= greatest({config.rare_items}, {number(config.rare_factor)} * typical)"
    return with_median.where(is_rare).drop("holders", "typical")


def _select_rare_seeds(
    texts: DataFrame, grams: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select n-grams that are rare in the corpus, and add the number of seeds a passage needs."""
    is_pair = f"shape IN ({SHAPES.index(PAIR)}, {SHAPES.index(SPACED_PAIR)})"
    frequencies = _estimate_ngram_frequencies(texts, grams.where(is_pair))
    [(corpus_words,)] = frequencies.selectExpr("coalesce(sum(words), 0)").collect()
    max_passages = max(config.rare_passages, int(config.rare_share * corpus_words))

    with_counts = grams.join(frequencies.drop("words"), "gram", "left").fillna(
        0, "passages"
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY item ORDER BY NOT {is_pair}, passages, gram)"
    )
    is_rare = f"passages <= {max_passages} OR rank <= {config.rarest_kept}"
    seeds = assign(with_counts, rank=rank_expr).where(is_rare)
    return assign(seeds, seeds_needed="least(ceil(length / 4), 3)").drop(
        "passages", "rank"
    )


def _estimate_ngram_frequencies(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Estimate the distinct `passages` per `gram`; an extra row holds the total count of `words`.

    Each task shuffles one small sketch per pair, regardless of how often the pair occurs.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes = _hash_words(batch)
            yield pa.record_batch(
                {"gram": [0], "passage": [0], "words": [len(word_hashes.values)]}
            )
            for shape in (PAIR, SPACED_PAIR):
                text_indices, positions, grams = _extract_ngrams(
                    word_hashes, shape, pair_filter
                )
                context_hashes = word_hashes.around(
                    text_indices, positions, SURROUNDINGS
                )
                yield pa.record_batch(
                    {"gram": grams, "passage": context_hashes, "words": 0 * grams}
                )

    with broadcast_bit_filter(pairs, "gram") as pair_filter:
        occurrences = texts.select("text").mapInArrow(
            emit_occurrences, "gram bigint, passage bigint, words bigint"
        )
        aggregates = named_columns(
            passages="approx_count_distinct(passage, 0.15)", words="sum(words)"
        )
        return stage_text_scan(occurrences.groupBy("gram").agg(*aggregates))


def _hits(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `doc`, `position` and `gram` for each seed hit. May include false positives."""
    shapes = [SHAPES[row.shape] for row in seeds.select("shape").distinct().collect()]

    def emit_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes = _hash_words(batch)
            for text_indices, positions, grams in (
                _extract_ngrams(word_hashes, shape, seed_filter) for shape in shapes
            ):
                doc_keys = batch["doc"].take(text_indices)
                yield pa.record_batch(
                    {"doc": doc_keys, "position": positions, "gram": grams}
                )

    with broadcast_bit_filter(seeds, "gram") as seed_filter:
        return stage_text_scan(
            texts.mapInArrow(
                emit_hits, f"doc {DOC_KEY_TYPE}, position bigint, gram bigint"
            )
        )


def _build_candidate_windows(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Collect, per document, the padded windows around seed hits that could contain an item."""
    seed_hits = assign(join_lookup(hits, seeds, ["gram"]), origin="position - latest")
    # Buckets overlap by half, so the seed hits of one match always share a bucket.
    bucketed_hits = seed_hits.selectExpr(
        "*",
        "explode(sequence(floor(origin / length), floor(origin / length) + 1)) AS stretch",
    )
    candidates = bucketed_hits.groupBy("doc", "item", "stretch", "seeds_needed").agg(
        *named_columns(
            seeds="bit_count(bit_or(1L << int(earliest % 64)))",
            start="greatest(min(origin - length DIV 2), 0)",
            end="max(position - earliest + length + length DIV 2)",
        )
    )
    return (
        candidates.where("seeds >= seeds_needed")
        .groupBy("doc")
        .agg(*named_columns(windows="collect_set(struct(item, start, end))"))
    )


def _extract_passages(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Extract the word hashes in each candidate window."""

    def emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes = _hash_words(batch)
            flat_windows = pa.RecordBatch.from_struct_array(batch["windows"].flatten())
            flat_windows = flat_windows.append_column(
                "text", batch["windows"].value_parent_indices()
            )
            for chunk in slice_batches([flat_windows], PAIRS_PER_BATCH):
                bounds = zip(
                    *(chunk[name].to_pylist() for name in ("text", "start", "end"))
                )
                passages = [
                    word_hashes[text_index][start:end]
                    for text_index, start, end in bounds
                ]
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(chunk["text"]),
                        "item": chunk["item"],
                        "start": chunk["start"],
                        "passage": pa.array(passages, pa.list_(pa.int64())),
                    }
                )

    schema = f"doc {DOC_KEY_TYPE}, item bigint, start bigint, passage array<bigint>"
    return stage_text_scan(
        texts.join(measured(windows), "doc").mapInArrow(emit_passages, schema)
    )


def _verify_matches(
    passages: DataFrame, patterns: DataFrame, config: MatchConfig
) -> DataFrame:
    """Align each distinct (item, passage) pair once and keep those that reach the minimum score."""
    pairs = join_lookup(
        passages.select("item", "passage").distinct(), patterns, ["item"]
    )
    numeric_cols = ("item", "item_id", "length", "score", "first_word", "last_word")
    schema = "pattern array<long>, passage array<long>, " + ", ".join(
        f"{name} long" for name in numeric_cols
    )
    min_words = f"greatest({number(config.similarity)} * length, {config.fewest_words})"
    min_score = f"{MATCH} * least({min_words}, {config.enough_words}, length)"
    excerpt = "slice(passage, int(first_word) + 1, int(last_word - first_word) + 1)"
    return assign(
        pairs.mapInArrow(_align_batches, schema).where(f"score >= {min_score}"),
        wording="xxhash64(passage)",
        quoted=f"array_intersect({excerpt}, pattern)",
    ).drop("pattern", "passage")


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pairs in slice_batches(batches, PAIRS_PER_BATCH):
        patterns = pairs["pattern"].to_numpy(zero_copy_only=False)
        scores, first_words, last_words = align(
            patterns, pairs["passage"].to_numpy(zero_copy_only=False)
        ).T
        yield pa.record_batch(
            {
                **{
                    name: pairs[name]
                    for name in ("pattern", "passage", "item", "item_id")
                },
                "length": pairs["pattern"].value_lengths().cast(pa.int64()),
                "score": scores,
                "first_word": first_words,
                "last_word": last_words,
            }
        )


def _drop_common_phrases(copies: DataFrame, config: MatchConfig) -> DataFrame:
    """Drop short matches whose `quoted` words mostly recur in short matches from many texts."""
    min_words = (
        f"greatest({number(config.stock_similarity)} * length, {config.fewest_words})"
    )
    is_short = f"score < {MATCH} * {min_words}"
    common_words = (
        copies.where(is_short)
        .selectExpr("item", "doc.text_hash", "explode(quoted) AS word")
        .groupBy("item", "word")
        .agg(*named_columns(texts="count(DISTINCT text_hash)"))
        .where(f"texts > {config.rare_documents}")
        .groupBy("item")
        .agg(*named_columns(stock="collect_set(word)"))
    )
    is_common = (
        "stock IS NOT NULL AND 2 * size(array_intersect(quoted, stock)) > size(quoted)"
    )
    return join_lookup(copies, common_words, ["item"], "left").where(
        f"NOT ({is_short} AND {is_common})"
    )
