"""License text detection using diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. Each match votes for
a diagonal: its document position minus its template position. A copy of a template concentrates
its votes on one diagonal, or on nearby ones where words were inserted or deleted. Runs of nearby
diagonals with enough votes are verified by aligning their span with the template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import assign, named_columns
from larder.llm.alignment import MATCH, align
from larder.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from larder.llm.license_templates import TEMPLATES, LicenseTemplate
from larder.llm.words import NON_ALPHANUMERIC, HashSequences, slice_text_batches, words
from larder.operators.joins import measured
from larder.runtime import create_small_df

NGRAM_SIZE = 3
SIMILARITY_THRESHOLD = 0.7
# The fraction of a template's n-grams that must vote for a span before it is verified.
MIN_VOTE_FRACTION = 0.2


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    similarity: float = SIMILARITY_THRESHOLD,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Find every document span that matches a license template.

    Returns `doc`, the `template` index, its `label`, the span's zero-based `first_word` and
    `last_word`, and a `score` from `similarity` to 1; verbatim templates require 1. A span is
    `nested` if a longer or higher-scoring span covers it, such as a license name inside a notice.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Null and empty texts have no spans. Rows with the same id and text count as one document.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored
    regardless of their names.
    """
    patterns = words(
        pa.array([template.text for template in templates]), NON_ALPHANUMERIC
    )
    if not patterns.counts.all():
        raise ValueError("Every template needs at least one word")
    min_scores = np.array(
        [1.0 if template.verbatim else similarity for template in templates]
    )
    texts = select_keyed_texts(docs)
    spans = _merge_diagonals(
        _count_diagonal_votes(texts, patterns, min_scores, ngram_size)
    )
    verified = _verified(
        texts.join(measured(spans), "doc"), templates, patterns, min_scores
    )
    preceding_window = (
        "PARTITION BY doc ORDER BY first_word, last_word DESC, score DESC, template "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return assign(
        verified.distinct(),
        nested=f"coalesce(max(last_word) OVER ({preceding_window}) >= last_word, false)",
    )


def _count_diagonal_votes(
    texts: DataFrame, patterns: HashSequences, min_scores: np.ndarray, ngram_size: int
) -> DataFrame:
    """Count `votes` per document, template and `diagonal`. A short template is a single n-gram."""
    sizes = np.minimum(patterns.counts, ngram_size).tolist()
    ngrams_by_size = {size: patterns.ngrams(size) for size in set(sizes)}
    lookup_rows = []
    for template, (size, length) in enumerate(zip(sizes, patterns.counts.tolist())):
        # Upper bound on the words inserted in a span that still reaches the minimum score.
        max_insertions = int(MATCH * length * (1 - min_scores[template]))
        template_ngrams = ngrams_by_size[size][template].tolist()
        min_votes = (
            int(MIN_VOTE_FRACTION * len(template_ngrams))
            if max_insertions
            else len(template_ngrams)
        )
        lookup_rows += [
            (ngram, template, offset, length, max_insertions, min_votes)
            for offset, ngram in enumerate(template_ngrams)
        ]
    schema = "gram bigint, template int, place int, length int, slack int, fewest int"
    ngram_lookup = F.broadcast(create_small_df(texts.sparkSession, lookup_rows, schema))

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes = words(batch["text"], NON_ALPHANUMERIC)
            for size in set(sizes):
                ngrams = word_hashes.ngrams(size).to_arrow()
                yield pa.record_batch({"doc": batch["doc"], "grams": ngrams})

    doc_ngrams = texts.mapInArrow(
        extract_ngrams, f"doc {DOC_KEY_TYPE}, grams array<bigint>"
    )
    matches = doc_ngrams.selectExpr(
        "doc", "posexplode(grams) AS (position, gram)"
    ).join(ngram_lookup, "gram")
    group_keys = [
        "doc",
        "template",
        "length",
        "slack",
        "fewest",
        *named_columns(diagonal="position - place"),
    ]
    return matches.groupBy(*group_keys).agg(*named_columns(votes="count(*)"))


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge runs of nearby diagonals with enough votes into candidate `spans` per document.

    Runs are also split at the template length, so consecutive copies produce separate spans.
    """
    window = "OVER (PARTITION BY doc, template ORDER BY diagonal)"
    is_run_start = f"coalesce(diagonal - lag(diagonal) {window} > slack, true)"
    with_run_starts = assign(diagonals, opening=f"IF({is_run_start}, diagonal, NULL)")
    runs = assign(with_run_starts, opening=f"max(opening) {window}")
    spans = runs.groupBy(
        "doc",
        "template",
        "fewest",
        "opening",
        *named_columns(lap="(diagonal - opening) DIV length"),
    ).agg(
        *named_columns(
            votes="sum(votes)",
            start="greatest(max_by(diagonal - slack, (votes, -diagonal)), 0)",
            end="max_by(diagonal + length + slack, (votes, -diagonal))",
        )
    )
    return (
        spans.where("votes >= fewest")
        .groupBy("doc")
        .agg(*named_columns(spans="collect_list(struct(template, start, end))"))
    )


def _verified(
    texts: DataFrame,
    templates: Sequence[LicenseTemplate],
    patterns: HashSequences,
    min_scores: np.ndarray,
) -> DataFrame:
    labels = [template.label for template in templates]

    def verify_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes = words(batch["text"], NON_ALPHANUMERIC)
            doc_indices = batch["spans"].value_parent_indices().to_numpy()
            template_ids, starts, ends = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            passages = [
                word_hashes[doc_index][start:end]
                for doc_index, start, end in zip(doc_indices, starts, ends)
            ]
            raw_scores, first_offsets, last_offsets = align(
                [patterns[template_id] for template_id in template_ids], passages
            ).T
            scores = raw_scores / (MATCH * patterns.counts[template_ids])
            spans = {
                "doc": batch["doc"].take(doc_indices),
                "template": template_ids,
                "label": pa.array(labels).take(template_ids),
                "first_word": starts + first_offsets,
                "last_word": starts + last_offsets,
                "score": scores,
            }
            yield pa.record_batch(spans).filter(scores >= min_scores[template_ids])

    return texts.mapInArrow(
        verify_spans,
        f"doc {DOC_KEY_TYPE}, template int, label string, first_word bigint, last_word bigint, "
        "score double",
    )
