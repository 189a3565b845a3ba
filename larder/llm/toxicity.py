"""Toxicity scoring with one Kneser-Ney language model per class.

Spark counts unigrams and bigrams over all labelled documents. A text's evidence is its mean
log-likelihood per token under the toxic model minus that under the non-toxic model. Tokens are
word pieces, so inflected forms of an insult share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.sql import assign, named_columns, number
from larder.llm.documents import (
    join_document_results,
    select_keyed_texts,
    stage_text_scan,
)
from larder.llm.kneser_ney import (
    BOUNDARY_TOKEN,
    LogRatioModel,
    count_bigrams,
    fit_log_ratio,
    hash_bigrams,
    exclude_holdout_counts,
)
from larder.llm.words import (
    NON_ALPHANUMERIC,
    HashSequences,
    lowercase_texts,
    splitmix64,
    slice_text_batches,
    hash_word_pieces,
)
from larder.operators.joins import measured
from larder.runtime import run_concurrently, delete_staged, stage

PIECE_BYTES = 5
# Maximum number of terms to broadcast. The rest are joined, so this does not affect scores.
MAX_ENTRIES = 500_000
CALIBRATION_FOLDS = 5
CALIBRATION_STEPS = 5_000
# Per-token evidence is compressed beyond this magnitude, as very short texts give extreme values.
EVIDENCE_SCALE = 0.02
# Initial slope and intercept. Also the prior that the fit stays close to with few examples.
DEFAULT_CALIBRATION = (1.5, -2.0)
# Two examples are near-duplicates if at least this fraction of their MinHash values match.
DUPLICATE_THRESHOLD = 0.7
COPY_BANDS, COPY_BAND_ROWS = 16, 4

_EVIDENCE_EXPR = f"asinh(log_ratio / {number(EVIDENCE_SCALE)})"
_EMPTY_HASH = 2**31 - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A log-likelihood ratio model and the logistic calibration that maps evidence to a score."""

    log_ratio: LogRatioModel
    slope: float
    intercept: float
    max_entries: int = MAX_ENTRIES


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_entries: int = MAX_ENTRIES
) -> ToxicityModel | None:
    """Fit a model on the full text of documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Counts are not pruned. Near-duplicates with the same label count as one document. Calibration
    uses a held-out fifth of the texts, scored by models trained on the rest. The final models are
    trained on all texts.

    Conflicting labels resolve to toxic. Null or empty texts and rows without an id are ignored.
    Rows with identical id and text are each counted. Returns None unless both classes have a text,
    so also for empty input. Other columns are ignored.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(toxic="int(max(toxic))"))
    )
    texts = select_keyed_texts(docs).selectExpr(
        "doc.id AS doc_id",
        "xxhash64(doc) AS example",
        f"pmod(doc.text_hash, {CALIBRATION_FOLDS}) = 0 AS held",
        "text",
    )
    labelled = texts.where("text != ''").join(measured(doc_labels), "doc_id")
    examples = labelled.join(
        _find_same_label_duplicates(labelled), "example", "left_anti"
    )
    counts = count_bigrams(examples, _tokenize)
    log_ratio, calibration = run_concurrently(
        docs.sparkSession,
        [lambda: fit_log_ratio(counts), lambda: _fit_calibration(examples, counts)],
    )
    delete_staged(counts)
    return log_ratio and ToxicityModel(log_ratio, *calibration, max_entries)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the mean per-token `log_ratio` for each row.

    The score depends only on the text, which is never truncated. It is 0 for null texts, texts
    without words, and all texts if `model` is None. Duplicate rows and rows without an id are
    scored normally. Empty input produces empty output. Other columns are ignored.
    """
    return _with_scores(docs, model).selectExpr(
        "doc.id AS doc_id", "score", "log_ratio"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    toxic_docs = _with_scores(docs, model).where(f"score >= {number(threshold)}")
    return join_document_results(docs, toxic_docs.select("doc").distinct(), "left_anti")


def _with_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    texts = select_keyed_texts(docs)
    if model is None:
        return assign(texts, score="0D", log_ratio=number(None))
    logit = f"{number(model.slope)} * {_EVIDENCE_EXPR} + {number(model.intercept)}"
    log_ratios = model.log_ratio.of(texts, _tokenize, model.max_entries)
    return assign(log_ratios, score=f"IF(tokens > 1, 1 / (1 + exp(-({logit}))), 0D)")


def _tokenize(batch: pa.RecordBatch) -> HashSequences:
    """Return each text's word piece hashes, followed by a boundary token."""
    pieces = hash_word_pieces(
        lowercase_texts(batch["text"]), NON_ALPHANUMERIC, PIECE_BYTES
    )
    tokens = np.insert(pieces.values, pieces.offsets[1:], BOUNDARY_TOKEN)
    return HashSequences(tokens, pieces.offsets + np.arange(len(pieces.offsets)))


def _find_same_label_duplicates(labelled: DataFrame) -> DataFrame:
    """Return each near-duplicate `example`, whose benign words would otherwise look predictive.

    MinHash LSH banding finds candidate originals, which are verified against the full signatures.
    If an original and its duplicates have conflicting labels, all are kept, because their
    differences carry the signal.
    """
    schema = "example bigint, toxic int, signature array<int>"
    signatures = stage_text_scan(
        labelled.select("example", "toxic", "text").mapInArrow(
            _compute_minhash_signatures, schema
        )
    )
    band_hash = f"xxhash64(band, slice(signature, {COPY_BAND_ROWS} * band + 1, {COPY_BAND_ROWS}))"
    bucket_expr = f"explode(transform(sequence(0, {COPY_BANDS - 1}), band -> {band_hash})) AS bucket"
    postings = signatures.selectExpr("example", bucket_expr)
    buckets = postings.groupBy("bucket").agg(
        *named_columns(original="min(example)", last="max(example)")
    )
    candidates = postings.join(stage(buckets.where("original != last")), "bucket")
    pairs = (
        candidates.where("example != original").select("example", "original").distinct()
    )

    with_originals = pairs.join(
        signatures.toDF("original", "its_toxic", "its_signature"), "original"
    )
    matches_expr = f"zip_with(signature, its_signature, (a, b) -> IF(least(a, b) < {_EMPTY_HASH}, a = b, NULL))"
    compared = assign(
        with_originals.join(signatures, "example"),
        agree=f"array_compact({matches_expr})",
    )
    match_count = "size(array_remove(agree, false))"
    verified = compared.where(f"{match_count} >= {DUPLICATE_THRESHOLD} * size(agree)")
    aggregations = named_columns(
        original="min(original)", differs="min_by(toxic != its_toxic, original)"
    )
    duplicates = stage(verified.groupBy("example").agg(*aggregations))
    label_conflicts = duplicates.where("differs").select("original").distinct()
    same_label = measured(
        duplicates.join(label_conflicts, "original", "left_anti").select("example")
    )
    delete_staged(signatures, duplicates)
    return same_label


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with a one-permutation MinHash signature: the minimum bigram hash per bin."""
    num_bins = COPY_BANDS * COPY_BAND_ROWS
    for batch in slice_text_batches(batches):
        tokens = _tokenize(batch)
        hashes = splitmix64(hash_bigrams(tokens).view(np.uint64))
        min_hashes = np.full(len(batch) * num_bins, _EMPTY_HASH, np.int32)
        bin_indices = tokens.owners * num_bins + (hashes % num_bins).view(np.int64)
        np.minimum.at(min_hashes, bin_indices, (hashes >> 33).astype(np.int32))
        signatures = HashSequences(min_hashes, num_bins * np.arange(len(batch) + 1))
        yield batch.drop_columns("text").append_column(
            "signature", signatures.to_arrow()
        )


def _fit_calibration(examples: DataFrame, counts: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of holdout evidence, using models trained on the rest."""
    train_model = fit_log_ratio(exclude_holdout_counts(counts))
    if train_model is None:
        return DEFAULT_CALIBRATION
    scored_holdout = train_model.of(
        examples.where("held").select("toxic", "text"), _tokenize, MAX_ENTRIES
    )
    bins = (
        scored_holdout.groupBy(
            "toxic", *named_columns(evidence=f"round({_EVIDENCE_EXPR}, 2)")
        )
        .count()
        .collect()
    )
    toxic, evidence, weights = np.array(sorted(bins), float).reshape(-1, 3).T
    num_positive = weights @ toxic
    num_negative = weights @ (1 - toxic)
    targets = np.where(
        toxic == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([evidence, np.ones_like(evidence)])
    # A fixed upper bound on the Hessian ensures that updates never overshoot.
    inv_hessian = np.linalg.inv(design.T * weights @ design / 4 + np.eye(2))
    params = np.array(DEFAULT_CALIBRATION)
    for _ in range(CALIBRATION_STEPS):
        scores = (1 + np.tanh(design @ params / 2)) / 2
        params -= inv_hessian @ (
            design.T @ (weights * (scores - targets)) + params - DEFAULT_CALIBRATION
        )
    return max(float(params[0]), 0.0), float(params[1])
