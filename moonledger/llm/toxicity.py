"""Toxicity classification using cumulative-link ordinal regression on term features (words and their stems).

A sparse weight vector maps each text to a score, and ordered thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - threshold[k])``. Supports any number of grades; with two it is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.llm.optimize import minimize, sigmoid
from moonledger.llm.sampling import Labels, collect_sample, sample_labelled_texts
from moonledger.llm.segments import (
    flatten_lists,
    offsets_to_segment_ids,
    segment_sums,
    segment_value_counts,
)
from moonledger.llm.texts import apply_to_text, with_text_fields
from moonledger.llm.words import extract_normalized_words, word_hashes
from moonledger.operators.rows import aggregate
from moonledger.sources.storage import truncate_lineage

_STEM_LETTERS = 5
_MIN_TEXTS = 2
_PRIOR_TEXTS = 4
_MIN_LOG_RATIO = 0.75
_TERM_RIDGE, _THRESHOLD_RIDGE = 0.03, 0.001


class _Features(NamedTuple):
    """A sparse document-term matrix in CSR format, plus the log of each text's relative length."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    log_lengths: np.ndarray

    def scores(self, weights: np.ndarray, length_weight: float) -> np.ndarray:
        """Compute the linear score of each text."""
        return (
            segment_sums(self.values * weights[self.columns], self.bounds)
            + length_weight * self.log_lengths
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the grades, the thresholds between them, and the non-zero term weights sorted by term hash."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    length_weight: float

    def predict(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's expected grade, its median grade, and whether the median is above zero."""
        scores = _extract_features(texts, self.terms).scores(
            self.weights, self.length_weight
        )
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        median = self.grades[np.sum(exceedance_probs > 0.5, axis=1)]
        return (
            self.grades[0] + exceedance_probs @ np.diff(self.grades),
            median,
            median > 0,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 16_000,
    max_bytes: int = 64 << 20,
    sparsity: float = 0.03,
) -> OrdinalModel:
    """Fit a model of integer grades (0 is non-toxic) on a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    Feature selection runs in Spark, and only the sparse feature matrix is collected for fitting. ``sparsity`` is the L1
    penalty, which stops the many benign words in a long text from inflating its score. Null grades are ignored. With
    only one distinct grade the model always predicts that grade, and with none it predicts 0.
    """
    sample, train_labels = sample_labelled_texts(
        docs, labels, grade_column, id_column, text_column, max_rows, max_bytes
    )
    num_thresholds = len(train_labels.classes) - 1
    if num_thresholds < 1:
        grades = train_labels.classes if num_thresholds == 0 else np.zeros(1, np.int64)
        return OrdinalModel(
            grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0), 0.0
        )

    terms, scales = _select_discriminative_terms(
        sample, lowest_grade=train_labels.classes[0]
    )
    features = _collect_features(sample, terms)
    scaled_features = features._replace(
        values=features.values * scales[features.columns]
    )
    l1_penalty = np.append(np.zeros(num_thresholds + 1), np.full(len(terms), sparsity))
    params = minimize(
        partial(_objective, scaled_features, train_labels),
        np.zeros(len(l1_penalty)),
        l1_penalty,
    )
    weights = params[num_thresholds + 1 :] * scales
    is_nonzero = weights != 0
    return OrdinalModel(
        train_labels.classes,
        _thresholds(params[:num_thresholds]),
        terms[is_nonzero],
        weights[is_nonzero],
        params[num_thresholds],
    )


def with_toxicity(
    docs: DataFrame, model: OrdinalModel, text_column: str = "text"
) -> DataFrame:
    """Add the columns ``severity`` (expected grade), ``grade`` (median grade) and ``toxic`` (``grade > 0``).

    Full texts are scored without a shuffle, and null texts are treated as empty. Duplicate rows are preserved, empty
    input gives empty output, and existing columns with these names are overwritten. Ties resolve to the lower grade.
    """
    fields = {"severity": "double", "grade": "long", "toxic": "boolean"}
    return with_text_fields(docs, model.predict, text_column, fields)


def drop_toxic(
    docs: DataFrame, model: OrdinalModel, max_grade: int = 0, text_column: str = "text"
) -> DataFrame:
    """Keep only the rows whose :func:`with_toxicity` grade is at most ``max_grade``, leaving them unchanged."""
    grade = apply_to_text(
        docs, lambda texts: pa.array(model.predict(texts)[1]), text_column, "long"
    )
    return docs.filter(grade <= max_grade)


def _select_discriminative_terms(
    sample: DataFrame, lowest_grade: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and scale factors of the terms that are markedly more frequent above the lowest grade.

    Scaling features by their log-count ratio (Wang and Manning, 2012) reduces the penalty on the most discriminative.
    """

    def extract_distinct_terms(texts: pa.StringArray) -> pa.ListArray:
        hashes, term_indices, text_indices, _ = _extract_terms(texts)
        distinct_indices, _, offsets = segment_value_counts(
            term_indices, text_indices, len(texts)
        )
        return pa.ListArray.from_arrays(offsets, hashes[distinct_indices])

    terms_col = apply_to_text(sample, extract_distinct_terms, "text", "array<long>")
    labelled_terms = sample.select("label", F.explode_outer(terms_col).alias("term"))
    count_exprs = {
        "above": f"count_if(label > {lowest_grade})",
        "lowest": f"count_if(label = {lowest_grade})",
    }
    counts = truncate_lineage(
        aggregate(labelled_terms, ["term"], **count_exprs)
        .filter(f"above + lowest >= {_MIN_TEXTS}")
        .dropna()
    )
    positive_rate = counts.selectExpr(
        "nvl((sum(above) + 1) / (sum(above + lowest) + 2), 0.5d)"
    ).first()[0]
    log_ratio = F.log(
        (F.col("above") / positive_rate + _PRIOR_TEXTS)
        / (F.col("lowest") / (1 - positive_rate) + _PRIOR_TEXTS)
    )
    selected_terms = counts.filter(log_ratio >= _MIN_LOG_RATIO).select(
        "term", ((log_ratio / 3) ** 2).alias("scale")
    )
    return tuple(
        column.to_numpy() for column in selected_terms.toArrow().sort_by("term").columns
    )


def _collect_features(sample: DataFrame, terms: np.ndarray) -> _Features:
    def featurize_batch(texts: pa.StringArray) -> tuple:
        columns, values, offsets, log_lengths = _extract_features(texts, terms)
        return (
            pa.ListArray.from_arrays(offsets, columns),
            pa.ListArray.from_arrays(offsets, values),
            log_lengths,
        )

    fields = {
        "columns": "array<int>",
        "values": "array<double>",
        "log_length": "double",
    }
    table = collect_sample(
        with_text_fields(sample, featurize_batch, "text", fields), *fields
    )
    (columns, offsets), (values, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("columns", "values")
    )
    return _Features(
        columns.to_numpy().astype(np.intp),
        values.to_numpy(),
        offsets,
        table["log_length"].to_numpy(),
    )


def _objective(
    features: _Features, labels: Labels, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the smooth loss term and its gradient. ``point`` holds threshold steps, length weight and term weights."""
    num_thresholds = len(labels.classes) - 1
    steps = point[:num_thresholds]
    length_weight = point[num_thresholds]
    weights = point[num_thresholds + 1 :]
    scores = features.scores(weights, length_weight)
    loss, score_grad, threshold_grad = _cumulative_link_loss(
        scores, _thresholds(steps), labels
    )
    step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, sigmoid(steps[1:]))
    entry_grad = features.values * np.repeat(score_grad, np.diff(features.bounds))
    gradient = [
        step_grad,
        [score_grad @ features.log_lengths],
        np.bincount(features.columns, entry_grad, len(weights)),
    ]
    ridge_grad = (
        np.append(
            np.full(num_thresholds + 1, _THRESHOLD_RIDGE),
            np.full(len(weights), _TERM_RIDGE),
        )
        * point
    )
    return loss + ridge_grad @ point / 2, np.concatenate(gradient) + ridge_grad


def _thresholds(steps: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first threshold, then softplus-transformed gaps."""
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:]) + 1e-6))


def _cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: Labels
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood and its gradients with respect to the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[labels.targets] - scores
    upper = edges[labels.targets + 1] - scores
    interval_factor = -np.expm1(lower - upper)
    loss = labels.weights @ (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(interval_factor)
    )
    upper_grad = labels.weights * (1 - 1 / interval_factor - sigmoid(-upper))
    lower_grad = labels.weights * (1 / interval_factor - 1 + sigmoid(lower))
    edge_grad = np.bincount(labels.targets + 1, upper_grad, len(edges)) + np.bincount(
        labels.targets, lower_grad, len(edges)
    )
    return loss, -upper_grad - lower_grad, edge_grad[1:-1]


def _extract_terms(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, the term index and text index of each occurrence, and each text's word count."""
    vocabulary, codes, offsets = extract_normalized_words(texts)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LETTERS), "-", ""
    )
    hashes, hash_indices = np.unique(
        word_hashes(pa.concat_arrays([vocabulary, stems])).view(np.int64),
        return_inverse=True,
    )
    has_stem = (pc.utf8_length(vocabulary).to_numpy() >= _STEM_LETTERS)[codes]
    text_indices = offsets_to_segment_ids(offsets)
    term_codes = np.append(codes, len(vocabulary) + codes[has_stem])
    return (
        hashes,
        hash_indices[term_codes],
        np.append(text_indices, text_indices[has_stem]),
        np.diff(offsets),
    )


def _extract_features(texts: pa.StringArray, terms: np.ndarray) -> _Features:
    """Build term-frequency features. Values saturate from 1 towards 2 so that a repeated term cannot dominate."""
    hashes, term_indices, text_indices, word_counts = _extract_terms(texts)
    feature_indices = np.searchsorted(terms, hashes)
    in_vocab = (np.searchsorted(terms, hashes, "right") > feature_indices)[term_indices]
    columns, counts, offsets = segment_value_counts(
        feature_indices[term_indices[in_vocab]], text_indices[in_vocab], len(texts)
    )
    return _Features(
        columns, 2 * counts / (counts + 1), offsets, np.log1p(word_counts / 256)
    )
