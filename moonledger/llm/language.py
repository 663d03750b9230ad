"""Language identification that treats each text as a mixture of languages (after Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation (EM) estimates the mixture weights of each text, and a language is added only if it improves
the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moonledger.llm.segments import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    segment_value_counts,
)
from moonledger.llm.texts import (
    batch_by_bytes,
    named,
    broadcast_model,
    sanitize_text,
    with_text_fields,
)
from moonledger.llm.words import character_ngrams, extract_normalized_words
from moonledger.operators.rows import aggregate

UNDETERMINED = "und"

_HASH_BITS = 18
_NGRAM_ORDERS = (1, 2, 3, 4)
_POOLED_SHARE = 0.01
_TOLERANCE = 0.01
_OUTPUT_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "mixture": "array<struct<lang: string, share: double>>",
}


@dataclass(frozen=True)
class LanguageModel:
    """Language labels with their training document counts and hashed n-gram log-probabilities."""

    languages: tuple[str, ...]
    documents: np.ndarray
    log_probabilities: np.ndarray


class _WordLikelihoods(NamedTuple):
    """Relative likelihoods (one row per language), counts and per-text offsets for each text's distinct words."""

    likelihoods: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def of(self, text_mask: np.ndarray) -> _WordLikelihoods:
        """Return the subset for the texts selected by a boolean mask."""
        if text_mask.all():
            return self
        sizes = np.diff(self.bounds)
        word_mask = np.repeat(text_mask, sizes)
        return _WordLikelihoods(
            self.likelihoods.compress(word_mask, axis=1),
            self.counts[word_mask],
            lengths_to_offsets(sizes[text_mask]),
        )


def fit_language_model(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model from per-language n-gram counts over all rows. Rows with no language or no letters add no n-grams.

    Counts are pre-aggregated within each task to handle skew between languages. The model takes 1 MB per language.
    Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled_df = docs.select(
        named(language_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{language_column} has more than {max_languages} different values"
        )
    languages = sorted(doc_counts)

    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_ngrams(batches, languages),
        "language int, gram int, n double",
    )
    totals = aggregate(partial_counts_df, ["language", "gram"], n="sum(n)").toArrow()
    counts = np.zeros((len(languages), 1 << _HASH_BITS), np.float32)
    counts[totals["language"].to_numpy(), totals["gram"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    trained_languages = tuple(
        language for language, row in zip(languages, counts) if row.any()
    )
    counts = counts[counts.any(axis=1)]

    # Smooth with the pooled counts so that an unseen n-gram has the same low probability in every language.
    pooled = counts.sum(axis=0) + 1
    smoothed = (1 - _POOLED_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _POOLED_SHARE * pooled / pooled.sum()
    return LanguageModel(
        trained_languages,
        np.array([doc_counts[language] for language in trained_languages]),
        np.log(smoothed),
    )


def with_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    penalty: float = 2.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` columns, computed from the full text of each row.

    ``mixture`` lists languages by descending share of words, and ``lang_pred`` is the first of them. ``score`` is its
    share times its probability relative to the unselected languages. Each additional language incurs a log-likelihood
    penalty of ``penalty * (1 + log(words))``. Ties go to the language with more training texts, then the first by name.

    Texts that are null or have no letters get ``und``, score 0 and an empty mixture, as do all texts if the model has
    no languages. Duplicate rows are preserved, empty input gives empty output, and existing columns with these three
    names are overwritten.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    return with_text_fields(
        docs,
        lambda texts: identify_languages(texts, get_model(), penalty),
        text_column,
        _OUTPUT_FIELDS,
    )


def identify_languages(
    texts: pa.StringArray, model: LanguageModel, penalty: float
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return the primary language, score and language mixture of each text in a batch."""
    names = pa.array([*model.languages, UNDETERMINED])
    primary_idx = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    weights = np.zeros((len(model.languages), len(texts)))
    if model.languages:
        word_stats = _compute_word_likelihoods(texts, model)
        has_words = np.diff(word_stats.bounds) > 0
        weights[:, has_words], scores[has_words] = _select_languages(
            word_stats.of(has_words), np.log(model.documents), penalty
        )
        primary_idx[has_words] = weights.argmax(axis=0)[has_words]

    language_idx, text_idx = np.nonzero(weights)
    order = np.lexsort((-weights[language_idx, text_idx], text_idx))
    components = pa.StructArray.from_arrays(
        [names.take(language_idx[order]), weights[language_idx, text_idx][order]],
        ["lang", "share"],
    )
    return (
        names.take(primary_idx),
        scores,
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.count_nonzero(weights, axis=0)), components
        ),
    )


def _select_languages(
    word_stats: _WordLikelihoods, log_prior: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Choose languages by greedy forward selection and return the mixture weights and scores.

    Start from the best single language and add the others in descending order of their weight in the full mixture,
    while the log-likelihood gain exceeds the penalty.
    """
    num_languages = len(log_prior)
    text_idx = np.arange(len(word_stats.bounds) - 1)
    monolingual_loglik = segment_sums(
        np.log(word_stats.likelihoods) * word_stats.counts, word_stats.bounds
    )
    log_posterior = monolingual_loglik + log_prior[:, None]
    weights = np.eye(num_languages)[:, log_posterior.argmax(axis=0)]
    loglik = np.sum(monolingual_loglik * weights, axis=0)
    min_gain = penalty * (
        1 + np.log(segment_sums(word_stats.counts, word_stats.bounds))
    )
    full_weights, full_loglik = _fit_mixture(
        word_stats, np.full(weights.shape, 1 / num_languages)
    )

    active = np.ones(len(text_idx), bool)
    for mixture_size in range(2, num_languages + 1):
        active &= full_loglik > loglik + min_gain
        if not active.any():
            break
        selected = weights > 0
        selected[np.where(selected, -1, full_weights).argmax(axis=0), text_idx] = True
        trial_weights, trial_loglik = _fit_mixture(
            word_stats.of(active), selected[:, active] / mixture_size
        )
        accepted = trial_loglik > (loglik + min_gain)[active]
        active[active] = accepted
        weights[:, active], loglik[active] = (
            trial_weights[:, accepted],
            trial_loglik[accepted],
        )

    primary_idx = weights.argmax(axis=0)
    unselected_log_posterior = np.logaddexp.reduce(
        np.where(weights > 0, -np.inf, log_posterior), axis=0
    )
    confidence = np.exp(
        -np.logaddexp(
            0, unselected_log_posterior - log_posterior[primary_idx, text_idx]
        )
    )
    return weights, weights[primary_idx, text_idx] * confidence


def _fit_mixture(
    word_stats: _WordLikelihoods, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on each text until convergence and return the mixture weights and log-likelihoods."""
    weights = initial_weights.copy()
    loglik = np.full(initial_weights.shape[1], -np.inf)
    active_idx = np.arange(initial_weights.shape[1])
    while len(active_idx):
        joint = word_stats.likelihoods * np.repeat(
            weights[:, active_idx], np.diff(word_stats.bounds), axis=1
        )
        marginal = joint.sum(axis=0)
        joint *= word_stats.counts / marginal
        expected_counts = segment_sums(joint, word_stats.bounds)
        new_loglik = segment_sums(
            word_stats.counts * np.log(marginal), word_stats.bounds
        )
        improved = new_loglik > loglik[active_idx] + _TOLERANCE
        weights[:, active_idx], loglik[active_idx] = (
            expected_counts / expected_counts.sum(axis=0),
            new_loglik,
        )
        word_stats = word_stats.of(improved)
        active_idx = active_idx[improved]
    return weights, loglik


def _compute_word_likelihoods(
    texts: pa.StringArray, model: LanguageModel
) -> _WordLikelihoods:
    vocabulary, word_ids, offsets = extract_normalized_words(texts)
    ngrams, ngram_offsets = character_ngrams(vocabulary, _NGRAM_ORDERS, _HASH_BITS)
    # Each n-gram order covers the whole word, so average their log-likelihoods to avoid overcounting.
    word_loglik = np.array(
        [
            segment_sums(row.take(ngrams), ngram_offsets)
            for row in model.log_probabilities
        ],
        float,
    ) / len(_NGRAM_ORDERS)
    likelihoods = np.exp(np.maximum(word_loglik - word_loglik.max(axis=0), -50))
    has_letter = _has_letter(vocabulary)[word_ids]
    word_ids, counts, offsets = segment_value_counts(
        word_ids[has_letter], offsets_to_segment_ids(offsets)[has_letter], len(texts)
    )
    return _WordLikelihoods(
        likelihoods.take(word_ids, axis=1), counts.astype(float), offsets
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << _HASH_BITS)
            for texts in batch_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                vocabulary, word_ids, _ = extract_normalized_words(texts)
                ngrams, offsets = character_ngrams(
                    vocabulary, _NGRAM_ORDERS, _HASH_BITS
                )
                word_counts = np.bincount(
                    word_ids, minlength=len(vocabulary)
                ) * _has_letter(vocabulary)
                counts += np.bincount(
                    ngrams, np.repeat(word_counts, np.diff(offsets)), len(counts)
                )
            seen_ngrams = np.flatnonzero(counts).astype(np.int32)
            language_idx = np.full(
                len(seen_ngrams), languages.index(language.as_py()), np.int32
            )
            yield pa.record_batch(
                {
                    "language": language_idx,
                    "gram": seen_ngrams,
                    "n": counts[seen_ngrams],
                }
            )


def _has_letter(words: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
