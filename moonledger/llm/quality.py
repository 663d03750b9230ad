"""Quality scoring with a fastText-style classifier over supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. Each text is represented by the mean of its
embeddings, which a softmax layer maps to class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moonledger.llm.sampling import Labels, collect_sample, sample_labelled_texts
from moonledger.llm.segments import (
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    segment_value_counts,
)
from moonledger.llm.texts import batch_by_bytes, with_text_fields
from moonledger.llm.words import (
    character_ngrams,
    mix64,
    split_on_whitespace,
    word_hashes,
)

_HASH_BITS = 18
_NGRAM_ORDERS = (3, 4)
_END_OF_TEXT = 1 << _HASH_BITS


@dataclass(frozen=True)
class SubwordClassifier:
    """Class labels, one embedding per hash bucket, and output layer weights with one column per class."""

    classes: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray


class _Subwords:
    """Hashed features for a batch of texts. Word and character n-gram buckets are computed once per distinct word."""

    def __init__(self, texts: pa.StringArray) -> None:
        words, self.bounds = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        hashes = word_hashes(encoded.dictionary)
        ngrams, ngram_offsets = character_ngrams(
            encoded.dictionary, _NGRAM_ORDERS, _HASH_BITS
        )
        self.inner = np.insert(ngrams, ngram_offsets[:-1], _hash_to_bucket(hashes))
        self.inner_bounds = ngram_offsets + np.arange(len(ngram_offsets))

        current = hashes[self.codes]
        previous = np.roll(current, 1)
        previous[self.bounds[:-1][np.diff(self.bounds) > 0]] = 0
        # Hash bigrams by their hash difference, so all repeats such as "the the" share one learned embedding.
        self.pairs = _hash_to_bucket(mix64(current - previous))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text. The end-of-text token is included, so empty texts have a mean."""
        sums = segment_sums(
            segment_sums(values[self.inner], self.inner_bounds)[self.codes]
            + values[self.pairs],
            self.bounds,
        )
        return (sums + values[_END_OF_TEXT]) / (
            segment_sums(np.diff(self.inner_bounds)[self.codes] + 1, self.bounds) + 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        num_texts = len(self.bounds) - 1
        text_idx = offsets_to_segment_ids(self.bounds)
        sizes = np.diff(self.inner_bounds)[self.codes]
        subword_buckets = self.inner[
            concat_ranges(self.inner_bounds[self.codes], sizes)
        ]
        buckets, counts, offsets = segment_value_counts(
            np.concatenate(
                [
                    subword_buckets,
                    self.pairs,
                    np.full(num_texts, _END_OF_TEXT, np.int32),
                ]
            ),
            np.concatenate(
                [np.repeat(text_idx, sizes), text_idx, np.arange(num_texts)]
            ),
            num_texts,
        )
        for start, end in pairwise(offsets):
            yield buckets[start:end], (
                counts[start:end] / counts[start:end].sum()
            ).astype(np.float32)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 4_000,
    max_bytes: int = 24 << 20,
    dimensions: int = 8,
    steps: int = 16_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> SubwordClassifier:
    """Fit a classifier for integer labels on a sample of at most ``max_rows`` full texts and ``max_bytes`` bytes.

    Stochastic gradient descent uses one text per step, and the learning rate decays linearly to zero over ``steps``.
    Null labels are ignored. The same rows and seed give the same model, regardless of partitioning.
    """
    sample_df, sample_labels = sample_labelled_texts(
        docs, labels, label_column, id_column, text_column, max_rows, max_bytes
    )
    return _fit_subword_classifier(
        collect_sample(sample_df, "text")["text"].combine_chunks(),
        sample_labels,
        dimensions,
        steps,
        learning_rate,
        seed,
    )


def with_quality_score(
    docs: DataFrame, model: SubwordClassifier, label: int = 1, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of ``label``, or 0 if that label was not seen in training.

    Full texts are scored without a shuffle. Null texts are treated as empty and scored on the end-of-text token alone.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``score`` column is overwritten.
    """
    # Averaging and the output layer commute, so tasks need only one logit per bucket and class.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.output).T.astype(float, order="C")
    )
    label_mask = model.classes == label

    def score_batch(texts: pa.StringArray) -> tuple[np.ndarray]:
        subwords = _Subwords(texts)
        mean_logits = np.reshape(
            [subwords.means(class_logits) for class_logits in broadcast_logits.value],
            (len(label_mask), len(texts)),
        )
        return (_softmax(mean_logits)[label_mask].sum(axis=0),)

    return with_text_fields(docs, score_batch, text_column, {"score": "double"})


def _fit_subword_classifier(
    texts: pa.Array,
    labels: Labels,
    dimensions: int,
    steps: int,
    learning_rate: float,
    seed: int,
) -> SubwordClassifier:
    """Minimise cross-entropy by stochastic gradient descent, sampling texts in proportion to their weights."""
    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that buckets unseen in training contribute nothing to a score.
    embeddings = np.zeros((_END_OF_TEXT + 1, dimensions), np.float32)
    output_weights = rng.normal(size=(dimensions, len(labels.classes))).astype(
        np.float32
    )
    if len(labels.classes) > 1:
        feature_bags = [
            bag for batch in batch_by_bytes(texts) for bag in _Subwords(batch).bags()
        ]
        sampled_idx = rng.choice(
            len(feature_bags), steps, p=labels.weights / labels.weights.sum()
        )
        for row_idx, step_size in zip(
            sampled_idx, np.linspace(learning_rate, 0, steps, endpoint=False).tolist()
        ):
            buckets, frequencies = feature_bags[row_idx]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            error = _softmax(hidden @ output_weights)
            error[labels.targets[row_idx]] -= 1
            embeddings[buckets] = (
                vectors
                - frequencies[:, None] @ (step_size * output_weights @ error)[None]
            )
            output_weights -= step_size * np.outer(hidden, error)
    return SubwordClassifier(labels.classes, embeddings, output_weights)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _HASH_BITS).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=0)
