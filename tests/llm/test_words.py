import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moonledger.llm.optimize import minimize
from moonledger.llm.sampling import collect_sample, sample_labelled_texts
from moonledger.llm.texts import apply_to_text, batch_by_bytes
from moonledger.llm.words import (
    character_ngrams,
    extract_normalized_words,
    shingle_sets,
    word_hashes,
)
from tests.llm.corpus import documents


def sliced_string_array(texts):
    """Return an Arrow string array with a non-zero offset, like a slice of a record batch."""
    return pa.array(["before", *texts], pa.string())[1:]


def assert_one_to_one(left, right):
    assert len(left) == len(right)
    assert len(set(left)) == len(set(right)) == len(set(zip(left, right)))


@settings(deadline=None)
@given(st.lists(st.text("ab\0é", max_size=20)))
def test_word_hashes_are_consistent_and_collision_free(words):
    assert_one_to_one(words, word_hashes(sliced_string_array(words)).tolist())


@settings(deadline=None)
@given(st.lists(st.text("abé🙂", max_size=6)))
def test_character_ngrams_match_ngrams_of_space_padded_words(words):
    ngram_hashes, offsets = character_ngrams(sliced_string_array(words), (2, 3), 31)
    expected = [
        [
            f" {w} "[i : i + n]
            for i in range(len(w) + 2)
            for n in (2, 3)
            if i + n <= len(w) + 2
        ]
        for w in words
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert_one_to_one(
        [ngram for word_ngrams in expected for ngram in word_ngrams],
        ngram_hashes.tolist(),
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAÉé \t\x0b\x1c\xa0", max_size=30), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_intersections_match_reference(texts, width):
    words_per_text = [
        re.findall("[^\x20\x09-\x0d]+", text.replace("A", "a")) for text in texts
    ]
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in words_per_text
    ]
    shingles, offsets = shingle_sets(sliced_string_array(texts), width)
    actual = [shingles[start:end].tolist() for start, end in pairwise(offsets)]
    assert all(hashes == sorted(set(hashes)) for hashes in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_normalized_words_ignore_case_and_punctuation():
    vocabulary, codes, offsets = extract_normalized_words(
        sliced_string_array(["«Été», well-KNOWN!", "", "été"])
    )
    assert [word for word in vocabulary.take(codes).to_pylist() if word] == [
        "été",
        "well",
        "known",
        "été",
    ]
    assert offsets.tolist() == [0, 3, 3, 4]


def test_batches_are_balanced_by_bytes_and_preserve_all_texts():
    texts = ["x" * 9] * 300 + ["y" * 99] * 30 + ["z" * 5000]
    batches = [
        batch.to_pylist() for batch in batch_by_bytes(sliced_string_array(texts), 1000)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(850 <= len(" ".join(batch)) <= 1100 for batch in batches[:-1])
    assert not list(batch_by_bytes(sliced_string_array([])))


def test_apply_to_text_decodes_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS `the.text`")
    assert (
        invalid_df.select(
            apply_to_text(invalid_df, lambda texts: texts, "the.text", "string")
        ).first()[0]
        == "a�b"
    )


def test_minimize_satisfies_lasso_optimality_conditions_or_raises():
    rng = np.random.default_rng(0)
    design_matrix = rng.normal(size=(40, 15))
    target = rng.normal(size=40)

    def loss_and_gradient(coefficients):
        residual = design_matrix @ coefficients - target
        return residual @ residual / 2, design_matrix.T @ residual

    solution = minimize(loss_and_gradient, np.zeros(15), l1=4.0, tolerance=1e-12)
    gradient = loss_and_gradient(solution)[1]
    is_nonzero = solution != 0
    assert 0 < is_nonzero.sum() < 15
    assert gradient[is_nonzero] == pytest.approx(
        -4 * np.sign(solution[is_nonzero]), abs=1e-4
    )
    assert (np.abs(gradient[~is_nonzero]) <= 4).all()
    with pytest.raises(RuntimeError, match="did not converge"):
        minimize(loss_and_gradient, np.zeros(15), max_steps=2)


def test_sample_respects_size_limits_and_reweights_to_class_priors(spark):
    docs = documents(
        spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(1000)] * 2
    )
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id < 100) AS rare")
    sample, sample_labels = sample_labelled_texts(
        docs, labels, "rare", "doc_id", "text", max_rows=100, max_bytes=10_000
    )
    texts = collect_sample(sample, "text")["text"].to_pylist()
    assert len(set(texts)) == len(texts) == 100
    assert (
        sample_labels.targets.tolist() == [text < "text 00100" for text in texts]
        and 35 < sample_labels.targets.sum() < 65
    )
    assert np.average(
        sample_labels.targets, weights=sample_labels.weights
    ) == pytest.approx(0.1)
    byte_limited_sample, _ = sample_labelled_texts(
        docs.repartition(3),
        labels,
        "rare",
        "doc_id",
        "text",
        max_rows=100,
        max_bytes=305,
    )
    assert collect_sample(byte_limited_sample, "text")["text"].to_pylist() == texts[:30]
