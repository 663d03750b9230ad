"""Tests for the quality classifier. Both the clean and the deliberately corrupted texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from moonledger.llm.quality import _Subwords, fit_quality_classifier, with_quality_score
from moonledger.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

STYLES = {
    0: lambda word: f"{word.upper()}!!",
    1: lambda word: word,
    2: lambda word: f"{word} {word} {word}",
}


def make_styled_docs(spark, seeds):
    rows = [
        (
            seed,
            " ".join(map(STYLES[seed % 3], generate_text(seed, 60).split())),
            seed % 3,
        )
        for seed in seeds
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


@pytest.fixture(scope="module")
def training(spark):
    nulls_df = spark.createDataFrame(
        [(None, "ka", 0), (-1, None, 0), (-2, "ka", None)],
        make_styled_docs(spark, []).schema,
    )
    return with_clashing_columns(
        make_styled_docs(spark, [*range(300)] * 2).union(nulls_df)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_classifier(training, training, steps=5000)


@pytest.mark.parametrize("label", STYLES)
def test_separates_each_class_on_unseen_texts(spark, model, label):
    scored_df = with_quality_score(
        make_styled_docs(spark, range(1000, 1150)), model, label
    )
    assert scored_df.filter(f"(score > 0.5) != (quality = {label})").isEmpty()


def test_distinct_word_scoring_matches_mean_of_training_features():
    subwords = _Subwords(pa.array(["", "a a b", generate_text(0, 50), "", "é🙂"]))
    values = np.random.default_rng(0).normal(size=(1 << 18) + 1)
    assert subwords.means(values) == pytest.approx(
        [weights @ values[indices] for indices, weights in subwords.bags()], abs=1e-6
    )


def test_model_is_independent_of_partitioning(training, model):
    retrained = fit_quality_classifier(
        training.repartition(5), training.repartition(3), steps=5000
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_scores_edge_case_rows(spark, model):
    text_with_corrupt_tail = f"{generate_text(0, 20_000)} {' '.join(map(STYLES[0], generate_text(1, 200_000).split()))}"
    docs = with_clashing_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, text_with_corrupt_tail)] * 2]
        )
    )
    scored_rows = collect_sorted_tuples(
        with_quality_score(docs, model), "doc_id", "score"
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] < 0.1
    assert with_quality_score(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labelled", "score"), [("false", 0.0), ("quality = 1", 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(
    spark, training, labelled, score
):
    constant_model = fit_quality_classifier(training, training.filter(labelled))
    assert collect_sorted_tuples(
        with_quality_score(documents(spark, [(1, "ka")]), constant_model), "score"
    ) == [(score,)]


def test_document_quality_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = (
        document_quality(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.96
