"""Tests for toxicity grading. The toxic words are made up; their index in ``TOXIC_WORDS_BY_GRADE`` is their severity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from moonledger.llm.queries import read_table
from moonledger.llm.toxicity import (
    OrdinalModel,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

TOXIC_WORDS_BY_GRADE = [[""], ["drat", "blag"], ["snork", "grub"], ["zarking", "frell"]]


def generate_graded_rows(seeds):
    for seed in seeds:
        rng = random.Random(seed)
        grade = rng.choices(range(4), [6, 2, 1, 1])[0]
        yield seed, f"{generate_text(seed, rng.randint(5, 200))} {rng.choice(TOXIC_WORDS_BY_GRADE[grade]).title()}!", grade


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_graded_rows(range(600)),
        (None, "drat", 3),
        (1000, None, 0),
        (1001, "frell", None),
    ]
    training_df = with_clashing_columns(
        spark.createDataFrame(rows * 2, "doc_id long, text string, level int")
    )
    return fit_toxicity(training_df, training_df, "level")


def test_ordinal_model_grades_unseen_texts(model):
    _, texts, grades = zip(*generate_graded_rows(range(2000, 2300)))
    severity, median_grade, is_toxic = model.predict(pa.array(texts))
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert np.mean(median_grade == grades) > 0.98
    assert np.abs(severity - grades).mean() < 0.05
    assert (is_toxic == (median_grade > 0)).all()


def test_thresholds_match_class_priors_when_texts_are_empty(spark):
    training_df = spark.range(100).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id < 50, 0, IF(id < 80, 2, 5)) AS toxic"
    )
    fitted_model = fit_toxicity(training_df, training_df)
    assert fitted_model.thresholds == pytest.approx([0, np.log(4)], abs=0.01)
    assert fitted_model.predict(pa.array([""]))[0] == pytest.approx(
        0.3 * 2 + 0.2 * 5, abs=0.01
    )


def test_ties_resolve_to_lower_grade():
    tied_model = OrdinalModel(
        np.array([0, 1]), np.zeros(1), np.zeros(0, np.int64), np.zeros(0), 0.0
    )
    assert [column[0] for column in tied_model.predict(pa.array(["any"]))] == [
        0.5,
        0,
        False,
    ]


def test_flags_and_filters_edge_case_rows(spark, model):
    long_text = generate_text(0, 300_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ka"), (7, long_text)]
    toxic_rows = [(8, f"{long_text} frell zarking snork grub")]
    docs = with_clashing_columns(documents(spark, (clean_rows + toxic_rows) * 2))
    assert collect_sorted_tuples(
        with_toxicity(docs, model).filter("toxic"), "doc_id"
    ) == [(8,), (8,)]
    filtered_rows = collect_sorted_tuples(
        drop_toxic(docs, model), "doc_id", "text", "toxic"
    )
    assert filtered_rows == sort_rows([(*row, "clash") for row in clean_rows] * 2)
    assert with_toxicity(docs.limit(0), model).isEmpty()


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "frell")])
    untrained_model = fit_toxicity(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert collect_sorted_tuples(
        with_toxicity(docs, untrained_model), "severity", "grade", "toxic"
    ) == [(0.0, 0, False)]


def test_held_out_sample_documents_are_graded_accurately(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity(docs, labels.filter("doc_id % 5 != 0"))
    held_out_df = docs.join(
        labels.filter("doc_id % 5 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    predictions_df = with_toxicity(held_out_df, fitted_model).selectExpr(
        "truth", "int(toxic) AS hit"
    )
    positive_rates = dict(predictions_df.groupBy("truth").avg().collect())
    assert positive_rates[True] > 0.9 and positive_rates[False] < 0.01
