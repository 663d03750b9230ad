"""Tests for language identification. The three languages defined here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from moonledger.llm.language import (
    fit_language_model,
    identify_languages,
    with_languages,
)
from moonledger.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ka lo mi nu pe ra an".split(),
    "bb": "sch ung ter ich en an".split(),
    "cc": "да но ми ру".split(),
}


def generate_language_text(language, num_words, seed=0):
    return generate_text(seed, num_words, SYLLABLES[language])


def corpus(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 200, seed))
        for language in SYLLABLES
        for seed in range(100, 110)
    ]
    return fit_language_model(
        with_clashing_columns(
            corpus(spark, [*rows, (None, "zzz"), ("aa", None), ("digits", "12")])
        )
    )


def mixture(text, model, penalty=2.0):
    return {
        component["lang"]: component["share"]
        for component in identify_languages(pa.array([text]), model, penalty)[2][
            0
        ].as_py()
    }


@pytest.mark.parametrize(
    "words", [{"bb": 500}, {"aa": 350, "bb": 150}, {"cc": 250, "bb": 200, "aa": 50}]
)
def test_detects_languages_and_their_shares(model, words):
    shares = mixture(
        " ".join(
            generate_language_text(language, count) for language, count in words.items()
        ),
        model,
    )
    assert list(shares) == list(words)
    assert shares == pytest.approx(
        {language: count / 500 for language, count in words.items()}, abs=0.02
    )


def test_penalty_controls_secondary_language_detection(model):
    text = f"{generate_language_text('aa', 300)} {generate_language_text('bb', 3)}"
    assert list(mixture(text, model, penalty=0.5)) == ["aa", "bb"]
    assert mixture(text, model, penalty=50) == {"aa": 1.0}


def test_fit_is_partition_invariant_and_enforces_max_languages(spark):
    docs = corpus(
        spark,
        [("aa", generate_language_text("aa", 20, seed)) for seed in range(50)]
        + [("bb", generate_language_text("bb", 20))],
    )
    coalesced_model = fit_language_model(docs.coalesce(1))
    repartitioned_model = fit_language_model(docs.repartition(7))
    assert np.array_equal(
        coalesced_model.log_probabilities, repartitioned_model.log_probabilities
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(docs, max_languages=1)


def test_tie_resolves_to_first_sorted_language_with_split_score(spark):
    tied_model = fit_language_model(
        corpus(spark, [("y", "same words"), ("x", "same words")])
    )
    assert collect_sorted_tuples(
        with_languages(documents(spark, [(1, "same")]), tied_model),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    non_alpha_rows = [(1, None), (2, ""), (None, "12 — 34 🙂")]
    long_mixed_text = f"{generate_language_text('aa', 20_000)} {generate_language_text('cc', 180_000)}"
    docs = with_clashing_columns(
        documents(spark, [*non_alpha_rows, *[(4, long_mixed_text)] * 2])
    )
    predictions = with_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)", "size(mixture)"
    )
    assert collect_sorted_tuples(predictions) == sort_rows(
        [
            *((doc_id, "und", 0.0, 0) for doc_id, _ in non_alpha_rows),
            *[(4, "cc", 0.9, 2)] * 2,
        ]
    )
    assert list(mixture("未知", model))[0] in SYLLABLES
    assert with_languages(docs.limit(0), model).isEmpty()
    assert (
        collect_sorted_tuples(
            with_languages(docs, fit_language_model(corpus(spark, []))), "lang_pred"
        )
        == [("und",)] * 5
    )


def test_query_is_accurate_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    metrics = predictions.selectExpr(
        "avg(int(held_out))",
        "avg(IF(held_out, int(lang_pred = lang), NULL))",
        "max(score)",
    )
    held_out_fraction, accuracy, max_score = metrics.first()
    assert 0.2 < held_out_fraction < 0.3 and accuracy > 0.97 and max_score <= 1
