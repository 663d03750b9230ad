"""End-to-end tests on a synthetic corpus with one injected case per stage. The profanity and the token are fake."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, prepare, run
from moonledger.llm.queries import read_table
from moonledger.llm.tokens import default_tokenizer_path
from moonledger.sources.storage import materialize_state
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(901, 40)),
    (9, generate_text(902, 50_000)),
]
CLEAN += [(doc_id, generate_text(doc_id, 100)) for doc_id in range(10, 60)]
TOXIC = [
    (doc_id, f"frell {generate_text(doc_id, 100)} frell") for doc_id in range(100, 120)
]
DUPLICATES = [
    (200, generate_text(10, 100)),
    (201, f"{generate_text(11, 100)} ka"),
    (12, generate_text(12, 100)),
]
CONTAMINATED_DOC = (
    300,
    f"{generate_text(300, 200)} {BENCHMARK_ITEM} {generate_text(301, 200)}",
)
SECRET, REDACTED = (
    (400, f'{generate_text(400, 50)} token = "{value}"')
    for value in ("madeUpValue123", "[REDACTED]")
)


def write_corpus(spark, data_dir, rows):
    metadata_exprs = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs = documents(spark, rows).selectExpr("*", *metadata_exprs)
    labels = docs.filter("doc_id < 115").selectExpr(
        "doc_id", "int(doc_id >= 100) AS toxic"
    )
    benchmark = documents(spark, [(1, BENCHMARK_ITEM)]).toDF("item_id", "text")
    for name, table in {
        "documents": with_clashing_columns(docs),
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_cleans_its_cases_and_remaining_docs_are_packed(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [*CLEAN, *TOXIC, *DUPLICATES, CONTAMINATED_DOC, SECRET]
    )
    expected = {
        "toxicity": [*CLEAN, *DUPLICATES, CONTAMINATED_DOC, SECRET],
        "near_duplicates": [*CLEAN, CONTAMINATED_DOC, SECRET],
        "decontamination": [*CLEAN, SECRET],
        "secrets": [*CLEAN, REDACTED],
    }
    docs = input_docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize_state(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert collect_sorted_tuples(docs, "doc_id", "text") == sort_rows(
            expected[name]
        )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    pieces = STAGES[-1][1](spark, docs, data_dir).filter("start = 0").collect()
    assert sort_rows(piece.doc_id for piece in pieces) == sort_rows(
        doc_id for doc_id, _ in expected["secrets"]
    )
    (redacted_ids,) = (
        np.frombuffer(piece.ids, "<u4")[:-1].tolist()
        for piece in pieces
        if piece.doc_id == 400
    )
    assert (
        Tokenizer.from_file(default_tokenizer_path()).decode(redacted_ids)
        == REDACTED[1]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*CLEAN[-3:], (200, CLEAN[-1][1]), CONTAMINATED_DOC]],
    ids=["empty", "small"],
)
def test_run_packs_documents_that_pass_all_stages(spark, tmp_path, rows):
    packed = run(spark, write_corpus(spark, tmp_path, rows))
    assert collect_sorted_tuples(packed, "doc_id") == [
        (doc_id,) for doc_id, _ in rows[:3]
    ]


def test_prepare_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, CLEAN[-3:])
    output_dir = str(tmp_path / "prepared")
    stage_calls = []

    def make_filter_stage(condition):
        def stage(_spark, docs, _data_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    def run_prepare(second_condition):
        monkeypatch.setattr(
            "corpus_pipeline.STAGES",
            [
                ("first", make_filter_stage("doc_id > 57")),
                ("second", make_filter_stage(second_condition)),
            ],
        )
        return prepare(spark, data_dir, output_dir)

    failing_condition = "assert_true(doc_id < 59) IS NULL"
    with pytest.raises(PySparkException):
        run_prepare(failing_condition)
    stage_paths = run_prepare("doc_id < 59")
    assert run_prepare("false") == stage_paths
    assert stage_calls == ["doc_id > 57", failing_condition, "doc_id < 59"]
    assert collect_sorted_tuples(
        spark.read.parquet(stage_paths["second"]), "doc_id"
    ) == [(58,)]
    with pytest.raises(ValueError, match="another destination"):
        prepare(spark, str(tmp_path / "other"), output_dir)
