"""Skew tests on a synthetic corpus: 1/3 exact duplicates and 1/3 near-duplicates, both containing a benchmark item."""

import re

import pytest

from moonledger.llm.decontamination import drop_contaminated
from moonledger.llm.near_duplicates import drop_near_duplicates
from moonledger.llm.packing import pack_documents
from moonledger.session import overridden_conf
from moonledger.sources.storage import materialize_state
from tests.llm.corpus import documents, generate_text
from tests.support.event_log import recorded

DOCS_PER_THIRD = 1500
BENCHMARK_ITEM = generate_text(-1, 20)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture(scope="module")
def crowded(spark):
    words = f"{generate_text(-2, 200)} {BENCHMARK_ITEM}".split()
    near_duplicates = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 :]])
        for i in range(DOCS_PER_THIRD)
    ]
    texts = (
        [f"{generate_text(-3, 100)} {BENCHMARK_ITEM}"] * DOCS_PER_THIRD
        + near_duplicates
        + [generate_text(seed, 50) for seed in range(10, 10 + DOCS_PER_THIRD)]
    )
    return materialize_state(documents(spark, enumerate(texts)).repartition(4))


def run_and_assert_no_skew(spark, log_dir, job):
    """Return a job's result and event log, asserting that each task in a large stage reads under 30% of its rows."""
    with overridden_conf(spark, LARGE_SCALE_CONF), recorded(spark, log_dir) as log:
        result = job().toArrow()
    assert all(
        max(task_rows) < 0.3 * sum(task_rows)
        for task_rows in log.rows_read()
        if sum(task_rows) >= 2 * DOCS_PER_THIRD
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", log.plans())
    return result, log


def test_deduplication_avoids_all_pairs_comparison_and_skew(spark, crowded, tmp_path):
    deduplicated, log = run_and_assert_no_skew(
        spark, tmp_path, lambda: drop_near_duplicates(crowded, group_tokens=5000)
    )
    assert deduplicated.num_rows == DOCS_PER_THIRD + 2
    assert max(map(sum, log.rows_read())) < 40 * DOCS_PER_THIRD
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", log.plans(), re.MULTILINE)) == 2


def test_decontamination_avoids_hot_keys_and_python_udfs(spark, crowded, tmp_path):
    items = documents(spark, [(1, BENCHMARK_ITEM)]).toDF("item_id", "text")
    decontaminated, log = run_and_assert_no_skew(
        spark, tmp_path, lambda: drop_contaminated(crowded, items)
    )
    assert decontaminated.num_rows == DOCS_PER_THIRD
    assert not re.search("EvalPython|InArrow|InPandas", log.plans())


def test_packing_distributes_duplicates_across_tasks(spark, crowded, tmp_path):
    pieces, _ = run_and_assert_no_skew(
        spark, tmp_path, lambda: pack_documents(crowded, 1, block_documents=50)
    )
    assert len(pieces["doc_id"].unique()) == 3 * DOCS_PER_THIRD
