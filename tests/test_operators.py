import itertools
import random

import pytest
from pyspark.sql import functions as F

from moonledger.operators.expectations import (
    Expectation,
    ExpectationError,
    failed_rules_expr,
    enforce,
    summarise,
)
from moonledger.operators.graphs import connected_components, pagerank
from moonledger.operators.membership import (
    bloom_might_contain,
    bloom_semi_join,
    bloom_anti_join,
)
from moonledger.operators.rows import join_salted, ensure_parallelism
from moonledger.operators.sequences import CHUNK_SIZE_CONF_KEY, Ordering
from moonledger.session import overridden_conf
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def sequences():
    """Return ordered rows per key, including index gaps, a null key, and one hot key."""
    rng = random.Random(3)
    positions = list(itertools.product([-2, *range(12), 40, 41, 5000], range(4)))
    return [
        [
            {
                "key": key,
                "step": step,
                "entry": entry,
                "slot": rng.choice([0, 1, 2, 3, None]),
            }
            for step, entry in sampled
        ]
        for key, length in [("long", 50), (None, 9), ("short", 3), ("single", 1)]
        for sampled in [sorted(rng.sample(positions, length))]
    ]


@pytest.fixture(scope="module")
def rows(spark, sequences):
    return spark.createDataFrame(
        sum(sequences, [])[::-1], "key string, step bigint, entry bigint, slot int"
    )


@pytest.fixture(params=[1, 3, 1000, 10**6])
def ordering(spark, request):
    with overridden_conf(spark, {CHUNK_SIZE_CONF_KEY: request.param}):
        yield Ordering(["key"], ["step", "entry"])


def assert_result(df, sequences, reference_fn):
    expected = [
        {**row, "result": reference_fn(rows, i)}
        for rows in sequences
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_rows(df.select("key", "step", "entry", "slot", "result")), expected
    )


def test_number_rows(rows, sequences, ordering):
    assert_result(ordering.number_rows(rows, "result"), sequences, lambda _, i: i + 1)


def test_with_next(rows, sequences, ordering):
    def expected_next(rows, i):
        return next(
            ({"step": row["step"], "entry": row["entry"]} for row in rows[i + 1 :]),
            None,
        )

    assert_result(ordering.with_next(rows, "result"), sequences, expected_next)


def test_count_wraps(rows, sequences, ordering):
    def expected_wraps(rows, i):
        slot_pairs = itertools.pairwise(row["slot"] for row in rows[: i + 1])
        return sum(None not in pair and pair[1] <= pair[0] for pair in slot_pairs)

    assert_result(
        ordering.count_wraps(rows, "slot", "result"), sequences, expected_wraps
    )


def test_look_back_uses_only_strictly_preceding_records(rows, sequences, ordering):
    def expected_latest_and_total(rows, i):
        slots = [row["slot"] for row in rows[:i] if row["slot"] in (2, 3)]
        return [slots[-1], sum(slots)] if slots else [None, None]

    records_df = rows.filter("slot >= 2").selectExpr(
        "*", "struct(step, entry, slot) AS newest", "slot AS total"
    )
    result_df = ordering.look_back(
        rows, records_df, latest=["newest"], totals=["total"]
    )
    assert_result(
        result_df.selectExpr("*", "array(newest.slot, total) AS result"),
        sequences,
        expected_latest_and_total,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("long", 1), ("long", 2), ("single", 3), (None, 4), ("unused", 5)],
        ["key", "value"],
    )
    assert_same_rows(
        collect_rows(join_salted(rows, lookup_df, ["key"], "step", how)),
        collect_rows(rows.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("listed", [0, 1, 3000])
def test_bloom_semi_and_anti_joins_are_exact(spark, listed):
    df = spark.range(9000).selectExpr("int(nullif(id, 1)) AS key")
    keys_df = spark.range(0, 3 * listed, 3)
    expected_keys = set(range(0, 3 * listed, 3))
    assert sorted(
        row.key for row in bloom_semi_join(df, df.key, keys_df).collect()
    ) == sorted(expected_keys)
    unmatched_keys = [
        row.key for row in bloom_anti_join(df, F.col("key"), keys_df).collect()
    ]
    assert (
        len(unmatched_keys) == 9000 - listed
        and None in unmatched_keys
        and expected_keys.isdisjoint(unmatched_keys)
    )


def test_bloom_filter_has_few_false_positives_and_no_false_negatives_when_saturated(
    spark,
):
    df = spark.range(100_000)
    keys_df = spark.range(5000)
    assert 5000 <= df.filter(bloom_might_contain(df.id, keys_df)).count() < 5500
    assert (
        keys_df.filter(bloom_might_contain(F.col("id"), keys_df, max_words=16)).count()
        == 5000
    )


def test_expectation_evaluating_to_null_fails(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, -1), (2, None), (3, 20)], "game int, value int"
    )
    rules = [
        Expectation("small", "value < 10", applies="game > 2"),
        Expectation("positive", "value > 0"),
    ]
    failed_rules = [row[0] for row in df.selectExpr(failed_rules_expr(rules)).collect()]
    assert failed_rules == [[], ["positive"], ["positive"], ["small"]]
    assert sorted(map(tuple, summarise(df, rules, "game").collect())) == [
        ("positive", 4, 2, 2),
        ("small", 1, 1, 1),
    ]
    enforce(df.filter("value = 5"), rules)
    with pytest.raises(ExpectationError) as exc_info:
        enforce(df, rules)
    assert exc_info.value.failures == {"positive": 2, "small": 1}


@pytest.fixture(scope="module")
def graphs(spark):
    """Build a shuffled path graph with an isolated node, a duplicate node and a dangling edge, plus an edgeless graph."""
    nodes = [(1, name, name.upper()) for name in "aabcdef"] + [
        (2, "a", None),
        (2, "b", "B"),
    ]
    edges = [
        (1, *edge, 1 + ord(edge[0]) % 3)
        for pair in ["af", "fb", "be", "ec", "cz"]
        for edge in (pair, pair[::-1])
    ]
    return (
        spark.createDataFrame(nodes, "game int, id string, note string").checkpoint(),
        spark.createDataFrame(
            edges, "game int, source string, target string, weight long"
        ).checkpoint(),
    )


@pytest.mark.parametrize("max_nodes", [100, 2], ids=["in rows", "by joins"])
def test_connected_components(graphs, max_nodes):
    result = (
        connected_components(*graphs, "game", max_nodes).orderBy("game", "id").collect()
    )
    assert "".join(row.component for row in result) == "aaadaa" + "ab"
    assert [row.note for row in result] == [*"ABCDEF", None, "B"]


def test_local_and_distributed_pagerank_match(graphs):
    local_result = collect_rows(pagerank(*graphs, "game", 15, 0.85))
    assert sum(
        row["score"] for row in local_result if row["game"] == 1
    ) == pytest.approx(1)
    assert [row["score"] for row in local_result if row["game"] == 2] == pytest.approx(
        [0.5, 0.5]
    )
    assert_same_rows(
        collect_rows(pagerank(*graphs, "game", 15, 0.85, max_nodes=2)), local_result
    )


def test_single_row_group_is_repartitioned_despite_one_split_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(20_000).selectExpr("sha2(string(id), 256) AS text")
    df.coalesce(1).write.parquet(f"{tmp_path}/one")
    df.repartition(num_cores).write.parquet(f"{tmp_path}/many")
    with overridden_conf(spark, {"spark.sql.files.openCostInBytes": 1024}):
        single_file_df, multi_file_df = (
            spark.read.parquet(f"{tmp_path}/{name}") for name in ("one", "many")
        )
        assert (
            2
            * ensure_parallelism(single_file_df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= num_cores
        )
        assert ensure_parallelism(multi_file_df) is multi_file_df
