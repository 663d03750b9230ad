"""Every query with a reference SQL statement must return the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moonledger.catalog import discover_queries, has_sql, build_sql
from moonledger.operators.sequences import DEFAULT_CHUNK_SIZE, CHUNK_SIZE_CONF_KEY
from moonledger.session import overridden_conf
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import export, generate_messy_tables

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


class QueryResults:
    """Query results for one data folder. Queries run concurrently because they are latency-bound on small data."""

    def __init__(self, spark, data_dir, query_names, span=DEFAULT_CHUNK_SIZE):
        self.data_dir = str(data_dir)
        with overridden_conf(spark, {CHUNK_SIZE_CONF_KEY: span}), ThreadPoolExecutor(
            6
        ) as pool:
            self.runs = {
                name: pool.submit(self._run, spark, name) for name in query_names
            }

    def _run(self, spark, name):
        return QUERIES[name](spark, self.data_dir).toArrow()

    def checked(self, name):
        actual = self.runs[name].result()
        if has_sql(name):
            expected = run_sql(build_sql(name), self.data_dir)
            assert actual.column_names == expected.column_names
            assert_same_rows(actual.to_pylist(), expected.to_pylist())
        return actual.to_pylist()


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return QueryResults(spark, data_root / "sf0.01", QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return QueryResults(
        spark,
        export(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)),
        QUERIES_WITH_SQL,
        span=2,
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return QueryResults(spark, export(tmp_path_factory.mktemp("empty")), QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample, name):
    assert sample.checked(name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_tables_with_small_chunk_size(messy, name):
    assert messy.checked(name)


@pytest.mark.parametrize("name", QUERIES)
def test_counts_are_zero_on_empty_tables(empty, name):
    assert not any(
        value
        for row in empty.checked(name)
        for value in row.values()
        if type(value) is int
    )
