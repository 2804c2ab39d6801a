"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rarefold.plans.definitions import library_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in library_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def running(spark, rough_dir, request):
    """Yield a future per selected query, run concurrently because one query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES_WITH_SQL[name](spark, rough_dir)
        result_df.collect()
        return result_df

    selected_tests = (
        test for test in request.session.items if "running" in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(running, rough_dir, capsys, name):
    result_df = running[name].result()
    assert_matches_sql(result_df, QUERIES_WITH_SQL[name], rough_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    for expensive_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "MapInArrow",
    ):
        assert expensive_operator not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    QUERIES_WITH_SQL["fraud_rule_audit"](spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(txn_type,TRANSFER)" in plan
    assert "name_orig" not in plan
