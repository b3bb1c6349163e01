"""Test that every plan with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebook.plans import sql
from closebook.plans.catalog import PLANS
from tests.support.tables import assert_same_table, run_sql

PLANS_WITH_SQL = [name for name in PLANS if name in sql.names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future of each selected case's Spark result. Cases run concurrently, as each mostly waits on tiny jobs."""

    def run_case(name, data_dir):
        return PLANS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["books"]): pool.submit(
            run_case, case["name"], request.getfixturevalue(case["books"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("books", ["messy_dir", "supplied_dir"])
def test_plan_matches_reference_sql(request, results, books, name):
    expected = run_sql(name, request.getfixturevalue(books))
    assert expected.num_rows, "the books should give the plan something to report"
    assert_same_table(results[name, books].result(), expected)
