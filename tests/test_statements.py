"""Check that every job with an equivalent SQL statement returns exactly the same result."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from isotach.cli import jobs
from isotach.plans.sql import load_statements
from tests.comparison import assert_matches_sql

JOBS, STATEMENTS = jobs(), load_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since no single one saturates the cores."""

    def compare(job: str, data: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, data_dirs[data]), STATEMENTS[job], data_dirs[data]
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {(case["job"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_job_matches_sql_statement(comparisons, job, data):
    comparisons[job, data].result()
