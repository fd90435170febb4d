"""Test that every job with a reference SQL statement returns exactly the same result as that SQL.

Each job runs twice: on a sample archive with default settings, and on the edge-case (`awkward`)
archive with sliced tracks and broadcasts disabled, as it would run on very large data.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from moorline.queries.catalog import all_queries
from moorline.queries.statements import statement_names, statement
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_names()]


@pytest.fixture(scope="module")
def archives(spark, strained, sample, awkward) -> dict[str, tuple]:
    return {"sample": (spark, sample), "awkward": (strained, awkward)}


@pytest.fixture(scope="module")
def results(request, archives) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Cases run concurrently because small jobs leave most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, archive: str):
        return QUERIES[name](*archives[archive]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("archive", ["sample", "awkward"])
def test_job_matches_reference_sql(name, archive, archives, results):
    _, archive_dir = archives[archive]
    expected = run_sql(archive_dir, statement(name))
    assert expected.num_rows > 0
    assert_same_table(results[name, archive].result(), expected)
