"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from wayclock.queries import sql
from wayclock.queries.catalog import discover_queries


def start_checks(
    request: pytest.FixtureRequest, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run a test class's selected comparisons concurrently, since small queries leave most cores idle."""
    spark = request.getfixturevalue("spark")

    def assert_matches_sql(name: str) -> None:
        expected = run_sql(sql.build_statement(name), data_dir)
        assert expected.num_rows > 0
        assert_same_rows(discover_queries()[name](spark, data_dir).toArrow(), expected)

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(assert_matches_sql, name) for name in query_names}


class TestOnAwkwardRows:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, awkward_dataset):
        yield from start_checks(request, awkward_dataset)

    @pytest.mark.parametrize("name", sql.list_sql_queries())
    def test_query_matches_sql(self, checks, name):
        checks[name].result()
