"""Check each query that has an exact reference result against that result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfsmith.queries import definitions
from shelfsmith.queries.catalog import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.expected import SEARCHES

EXACT_QUERIES = [
    name for name in QUERIES if name in definitions.names() or name in SEARCHES
]


@pytest.fixture(scope="module")
def results(request, spark, warehouse):
    """Run the selected queries concurrently, since Spark planning dominates their runtime on small data."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_matches_definition"
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name: QUERIES[name](spark, warehouse.folder).toArrow(), name
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_definition(results, expected, name):
    assert expected[name].num_rows > 0
    assert_same_rows(results[name].result(), expected[name])


def test_definition_expands_to_single_sql_statement(expected):
    assert definitions.is_pure_sql("best_donor_stores")
    assert not definitions.is_pure_sql("optimize_store_ranges")
    assert_same_rows(
        expected.sql(definitions.build_statement("best_donor_stores")),
        expected["best_donor_stores"],
    )
