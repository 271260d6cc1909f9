"""Test that every query expressible in SQL matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from histomill.plans.catalogue import QUERIES
from histomill.plans.definitions import list_definition_names, read_definition
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_definition_names()))

EMPTY_INPUT_ROW_COUNTS = {
    "mil_option_sweep": 6,
    "extractor_comparison": 2,
    "slides_to_summary": 1,
    "study_from_folder": 3,
}


def check_concurrently(query_names, check_query, subtests):
    """Run query checks in a thread pool and report each as a subtest.

    Small Spark jobs spend most of their time waiting, so running them concurrently is faster.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check_query, name) for name in query_names}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def matches_definition(tables, name):
    assert_matches_sql(
        QUERIES[name](tables.spark, tables.folder), read_definition(name), tables.folder
    )


@pytest.mark.parametrize("study", ["shared", "odd", "empty"])
def test_queries_match_sql_definitions(request, subtests, study):
    check_concurrently(
        QUERIES_WITH_SQL,
        partial(matches_definition, request.getfixturevalue(study)),
        subtests,
    )


def test_queries_without_sql_handle_empty_input(empty, subtests):
    def check_row_count(name):
        result_df = QUERIES[name](empty.spark, empty.folder)
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    check_concurrently(
        sorted(set(QUERIES) - set(QUERIES_WITH_SQL)), check_row_count, subtests
    )
