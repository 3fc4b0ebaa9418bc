"""Check that every query with a SQL definition returns the same result as that SQL."""

import pytest

from playmetrics.queries import all_queries, sql_definition
from tests.support import assert_matches_sql, data_folder

QUERIES = all_queries()
pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if sql_definition(name)]
)


def test_matches_sql_on_listening_data(spark, name):
    folder = data_folder("sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), sql_definition(name), folder)


def test_matches_sql_on_edge_cases_with_shuffle_joins(
    spark, awkward_folder, without_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), sql_definition(name), awkward_folder
    )
