"""Test queries with no reference SQL (searches, sketches and models) against an empty plays table."""

import pytest

from playmetrics.queries import all_queries, sql_definition
from tests.support import add_files

QUERIES = all_queries()
# Results whose row count does not depend on plays: model terms, dashboard datasets, platform-day combinations.
EMPTY_INPUT_ROW_COUNTS = {"skip_odds_ratios": 9, "dashboard_refresh": 9}


@pytest.fixture(scope="module")
def silent_folder(tmp_path_factory, awkward_tables):
    return add_files(
        tmp_path_factory.mktemp("silent"), **awkward_tables | {"plays": []}
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not sql_definition(name)])
def test_handles_empty_plays_table(spark, silent_folder, name):
    assert len(
        QUERIES[name](spark, silent_folder).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
