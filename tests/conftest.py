from __future__ import annotations

import pytest

from playmetrics.session import start_session
from playmetrics.sources.warehouse import Warehouse
from tests import awkward
from tests.support import add_files, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate dimension tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def without_temporary_views(spark):
    """Drop temporary views left in the shared session by earlier tests, as they are listed in every namespace."""
    for view in spark.sql("SHOW VIEWS").filter("isTemporary").collect():
        spark.catalog.dropTempView(view.viewName)


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward_tables):
    return add_files(tmp_path_factory.mktemp("awkward"), **awkward_tables)
