"""Shared fixtures.

TEST_DATA_SETS lists the directories under TEST_DATA_DIR used for end-to-end query tests. Names in
DATA_SET_BUILDERS refer to datasets that the tests generate and run with large-table settings.
"""

import os
from contextlib import contextmanager, nullcontext
from pathlib import Path
from typing import NamedTuple

import pytest

from linkloom import Workspace, build_session
from linkloom.runtime import skew
from linkloom.runtime.workspace import session_settings
from tests.support import datasets

DATA_SETS = os.environ.get("TEST_DATA_SETS", "sf0.01,awkward").split(",")
DATA_SET_BUILDERS = {
    "awkward": datasets.awkward_tables,
    "unlinked": datasets.unlinked_tables,
    "empty": dict,
}
LARGE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def pretending_large(spark):
    """Force large-table code paths on small inputs: no broadcasts, many blocks, salted keys."""
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, LARGE_SETTINGS):
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        patch.setattr(skew, "MIN_SEARCH_ROWS", 0)
        yield


class DataSet(NamedTuple):
    path: str
    is_built: bool

    def conditions(self, spark):
        """Return a context manager that applies this dataset's query settings."""
        return pretending_large(spark) if self.is_built else nullcontext()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("linkloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


@pytest.fixture
def as_if_large(spark):
    with pretending_large(spark):
        yield


@pytest.fixture(scope="module", params=DATA_SETS)
def data_set(request, tmp_path_factory):
    if request.param in DATA_SET_BUILDERS:
        tables_dir = tmp_path_factory.mktemp("tables")
        return DataSet(
            datasets.write_tables(tables_dir, **DATA_SET_BUILDERS[request.param]()),
            is_built=True,
        )
    return DataSet(
        str(Path(os.environ["TEST_DATA_DIR"], request.param)), is_built=False
    )


@pytest.fixture
def data_dir(spark, data_set):
    with data_set.conditions(spark):
        yield data_set.path
