import os
from pathlib import Path

import pytest

from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_tables
from trainyard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # A half-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Allow one retry per task to mimic cluster behaviour.
    session = build_session("trainyard-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(params=["medium_tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)
