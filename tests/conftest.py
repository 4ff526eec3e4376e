import os
import shutil
from pathlib import Path

import pytest
from shelfrank.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # A half-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("shelfrank-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir, seed=1)
    return str(edge_case_dir)
