import os
import uuid

import pytest

from placekin.operators.indicators import MAX_REGULAR_ROWS_SETTING
from placekin.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("placekin tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a small, realistic dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory of edge-case tables."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def large_above(spark):
    """Yield a setter for the row count above which an indicator is treated as large; unset it on teardown."""
    yield lambda n_rows: spark.conf.set(MAX_REGULAR_ROWS_SETTING, str(n_rows))
    spark.conf.unset(MAX_REGULAR_ROWS_SETTING)
