import os
from pathlib import Path

import pytest

from reachline.session import build_local_session
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving time exposes any step that depends on the session time zone.
    # PYTHONSAFEPATH stops Python workers from importing the package from the working directory, as on a cluster.
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_local_session(8, "6g", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    with as_if_large(spark):
        yield
