import os
import tempfile
import time

import pytest

from riverbed.session import build_session

# Python-side timestamps in assertions are compared in UTC, like the jobs' buckets.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, driver_memory="4g",
                            checkpoint_dir=tempfile.mkdtemp(prefix="/tmp/run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="/tmp/run-")
