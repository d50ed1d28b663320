import os
import tempfile

import pytest

from clockfix.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", app="clockfix-tests", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    # A zone with daylight saving of its own, so that no result may lean on the session zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clockfix-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clockfix-case-")
