import os
import tempfile

import pytest

from totewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="totewise-tests", shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
