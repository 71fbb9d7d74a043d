import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from crawlens.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="crawlens-test-")
    session = build_session("local[4]", app_name="crawlens-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoints,
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")
