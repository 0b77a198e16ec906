import os
import tempfile

import pytest

from fraudlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="fraudlens-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fraudlens-test-checkpoints-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
