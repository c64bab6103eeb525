import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from tradelake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8, app="tradelake-tests")
    work = tempfile.mkdtemp(prefix="tradelake-tests-")
    session.conf.set("spark.tradelake.workdir", work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")
