import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from rookline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ck = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", shuffle_partitions=4, app_name="rookline-tests", checkpoint_dir=ck)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
