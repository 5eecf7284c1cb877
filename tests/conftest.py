import os

import pytest

from textmod.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("*", shuffle_partitions=8, app="textmod-tests")
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
