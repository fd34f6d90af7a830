import os

import pytest

from caresight.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app_name="caresight-tests")
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.001")


@pytest.fixture(scope="session")
def data_root_medium():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
