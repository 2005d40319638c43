import os
import tempfile

import pytest

from wharf.session import local_session


@pytest.fixture(scope="session")
def spark():
    assert os.environ.get("TEST_DATA_DIR"), "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
    folder = tempfile.mkdtemp(prefix="wharf-tests-")
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=folder, app_name="wharf-tests")
    yield session
    session.stop()
