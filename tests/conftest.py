import os
import tempfile

import pytest

from lexiforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="run-lexiforge-tests-")
    session = build_session("local[4]", app_name="lexiforge-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": root, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
