import os
import tempfile

import pytest

from staylens.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one test scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="staylens-tests", shuffle_partitions=4,
        extra={"spark.driver.memory": "4g",
               "spark.sql.execution.arrow.pyspark.enabled": "true"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-ckpt-"))
    yield session


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="staylens-test-")
