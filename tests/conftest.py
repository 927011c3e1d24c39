import os
import tempfile

import pytest

from safeplay.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="safeplay-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch + "/checkpoints", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints/rdd")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
