import os

import pytest

from logbeam.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("logbeam-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
