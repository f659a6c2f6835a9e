import os
import tempfile

import pytest

from phrasestats.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "phrasestats-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="phrasestats-tests-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"
