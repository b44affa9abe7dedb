import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tessera-case-")
