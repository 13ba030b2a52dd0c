import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session("local[4]", app="ledgerflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()
