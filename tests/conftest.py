import os
import tempfile

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = build_session(
        master="local[4]",
        app_name="ledgerline-tests",
        shuffle_partitions=4,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")
