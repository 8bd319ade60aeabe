import os
import tempfile
import time

import pytest

from datadir import data_root
from tideline.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tideline-test-ckpt-")
    session = build_session("tideline-tests", master="local[4]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tideline-test-wh-"),
        "spark.driver.memory": "6g",
        # Python workers import test helpers (fake clients) by module name.
        "spark.executorEnv.PYTHONPATH": os.pathsep.join(
            [os.path.dirname(os.path.abspath(__file__)),
             os.path.dirname(os.path.dirname(os.path.abspath(__file__)))]),
    })
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()
