import os
import tempfile

import pytest

from lagoa.session import build_session


@pytest.fixture(scope="session")
def spark():
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    scratch = tempfile.mkdtemp(prefix="lagoa-tests-", dir="/tmp")
    session = build_session(
        "lagoa-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="lagoa-case-", dir="/tmp")
