import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from martwright.session import build_session

    scratch = tempfile.mkdtemp(prefix="martwright-tests-")
    session = build_session(
        "local[*]",
        shuffle_partitions=8,
        conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.local.dir": f"{scratch}/local",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from martwright.plans.workspace import new_run_folder

    return new_run_folder(spark, "test")
