import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import build_session, set_fallback_checkpoint_dir


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-")
    set_fallback_checkpoint_dir(scratch)
    session = build_session("local[4]", app_name="ledgerlens-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_dir("sf0.001")
