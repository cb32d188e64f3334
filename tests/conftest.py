import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ludica.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ludica-tests-")
    session = build_session("local[4]", 4, app_name="ludica-tests",
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    return tempfile.mkdtemp(prefix="ludica-case-")
