import os

import pytest

from fraudflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "fraudflow-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def scale_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = scale_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
