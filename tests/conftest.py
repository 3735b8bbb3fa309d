import os

import pytest

from memberflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="memberflow-tests",
                            extra={"spark.driver.memory": "4g"})
    yield session
    session.stop()
